"""Continuous poll ingestion over the response landing table read as a stream.

A poll's two responses may land in different triggers, and rows may land twice. Each response
is decoded by Spark (JSON bodies, list size, first reading) before it reaches the state, which is
one aggregate per (poll_id, city): hashes that tell whether an endpoint gave different responses,
the reading's values, and the first and last trigger that brought a response of each endpoint. A
poll is published by the trigger that completes it, if it is accepted then; repeats that arrive
later are ignored. Nothing is evicted, so a repeat or a missing half landing any time later is
still handled exactly.

With a `retention`, polls leave the state once the watermark passes their retention, which bounds
the state at the price of dropping responses that land later than that. Only a state with timeouts
can do this, so `applyInPandasWithState` keeps it, at a higher cost per poll.

A response that makes an already published poll conflicting cannot unpublish it; the batch
job, which sees all responses at once, rejects such a poll.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from smogwatch.functions.columns import epoch_to_timestamp, finite_or_null
from smogwatch.model import POLLUTANTS
from smogwatch.operators.polls import (
    ACCEPTED_COLUMNS,
    poll_messages,
    with_bodies,
)
from smogwatch.sources.storage import job_dir
from smogwatch.sources.tables import stream_table, table_path
from smogwatch.streaming.jobs import Trigger, append_batches, read_batches, run_stream, with_batch_id

ACCEPTED = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("aqi", T.IntegerType()),
    *[T.StructField(p, T.DoubleType()) for p in POLLUTANTS],
    T.StructField("dt", T.LongType()),
])
POLL_STATE = T.StructType([
    T.StructField("decided", T.StringType()),
    T.StructField("responses", T.StringType()),
])
RESPONSE_FIELDS = ["digest", "endpoint", "status_code", "polled_at", "has_reading",
                   "temperature", "aqi", *POLLUTANTS, "dt"]


def decode_responses(responses: DataFrame) -> DataFrame:
    """One typed row per landed response: a digest of the whole row (equal rows, equal
    digests), the status, whether an air body holds a reading, and the decoded fields."""
    first = F.col("first")
    digest = F.sha2(F.to_json(F.struct("poll_id", "city", "polled_at", "endpoint",
                                       "status_code", "body"),
                              {"ignoreNullFields": "false"}), 256)
    return with_bodies(responses).select(
        "poll_id", "city", digest.alias("digest"), "endpoint", "status_code", "polled_at",
        F.coalesce("has_reading", F.lit(False)).alias("has_reading"), F.col("temp").alias("temperature"),
        first["main"]["aqi"].alias("aqi"), *[finite_or_null(first["components"][p]).alias(p) for p in POLLUTANTS],
        first["dt"].alias("dt"),
        epoch_to_timestamp("polled_at").alias("event_time"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _decide(responses: list[dict]) -> tuple[str, dict | None]:
    """('pending' | 'published' | 'rejected', the accepted row or None)."""
    air = [r for r in responses if r["endpoint"] == "air"]
    weather = [r for r in responses if r["endpoint"] == "weather"]
    if not air or not weather:
        return "pending", None
    if len(air) != 1 or len(weather) != 1:
        return "rejected", None
    a, w = air[0], weather[0]
    if a["status_code"] != 200 or w["status_code"] != 200 or not a["has_reading"]:
        return "rejected", None
    row = {"timestamp": max(a["polled_at"], w["polled_at"]), "temperature": w["temperature"],
           "aqi": a["aqi"], **{p: a[p] for p in POLLUTANTS}, "dt": a["dt"]}
    return "published", row


def _poll_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
                retention: int) -> Iterator[pd.DataFrame]:
    poll_id, city = key
    if state.hasTimedOut:
        state.remove()
        return
    decided, seen = ("pending", []) if not state.exists else (
        state.get[0], json.loads(state.get[1]))
    digests = {r["digest"] for r in seen}
    for pdf in batches:
        for rec in pdf[RESPONSE_FIELDS].to_dict("records"):
            if rec["digest"] in digests:
                continue
            digests.add(rec["digest"])
            seen.append({k: (_none(v).item() if hasattr(_none(v), "item") else _none(v))
                         for k, v in rec.items()})
    out = None
    if decided == "pending":
        decided, row = _decide(seen)
        if row is not None:
            out = pd.DataFrame([{"poll_id": poll_id, "city": city, **row}],
                               columns=ACCEPTED.fieldNames())
    kept = seen if decided == "pending" else [
        {"digest": r["digest"], "polled_at": r["polled_at"]} for r in seen]
    state.update((decided, json.dumps(kept)))
    latest = max(r["polled_at"] for r in seen)
    state.setTimeoutTimestamp(max((latest + retention) * 1000, state.getCurrentWatermarkMs() + 1))
    if out is not None:
        yield out.astype({"poll_id": "int64", "timestamp": "int64"})


def newly_accepted(decoded: DataFrame) -> DataFrame:
    """Accepted polls of a stream of decoded responses, each emitted by the trigger that completes it.

    The current time is one value throughout a trigger and tells triggers apart. An endpoint had
    responded before if its first or last trigger isn't this one, even if the clock was set back.
    """
    now = F.current_timestamp()

    def range_of(endpoint: str, name: str, value: Column) -> list[Column]:
        side = F.when(F.col("endpoint") == endpoint, value)
        return [F.min(side).alias(f"_{endpoint}_{name}_min"), F.max(side).alias(f"_{endpoint}_{name}_max")]

    def one_response(endpoint: str) -> Column:
        return F.col(f"_{endpoint}_hash_min") == F.col(f"_{endpoint}_hash_max")

    def responded_before(endpoint: str) -> Column:
        return (F.col(f"_{endpoint}_trigger_min") != now) | (F.col(f"_{endpoint}_trigger_max") != now)

    answers = decoded.where(F.col("endpoint").isin("air", "weather")).withColumn("_trigger", now)
    polls = answers.groupBy("poll_id", "city").agg(
        *[column for endpoint in ("air", "weather")
          for name, value in (("hash", F.xxhash64("digest")), ("trigger", F.col("_trigger")))
          for column in range_of(endpoint, name, value)],
        F.min(F.coalesce(F.col("status_code") == 200, F.lit(False))).alias("_succeeded"),
        F.max("has_reading").alias("_has_reading"), F.max("polled_at").alias("timestamp"),
        *[F.max(c).alias(c) for c in ("temperature", "aqi", *POLLUTANTS, "dt")])
    return polls.where(
        one_response("air") & one_response("weather") & F.col("_succeeded") & F.col("_has_reading")
        & ~(responded_before("air") & responded_before("weather"))).select(ACCEPTED.fieldNames())


def accepted_poll_stream(responses: DataFrame, retention: int | None = None) -> DataFrame:
    """Accepted polls, each emitted once, from a stream of landed responses.

    retention: seconds for which a poll's responses may follow its latest one; None keeps all. The
    stream is written in output mode `append` with a retention and `update` without."""
    decoded = decode_responses(responses)
    if retention is None:
        return newly_accepted(decoded)

    def step(key, batches, state):
        return _poll_state(key, batches, state, retention)

    return decoded.withWatermark("event_time", f"{retention} seconds").groupBy("poll_id", "city").applyInPandasWithState(
        step, ACCEPTED, POLL_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def stream_poll_ingest(spark: SparkSession, data_dir: str,
                       source: DataFrame | None = None, trigger: Trigger | None = None) -> DataFrame:
    """Run poll ingestion over the landing table as a stream: publish each accepted poll once
    to the topic (a Parquet folder of topic records) and keep the accepted rows."""
    base = job_dir(spark, "poll_ingest_stream", table_path(data_dir, "poll_responses"))
    responses = source if source is not None else stream_table(spark, data_dir,
                                                               "poll_responses")
    accepted = accepted_poll_stream(responses)
    rows_path, topic_path = f"{base}/accepted", f"{base}/topic"
    write_rows, write_topic = append_batches(rows_path), append_batches(topic_path)

    def publish(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            write_topic(poll_messages(df), batch_id)
            write_rows(df, batch_id)
        finally:
            df.unpersist()

    run_stream(accepted.writeStream.outputMode("update").foreachBatch(publish), f"{base}/checkpoint", trigger)
    return read_batches(spark, rows_path, with_batch_id(ACCEPTED)).select(*ACCEPTED_COLUMNS)
