"""Decoding topic records: every record is a reading or a reject, never both."""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

from smogwatch.model import TOPIC_RECORDS
from smogwatch.operators.readings import flatten_readings, message_rejects
from smogwatch.sources.tables import read_messages

POLLUTANTS = ["co", "no2", "o3", "so2", "pm2_5", "pm10"]


def _record(i: int, value: bytes | None):
    import datetime
    return (None, value, "air_quality_data", 0, i,
            datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc), 0)


def test_hand_made_records(spark):
    # Made-up payloads covering each way a record can be refused or degraded.
    good = {"city": "Rabat", "timestamp": 1704067200, "temperature": 10.5,
            "air_quality": {"main": {"aqi": 2}, "dt": 1704067200,
                            "components": {"co": 200.0, "no2": 80, "o3": 60.0, "so2": 5.0,
                                           "pm2_5": 25.0, "pm10": 20.0}}}
    values = [
        json.dumps(good).encode(),
        b"{oops", b"", None, b"null", b"[1, 2]",
        json.dumps({"timestamp": 1}).encode(),
        json.dumps({"city": 12, "timestamp": 1}).encode(),
        json.dumps({"city": "X", "timestamp": "17"}).encode(),
        json.dumps({"city": "X", "timestamp": 1.5}).encode(),
        b'{"city": "Y", "timestamp": 5, "temperature": "1.5", "air_quality": '
        b'{"main": {"aqi": 1.5}, "components": {"co": NaN}}, "extra": [1, 2]}',
        b'{"city": "\xff", "timestamp": 5}',
        b'{"city": "", "timestamp": 7',
    ]
    df = spark.createDataFrame([_record(i, v) for i, v in enumerate(values)], TOPIC_RECORDS)
    readings = {r.offset: r for r in flatten_readings(df).collect()}
    rejects = {r.offset: r.reason for r in message_rejects(df).collect()}
    assert set(readings) | set(rejects) == set(range(len(values)))
    assert not set(readings) & set(rejects)
    assert readings[0].no2 == 80.0 and readings[0].aqi == 2 and readings[0].city == "Rabat"
    assert [rejects[i] for i in range(1, 6)] == ["unparseable"] * 5
    assert rejects[6] == "no_city" and rejects[7] == "no_city"
    assert rejects[8] == "no_timestamp" and rejects[9] == "no_timestamp"
    y = readings[10]
    assert y.temperature is None and y.aqi is None and y.co is None and y.city == "Y"
    assert rejects[11] == "unparseable" and rejects[12] == "unparseable"


def _brute_force(path: str) -> dict:
    """Decode with Python's json module, record by record."""
    out = {}
    t = pq.read_table(path).to_pandas()
    for p, o, v in zip(t["partition"], t["offset"], t["value"]):
        key = (int(p), int(o))
        try:
            doc = json.loads(v.decode("utf-8")) if v else None
        except (UnicodeDecodeError, ValueError):
            doc = None
        if not isinstance(doc, dict):
            out[key] = "unparseable"
            continue
        if not isinstance(doc.get("city"), str):
            out[key] = "no_city"
            continue
        ts = doc.get("timestamp")
        if not isinstance(ts, int) or isinstance(ts, bool):
            out[key] = "no_timestamp"
            continue

        def num(x):
            ok = isinstance(x, (int, float)) and not isinstance(x, bool)
            return None if not ok or math.isnan(float(x)) else float(x)

        aq = doc.get("air_quality") if isinstance(doc.get("air_quality"), dict) else {}
        comp = aq.get("components") if isinstance(aq.get("components"), dict) else {}
        main = aq.get("main") if isinstance(aq.get("main"), dict) else {}
        aqi = main.get("aqi")
        aqi = aqi if isinstance(aqi, int) and not isinstance(aqi, bool) else None
        out[key] = (doc["city"], ts, num(doc.get("temperature")), aqi,
                    *[num(comp.get(p)) for p in POLLUTANTS])
    return out


def test_matches_python_json_on_odd_rows(spark, odd_dir):
    expected = _brute_force(os.path.join(odd_dir, "air_messages.parquet"))
    msgs = read_messages(spark, odd_dir)
    got = {}
    for r in flatten_readings(msgs).collect():
        vals = tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in (
            r.city, r.timestamp, r.temperature, r.aqi, *[r[p] for p in POLLUTANTS]))
        got[(r.partition, r.offset)] = vals
    for r in message_rejects(msgs).collect():
        got[(r.partition, r.offset)] = r.reason
    assert got == expected
