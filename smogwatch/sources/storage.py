"""Where jobs keep their tables and checkpoints, and how they write them.

Jobs store results, quarantines, archives and streaming checkpoints under one shared folder: the
folder the cluster names in `spark.checkpoint.dir`. Only a local session without that setting
gets a fresh temporary folder of its own; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.sources.tables import is_directory

FORMAT_VERSION = "v3"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints (`spark.checkpoint.dir`)."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for job state")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="smogwatch-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app] + "/rdd-checkpoints")
    return _LOCAL_ROOTS[app]


def fingerprint(*parts: str) -> str:
    return hashlib.sha1("\x00".join(parts).encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A job's own folder, keyed by the inputs it reads so different inputs never share state."""
    return f"{shared_root(spark)}/smogwatch-{FORMAT_VERSION}/{job}/{fingerprint(*inputs)}"


@dataclass(frozen=True)
class TableTarget:
    """A table to write: a Parquet folder by default, or a JDBC table."""

    path: str | None = None
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None


def write_table(df: DataFrame, target: TableTarget, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a DataFrame; a missing table is created from the DataFrame's schema."""
    if target.is_jdbc:
        # Spark's dialect for the database names the column types; text columns hold any length.
        df.write.mode(mode).jdbc(target.jdbc_url, target.jdbc_table, properties=dict(target.jdbc_properties))
        return
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target.path)


def read_target(spark: SparkSession, target: TableTarget,
                schema: T.StructType | None = None) -> DataFrame:
    if target.is_jdbc:
        return spark.read.jdbc(target.jdbc_url, target.jdbc_table,
                               properties=dict(target.jdbc_properties))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target.path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in `df`, so a rerun replaces instead of appending."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


# --- tables of numbered runs ------------------------------------------------------------------
#
# A scheduled job writes what each run adds to a folder of its own, `run=N`. Spark marks a folder
# when its write is complete; a run that broke off has no mark and is written again.

def run_folder(table: str, run: int) -> str:
    return f"{table}/run={run}"


def finished_runs(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the runs that a table holds completely, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/run=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)


def read_runs(spark: SparkSession, table: str, schema: T.StructType, runs: list[int]) -> DataFrame:
    """Rows of the given runs, with their run number."""
    full = T.StructType([*schema.fields, T.StructField("run", T.IntegerType())])
    if not runs:
        return spark.createDataFrame([], full)
    folders = [run_folder(table, run) for run in runs]
    return spark.read.schema(full).option("basePath", table).parquet(*folders)


# --- keyed tables ---------------------------------------------------------------------------
#
# Parquet has no MERGE. A keyed table is split into buckets of keys, and each bucket is kept in
# numbered versions: folders `bucket=B/version=N`. A merge writes a new version of the buckets that
# its updates touch and leaves the others alone; readers take each bucket's newest version.
# Writing a new folder never overwrites the input being read.

def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a keyed table, with their bucket and version; none if it doesn't exist."""
    full = T.StructType([*schema.fields, T.StructField("bucket", T.StringType()),
                         T.StructField("version", T.IntegerType())])
    if not is_directory(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    newest = rows.groupBy("bucket").agg(F.max("version").alias("version"))
    return rows.join(newest, ["bucket", "version"]).select(full.fieldNames())


def merge_snapshot(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                   bucket: Column | None = None) -> DataFrame:
    """Upsert `updates` by `keys`: keys present are replaced, new keys inserted, others kept.

    bucket: text made from the keys alone; rows that are updated together should share it. Without
    it the table is one bucket, which every merge writes anew.
    """
    current = read_snapshot(spark, path, updates.schema)
    version = (current.agg(F.max("version")).first()[0] or 0) + 1
    updates = updates.withColumn("bucket", F.lit("all") if bucket is None else bucket)
    merged = updates
    if version > 1:
        # Updates may be as many as the table's rows: their keys are sorted and merged, never sent whole to each task.
        replaced = updates.select("bucket", *keys).hint("merge")
        merged = current.drop("version").join(updates.select("bucket").distinct(), "bucket", "left_semi").join(
            replaced, ["bucket", *keys], "left_anti").unionByName(updates)
    merged.withColumn("version", F.lit(version)).hint("rebalance", "bucket").write.mode(
        "append").partitionBy("bucket", "version").parquet(path)
    return read_snapshot(spark, path, updates.drop("bucket").schema).drop("bucket", "version")
