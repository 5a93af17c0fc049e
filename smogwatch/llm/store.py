"""Tables and files that an operator keeps while it works, in the session's shared folder.

A table that several steps read is written once and read back, so its lineage ends there: a lost
executor costs the tasks it was running, not the steps before. Every call makes a folder of its
own below `spark.checkpoint.dir`; whoever owns that folder decides how long old runs stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from smogwatch.sources.storage import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that no other run uses; writers create it."""
    return f"{shared_root(spark)}/smogwatch-llm/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table written once."""
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_file(folder: str, suffix: str):
    """Open a new file for writing in a shared folder: (its path, the stream).

    Each call makes a new name, so a repeated or speculative task never writes into the file of
    another attempt. Readers go by the names that finished tasks returned.
    """
    from pyarrow import fs

    files, base = fs.FileSystem.from_uri(folder)
    files.create_dir(base, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", files.open_output_stream(f"{base}/{name}", compression=None)


def open_file(path: str):
    """Open a file of a shared folder for reading at any position."""
    from pyarrow import fs

    files, base = fs.FileSystem.from_uri(path)
    return files.open_input_file(base)
