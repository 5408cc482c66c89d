"""Tables and binary files that one step writes for the next, below the session's shared folder."""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from weir.session import new_run_dir, ship_package

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ships the package to Python workers and bounds the texts they get at once by size, not only by rows."""
    ship_package(spark)
    spark.conf.set(BATCH_BYTES, "8m")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to a fresh shared folder and read back.

    Cuts the lineage: a later stage, or a retry after an executor is lost, reads the table.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder for binary files that tasks write themselves."""
    return new_run_dir(spark, name)


def create_file(folder: str, prefix: str):
    """Opens a new file below ``folder`` in a task; returns (path, stream).

    The name ends in a random part, so a second attempt of a task never touches the file of
    the first. Readers take the paths from the rows that the successful attempt returned.
    """
    system, root = _resolve(folder)
    system.create_dir(root, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex[:12]}"
    return f"{folder}/{name}", system.open_output_stream(f"{root}/{name}", compression=None)


def open_file(path: str):
    """Opens a file written by ``create_file`` for random reads."""
    system, local = _resolve(path)
    return system.open_input_file(local)


def _resolve(path: str):
    from pyarrow import fs

    if urlsplit(path).scheme:
        if path.startswith("file:/") and not path.startswith("file://"):
            path = "file://" + path[len("file:") :]
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
