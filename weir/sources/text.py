"""Text sources: files read as tables or as bounded streams, and literal rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a folder of files read whole (``binaryFile``), one file per value of ``file``
# in Hive-style ``file=<name>`` sub-folders.
WHOLE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("file", T.StringType()),
    ]
)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as a table, one row per line (``value``), splitting on ``\\n`` only."""
    return spark.read.option("lineSep", "\n").text(path)


def file_lines(whole_files: DataFrame) -> DataFrame:
    """Cut whole files (``file``, ``value``) into numbered lines (``file``, ``line_no``, ``line``).

    Lines end at ``\\n`` only, so carriage returns stay in their line; a final newline
    ends the last line rather than starting an empty one.
    """
    body = F.regexp_replace("value", r"\n\z", "")
    return whole_files.select(
        "file", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    ).select("file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_text_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files as a stream with an explicit schema and no watermark.

    Each file is read whole as UTF-8 and cut into numbered lines, so line numbers are
    exact and carriage returns stay in their lines (the streaming text source would
    split on them).  Run it with ``trigger(availableNow=True)`` to process every file
    once and stop.
    """
    whole = spark.readStream.schema(WHOLE_FILE_SCHEMA).format("binaryFile").load(folder)
    return file_lines(whole.select("file", F.decode("content", "UTF-8").alias("value")))


def from_elements(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A small table made from literal values written into the job."""
    return spark.createDataFrame(list(rows), schema)
