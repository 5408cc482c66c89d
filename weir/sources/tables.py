"""Typed readers for the sensor, line, text and mark tables, as tables or as streams.

Schemas are declared, never inferred, so a stream and a table of the same data have
the same columns.  Reading through these functions keeps Parquet column pruning and
filter push-down: callers select and filter afterwards and Catalyst moves both into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weir.session import use_utc

SENSOR_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("feed", T.StringType()),
    ]
)

SENSOR_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("feed", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LEFT_MARKS = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
    ]
)

RIGHT_MARKS = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("arrival", T.TimestampType()),
    ]
)

SENSORS = T.StructType(
    [
        T.StructField("registration_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("valid_from", T.LongType()),
        T.StructField("river", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("warn_level", T.IntegerType()),
        T.StructField("alarm_level", T.IntegerType()),
    ]
)

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "text_lines": TEXT_LINES,
    "left_marks": LEFT_MARKS,
    "right_marks": RIGHT_MARKS,
    "sensors": SENSORS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table_stream(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema.

    The path is given as a glob so that a single Parquet file and a folder of files are
    both accepted by the streaming file source.  ``max_files_per_trigger`` takes a backlog in
    batches; by default a micro-batch takes all new files.
    """
    use_utc(spark)
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
