"""Streaming jobs: the tables read as streams, written to restartable sinks and read back.

Each job reads its table with ``readStream`` (declared schema), runs to the end of the
available input, is stopped and restarted from its checkpoint, and returns what its
sink holds afterwards.  Checkpoints and outputs go to a fresh folder under the
session's checkpoint root unless a folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.functions.text import pair_text, split_words
from weir.session import new_run_dir
from weir.sinks.files import (
    read_hourly_buckets,
    read_lines,
    write_hourly_buckets,
    write_size_capped,
    write_text_parts,
)
from weir.sources.socket import generated_numbers
from weir.sources.tables import read_table, read_table_stream
from weir.streaming.runner import run_with_restart, state_partitions, stream_to_parquet
from weir.streaming.totals import latest_totals, start_keyed_totals

ROLL_BYTES = 1024 * 1024
ROLL_SECONDS = 10


def sensor_level_stream_totals(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Running reading count and level total per sensor in checkpointed state; latest totals."""
    folder = folder or new_run_dir(spark, "level-totals")
    s = read_table_stream(spark, base, "sensor_readings").where(F.col("sensor_id").isNotNull())
    start_keyed_totals(
        s, ["sensor_id"],
        [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
        f"{folder}/updates", f"{folder}/checkpoint",
    )
    return latest_totals(spark, f"{folder}/updates", ["sensor_id"], ["readings", "vc_sum"])


SENSOR_LEVEL_STREAM_TOTALS_SQL = """
SELECT sensor_id, count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""


def exactly_once_lines(stream: DataFrame, folder: str, prefix: str = "sink", suffix: str = ".log"):
    """A stream writer that commits each micro-batch's lines as ``<prefix>-...<suffix>`` files once."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_text_parts(batch, "line", folder, batch_id, prefix=prefix, suffix=suffix)

    return stream.writeStream.foreachBatch(_write)


def start_exactly_once_lines(stream: DataFrame, folder: str, checkpoint: str, trigger_seconds: int = 1,
                             prefix: str = "sink", suffix: str = ".log"):
    """Start :func:`exactly_once_lines`, checkpointing every ``trigger_seconds``."""
    return (
        exactly_once_lines(stream, folder, prefix, suffix)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def sensor_lines_exactly_once_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Raw lines streamed into ``sink-*.log`` files, stopped and restarted; the lines read back."""
    folder = folder or new_run_dir(spark, "exactly-once")
    s = read_table_stream(spark, base, "sensor_lines").select("line")
    run_with_restart(lambda: exactly_once_lines(s, f"{folder}/out"), f"{folder}/checkpoint")
    return read_lines(spark, f"{folder}/out")


SENSOR_LINES_EXACTLY_ONCE_FILES_SQL = """
SELECT line FROM sensor_lines
"""


def hourly_bucket_lines(stream: DataFrame, folder: str):
    """A stream writer that files each line under the hour of its arrival."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_hourly_buckets(batch, "line", "arrival", folder, batch_id)

    return stream.writeStream.foreachBatch(_write)


def start_hourly_bucket_lines(stream: DataFrame, folder: str, checkpoint: str, trigger_seconds: int = 10):
    """Start :func:`hourly_bucket_lines` on a processing-time trigger."""
    return (
        hourly_bucket_lines(stream, folder)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def sensor_hourly_bucket_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Raw lines written into one folder per hour of arrival (``yyyy-MM-dd HH``), read back."""
    folder = folder or new_run_dir(spark, "hourly")
    s = read_table_stream(spark, base, "sensor_lines").select("line", "arrival")
    run_with_restart(lambda: hourly_bucket_lines(s, f"{folder}/out"), f"{folder}/checkpoint")
    return read_hourly_buckets(spark, f"{folder}/out")


SENSOR_HOURLY_BUCKET_FILES_SQL = """
SELECT strftime(arrival, '%Y-%m-%d %H') AS bucket, line FROM sensor_lines
"""


def rolling_lines(stream: DataFrame, folder: str, max_bytes: int = ROLL_BYTES):
    """A stream writer whose files close after at most ``max_bytes``.

    Every micro-batch writes and closes its own files, so with a trigger interval of
    ``ROLL_SECONDS`` no file stays open longer than that interval plus the batch.
    """

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_size_capped(batch, "line", folder, batch_id, max_bytes)

    return stream.writeStream.foreachBatch(_write)


def start_rolling_files(stream: DataFrame, folder: str, checkpoint: str, max_bytes: int = ROLL_BYTES,
                        interval_seconds: int = ROLL_SECONDS):
    """Start :func:`rolling_lines` on a processing-time trigger (the roll interval)."""
    return (
        rolling_lines(stream, folder, max_bytes)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{interval_seconds} seconds")
        .start()
    )


def sensor_rolling_files(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Raw lines written to files of at most 1 MiB, one set per micro-batch; the lines read back."""
    folder = folder or new_run_dir(spark, "rolling")
    s = read_table_stream(spark, base, "sensor_lines").select("line")
    run_with_restart(lambda: rolling_lines(s, f"{folder}/out"), f"{folder}/checkpoint")
    return read_lines(spark, f"{folder}/out")


SENSOR_ROLLING_FILES_SQL = SENSOR_LINES_EXACTLY_ONCE_FILES_SQL


def count_generated_words(spark: SparkSession, count: int, folder: str, rows_per_second: int = 500,
                          interval_seconds: int = ROLL_SECONDS) -> DataFrame:
    """Counts the words of ``count`` random lines that come at a fixed rate; the counts read back from ``sink-*.log`` files.

    Files close after ``interval_seconds`` or 1 MiB. The lines depend on ``folder`` and their number alone, so a run that is
    started again with the same folder, count and rate goes on where it stopped, and loses and repeats nothing.
    """
    lines = generated_numbers(spark, rows_per_second, count=count, seed=folder)
    counts = lines.select(F.explode(split_words(F.col("value"))).alias("word")).groupBy("word").agg(F.count("*").alias("cnt"))

    def write(batch: DataFrame, number: int) -> None:
        rows = batch.select(pair_text(F.col("word"), F.col("cnt")).alias("line"))
        if not write_size_capped(rows, "line", f"{folder}/out", number, ROLL_BYTES, prefix="sink", suffix=".log"):
            # The files of a replayed batch are there, but its totals have yet to reach the state.
            batch.write.format("noop").mode("overwrite").save()

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    with state_partitions(spark):
        query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    try:
        # The source's offset is the number of seconds whose lines have been counted.
        seconds = 0
        while seconds * rows_per_second < count and not query.awaitTermination(0.2):
            done = query.lastProgress
            seconds = int(done["sources"][0]["endOffset"] or 0) if done else 0
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    pair = F.regexp_extract("line", r"^\((.*),", 1), F.regexp_extract("line", r",(\d+)\)$", 1).cast("long")
    found = read_lines(spark, f"{folder}/out").select(pair[0].alias("word"), pair[1].alias("cnt"))
    return found.groupBy("word").agg(F.max("cnt").alias("cnt"))


def word_count_generator_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Word counts of a generated stream with a line for each row of the text table, at 10,000 lines a second."""
    count = read_table(spark, base, "text_lines").count()
    return count_generated_words(spark, count, folder or new_run_dir(spark, "generated-words"), rows_per_second=10_000)


def socket_line_source(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Lines of a live feed as a stream, received until the feed ends.

    The feed here is the line table replayed as a stream; against a real socket use
    :func:`weir.sources.socket.read_socket_lines` with a host and port.
    """
    folder = folder or new_run_dir(spark, "feed")
    s = read_table_stream(spark, base, "sensor_lines").select("seq", "arrival", "line")
    stream_to_parquet(s, f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


SOCKET_LINE_SOURCE_SQL = """
SELECT seq, arrival, line FROM sensor_lines
"""


def sensor_event_window_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per sensor, 10 s event-time windows on the reading stream with Spark's watermark
    (3 s delay), written in append mode, stopped and restarted; the windows written.

    Windows are emitted once the watermark passes their end, so windows still open when
    the input ends are not in the result.
    """
    from weir.streaming.event_windows import event_windows

    folder = folder or new_run_dir(spark, "event-windows")
    s = read_table_stream(spark, base, "sensor_readings").where(F.col("sensor_id").isNotNull())
    out = event_windows(
        s, ["sensor_id"], "ts", 10, 3,
        [F.count(F.lit(1)).alias("row_count"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum")],
    )
    run_with_restart(lambda: out.writeStream.format("parquet").option("path", f"{folder}/out").outputMode("append"),
                     f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


def sensor_running_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per sensor, after every reading of the stream: count, level sum and maximum so far,
    kept in checkpointed keyed state; stopped and restarted; the rows emitted."""
    from weir.streaming.running import running_stream

    folder = folder or new_run_dir(spark, "running-stream")
    s = read_table_stream(spark, base, "sensor_readings").where(F.col("sensor_id").isNotNull())
    out = running_stream(s, "sensor_id", ["arrival", "reading_id"], "vc")
    run_with_restart(lambda: out.writeStream.format("parquet").option("path", f"{folder}/out").outputMode("append"),
                     f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


SENSOR_RUNNING_STREAM_SQL = """
SELECT sensor_id, arrival, reading_id, count(*) OVER w AS run_count, CAST(sum(vc) OVER w AS BIGINT) AS run_sum,
       CAST(max(vc) OVER w AS BIGINT) AS run_max
FROM sensor_readings WHERE sensor_id IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
