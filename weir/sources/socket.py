"""Live line feeds: a TCP socket, or a rate-limited generator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-separated text from ``host:port`` as a stream of ``line`` with its ``arrival``.

    A socket is not replayable: after a restart, lines sent while the job was down are
    lost.  Use a replayable source (files, Kafka) where that matters.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).option("includeTimestamp", True).load()
    return raw.select(F.col("value").alias("line"), F.col("timestamp").alias("arrival"))


def stable_uuid(index: str, seed: str) -> Column:
    """A random UUID (version 4) for each ``index``, the same whenever a row with it is made again for ``seed``."""
    digits = F.md5(F.concat_ws(":", F.lit(seed), F.col(index)))
    parts = [F.substr(digits, F.lit(at), F.lit(n)) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat_ws("-", parts[0], parts[1], F.concat(F.lit("4"), parts[2]), F.concat(F.lit("a"), parts[3]), parts[4])


def generated_numbers(
    spark: SparkSession, rows_per_second: int = 500, prefix: str = "Number-", count: int | None = None, seed: str | None = None
) -> DataFrame:
    """A stream of ``<prefix><uuid>`` values at a fixed rate with their ``index``; with
    ``count``, only indices below it (the source then idles). With a ``seed`` a batch that is
    replayed after a failure has the same values again."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    value = stable_uuid("value", seed) if seed else F.expr("uuid()")
    out = rate.select(F.col("value").alias("index"), F.concat(F.lit(prefix), value).alias("value"))
    return out.where(F.col("index") < count) if count is not None else out


def generated_numbers_in_batches(spark: SparkSession, rows_per_batch: int, prefix: str = "Number-") -> DataFrame:
    """Like :func:`generated_numbers` but a fixed number of rows per micro-batch, which makes
    runs repeatable (``rate-micro-batch`` source)."""
    rate = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return rate.select(F.col("value").alias("index"), F.concat(F.lit(prefix), F.expr("uuid()")).alias("value"))


def generated_numbers_batch(spark: SparkSession, count: int, prefix: str = "Number-") -> DataFrame:
    """The bounded form of :func:`generated_numbers`: ``count`` rows."""
    return spark.range(count).select(F.col("id").alias("index"), F.concat(F.lit(prefix), F.expr("uuid()")).alias("value"))
