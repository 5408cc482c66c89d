"""Running streams to completion, stopping and restarting them from their checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Partitions that keep the state of a stream with many small batches.
STATE_PARTITIONS = 16


@contextmanager
def state_partitions(spark: SparkSession, most: int = STATE_PARTITIONS) -> Iterator[None]:
    """A stream that is first started in here keeps its state in at most ``most`` partitions.

    In every batch each partition has a task, and each task tells the driver about the state of all partitions, so what
    the driver gets from a batch grows with their square.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(most, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop (``trigger(availableNow=True)``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_with_restart(make_writer: Callable[[], DataStreamWriter], checkpoint: str, legs: int = 2) -> None:
    """Run a stream, stop it, and restart it from the same checkpoint ``legs - 1`` times.

    Each leg processes what is available and stops; a restarted leg resumes after the
    last committed micro-batch.  Output must not change across the legs.
    """
    for _ in range(legs):
        run_available(make_writer(), checkpoint)


def stream_to_parquet(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder with Spark's exactly-once file sink."""
    run_with_restart(lambda: stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
