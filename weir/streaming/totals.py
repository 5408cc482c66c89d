"""Keyed running totals on a stream, kept in checkpointed state and restartable.

The aggregation runs in update mode: each micro-batch emits the keys whose totals
changed.  ``foreachBatch`` writes those rows under ``batch_id=<id>`` with overwrite, so a
replayed micro-batch replaces its own output instead of adding to it.  The latest total
per key is the row from the highest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.streaming.runner import run_with_restart


def start_keyed_totals(
    stream: DataFrame, keys: Sequence[str], aggs: Sequence[Column], out: str, checkpoint: str, legs: int = 2
) -> None:
    """Maintain ``aggs`` per ``keys`` over ``stream`` and write every update to ``out``.

    Runs the stream to the end of the available input ``legs`` times from one checkpoint,
    i.e. stopped and restarted ``legs - 1`` times.
    """
    totals = stream.groupBy(*keys).agg(*aggs)

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_with_restart(lambda: totals.writeStream.outputMode("update").foreachBatch(_write), checkpoint, legs)


def latest_totals(spark: SparkSession, out: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest row per key among all written updates."""
    updates = spark.read.parquet(out)
    latest = updates.groupBy(*keys).agg(
        *[F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values]
    )
    return latest
