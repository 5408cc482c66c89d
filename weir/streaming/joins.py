"""Joins of two live streams of keyed marks (mark_id, key, ts) that forget rows which can't match any more.

Spark keeps the rows of both sides in checkpointed state and drops them by its watermark, which trails the slower of
the two streams. Both streams have to advance together. Rows without a key match nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join_stream(left: DataFrame, right: DataFrame, seconds: int, delay: int) -> DataFrame:
    """Pairs with equal keys whose times differ by at most ``seconds``; rows may be ``delay`` seconds out of order."""
    # A row exactly at the limit is still in time, so the limit lies a little before it.
    limit = f"{delay * 1000 + 1} milliseconds"

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        own = rows.where("key is not null").withColumn(f"{name}_time", F.timestamp_seconds("ts")).withWatermark(f"{name}_time", limit)
        return own.select(F.col("key").alias(f"{name}_key"), F.col("mark_id").alias(f"{name}_id"), F.col("ts").alias(f"{name}_ts"), f"{name}_time", *more)

    near = F.expr(
        f"left_key = right_key and right_time >= left_time - interval {seconds} seconds"
        f" and right_time <= left_time + interval {seconds} seconds"
    )
    pairs = side(left, "left").join(side(right, "right", "v"), near)
    return pairs.select(F.col("left_key").alias("key"), "left_id", "right_id", "left_ts", "right_ts", "v")


def window_join_stream(left: DataFrame, right: DataFrame, size: int) -> DataFrame:
    """Pairs with equal keys in the same window of ``size`` seconds; a window is dropped once both streams have passed it."""

    def side(rows: DataFrame, name: str) -> DataFrame:
        own = rows.where("key is not null").withColumn("time", F.timestamp_seconds("ts")).withWatermark("time", "0 seconds")
        # Only the window carries the watermark on, so that rows are kept as long as their window is open.
        return own.select("key", F.window("time", f"{size} seconds").alias("window"), F.col("mark_id").alias(f"{name}_id"), F.col("ts").alias(f"{name}_ts"))

    pairs = side(left, "left").join(side(right, "right"), ["key", "window"])
    return pairs.select("key", "left_id", "right_id", "left_ts", "right_ts", F.col("window.start").alias("window_start"))
