"""Running (per-row) aggregates per key, in a caller-given order.

Each emits one row per input row holding the aggregate over the key's rows up to and
including it, so a key's first row passes through with its own values.  All of them
run on :func:`weir.operators.scan.segmented_scan`, which splits a hot key's rows into
time blocks instead of sending the whole key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.operators.scan import segmented_scan


def running_first_and_max(
    df: DataFrame, key: str, order: Sequence[Column], blocks, value: str, first_fields: Sequence[str]
) -> DataFrame:
    """Running maximum of ``value``; ``first_*`` columns hold ``first_fields`` of the key's first row."""
    first = F.struct(*order, *[F.col(f).alias(f"f_{f}") for f in first_fields])
    out = segmented_scan(df, [key], order, blocks, {"__first": ("min", first), "__max": ("max", F.col(value))})
    return out.select(
        "*", *[F.col(f"__first.f_{f}").alias(f"first_{f}") for f in first_fields], F.col("__max").alias(f"max_{value}")
    ).drop("__first", "__max")


def running_max_by(
    df: DataFrame, key: str, order: Sequence[Column], blocks, value: str, fields: Sequence[str]
) -> DataFrame:
    """The whole row holding the largest non-null ``value`` so far; the earliest wins a tie.

    Until a row with a non-null value is seen, the best row is the key's first row.
    Adds ``best_<field>`` for each of ``fields``.  ``order`` must be numeric (use
    ``unix_micros`` for timestamps) so that "earlier" can rank higher.
    """
    # Larger is better: has a value, then the value, then earlier in the order.
    rank = F.struct(
        F.col(value).isNotNull().alias("has"),
        F.col(value).alias("v"),
        *[(-o).alias(f"o{i}") for i, o in enumerate(order)],
        *[F.col(f).alias(f"f_{f}") for f in fields],
    )
    out = segmented_scan(df, [key], order, blocks, {"__best": ("max", rank)})
    return out.select("*", *[F.col(f"__best.f_{f}").alias(f"best_{f}") for f in fields]).drop("__best")


def running_fold(
    df: DataFrame, key: str, order: Sequence[Column], blocks, total: str, first_fields: Sequence[str]
) -> DataFrame:
    """Left fold that keeps the first row's ``first_fields`` and sums ``total`` (nulls skipped)."""
    first = F.struct(*order, *[F.col(f).alias(f"f_{f}") for f in first_fields])
    out = segmented_scan(
        df, [key], order, blocks, {"__first": ("min", first), "__sum": ("sum", F.col(total).cast("bigint"))}
    )
    return out.select(
        "*", *[F.col(f"__first.f_{f}").alias(f"first_{f}") for f in first_fields], F.col("__sum").alias(f"sum_{total}")
    ).drop("__first", "__sum")


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column], blocks, out: str = "n") -> DataFrame:
    """1-based position of each row within its key (duplicates counted separately)."""
    return segmented_scan(df, keys, order, blocks, {out: ("sum", F.lit(1).cast("bigint"))})
