"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from; rows without an id are in the other three."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_by_value(rows: DataFrame, column: str, per_value: int, key: str = "doc_id") -> tuple[DataFrame, dict]:
    """About ``per_value`` rows of each value of ``column``, drawn by a hash of ``key``, and all values' counts.

    For columns with few values. Rows with a missing value are left out.
    """
    rows = rows.where(F.col(column).isNotNull())
    counts = {r[column]: r["count"] for r in rows.groupBy(column).count().collect()}
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = [(F.col(column) == v) & (draw < per_value / n) for v, n in counts.items()]
    # Only ids that repeat very often could exceed the limit.
    return rows.where(reduce(or_, picked, F.lit(False))).limit(2 * per_value * max(1, len(counts))), counts
