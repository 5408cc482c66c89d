"""Record-level transforms: projection, filters, flat maps, routing and merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.functions.text import epoch_seconds_to_timestamp


def with_event_time(df: DataFrame, seconds: str = "ts", out: str = "event_time") -> DataFrame:
    """Event time taken from an epoch-seconds field, as a timestamp."""
    return df.withColumn(out, epoch_seconds_to_timestamp(F.col(seconds)))


def filter_by_key(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def filter_odd(df: DataFrame, column: str) -> DataFrame:
    """Rows whose integer ``column`` is odd (negative odd values too; nulls dropped)."""
    return df.where(F.col(column) % 2 != 0)


def flat_map_cases(df: DataFrame, cases: Sequence[tuple[Column, Sequence[Column]]], keep: Sequence[str]) -> DataFrame:
    """Zero or more output values per row, chosen by the first matching case.

    ``cases`` pairs a condition with the list of values it emits; rows matching no case
    emit nothing.  Returns ``keep`` columns plus ``pos`` (0-based) and ``value``.
    """
    values = None
    for cond, outs in cases:
        arr = F.array(*[o.cast("string") for o in outs])
        values = F.when(cond, arr) if values is None else values.when(cond, arr)
    values = values.otherwise(F.array().cast("array<string>"))
    return df.select(*keep, F.posexplode(values).alias("pos", "value"))


def route(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str = "main", out: str = "route") -> DataFrame:
    """Tag each row with the first route whose condition holds, else ``default``.

    One pass tags every row exactly once; :func:`split_routes` then gives one DataFrame
    per route, or the tagged frame is written once with ``partitionBy(out)``.
    """
    tag = None
    for name, cond in routes:
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return df.withColumn(out, F.coalesce(tag, F.lit(default)) if tag is not None else F.lit(default))


def split_routes(tagged: DataFrame, names: Sequence[str], column: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route of a tagged frame (persist ``tagged`` first if it is costly)."""
    return {n: tagged.where(F.col(column) == F.lit(n)) for n in names}


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge same-shaped frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_map(left: DataFrame, right: DataFrame, left_fn: Column, right_fn: Column, out: str = "value") -> DataFrame:
    """Map two differently typed inputs to one column, one function per side, and merge them."""
    return left.select(left_fn.alias(out)).unionByName(right.select(right_fn.alias(out)))
