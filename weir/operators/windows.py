"""Window assignment and evaluation: time, session, count and global windows.

Time windows are half-open ``[start, start + size)`` aligned to multiples of the size
since 1970.  Windows exist only where rows fall, so empty windows emit nothing.
Aggregations use Spark's partial (map-side) aggregation; window contents are only
collected where a result asks for them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.functions.text import epoch_seconds_to_timestamp, millis_text
from weir.operators.scan import in_small_tasks, segmented_scan
from weir.session import checkpoint_root


# ---------------------------------------------------------------- assignment

def tumbling_seconds(ts_seconds: Column, size: int) -> tuple[Column, Column]:
    """Start and end (epoch seconds) of the tumbling window holding an epoch-seconds value.

    A bound beyond the range of bigint is null.
    """
    within = F.pmod(ts_seconds, F.lit(size))
    return F.try_subtract(ts_seconds, within), F.try_add(ts_seconds, F.lit(size) - within)


def with_event_window(df: DataFrame, ts: str, size: int) -> DataFrame:
    """Add ``window_start``/``window_end`` timestamps of the event-time window of ``ts`` (seconds)."""
    start, end = tumbling_seconds(F.col(ts), size)
    return df.withColumn("window_start", epoch_seconds_to_timestamp(start)).withColumn("window_end", epoch_seconds_to_timestamp(end))


def time_window(ts: str, size: str, slide: str | None = None) -> Column:
    """Spark's window struct over a timestamp column, tumbling or sliding."""
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def window_bounds(w: str = "w") -> list[Column]:
    return [F.col(f"{w}.start").alias("window_start"), F.col(f"{w}.end").alias("window_end")]


def bound_texts(start: str = "window_start", end: str = "window_end") -> list[Column]:
    return [millis_text(F.col(start)).alias("start_text"), millis_text(F.col(end)).alias("end_text")]


# ---------------------------------------------------------------- evaluation helpers

def ordered_ids(order: Sequence[Column], id_col: Column, copies: Column | None = None) -> Column:
    """Aggregate: the ids of a group's rows in ``order``; ``copies`` repeats an id."""
    item = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], id_col.alias("id"),
                    (copies if copies is not None else F.lit(1)).cast("int").alias("n"))
    rows = F.array_sort(F.collect_list(item))
    return F.flatten(F.transform(rows, lambda r: F.array_repeat(r["id"], r["n"])))


def first_in_order(order: Sequence[Column], fields: dict[str, Column]) -> Column:
    """Aggregate: a struct with ``fields`` of the group's first row in ``order``."""
    return F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], *[c.alias(n) for n, c in fields.items()]))


def sum_or_null(c: Column) -> Column:
    """Sum of non-null values as bigint; null when there are none."""
    return F.sum(c.cast("bigint"))


# ---------------------------------------------------------------- session windows

def sessions(
    df: DataFrame,
    key: str,
    time_us: Column,
    gap_us: Column,
    tiebreak: Column,
    blocks,
) -> DataFrame:
    """Tag rows with the session they belong to.

    Each row covers ``[t, t + gap)``; ranges of a key that overlap or touch merge
    transitively.  Sorted by ``t``, a row starts a session exactly when ``t`` is beyond
    the largest end of all earlier rows, so two running maxima find every session without
    collecting a key's rows: the first finds starts, the second carries the latest start
    forward.  Adds ``session_start_us`` and ``row_end_us``.
    """
    order = [time_us, tiebreak]
    x = df.withColumn("__t", time_us).withColumn("row_end_us", time_us + gap_us)
    x = segmented_scan(x, [key], order, blocks, {"__prev_end": ("max", F.col("row_end_us"))}, inclusive=False)
    x = x.withColumn("__start", F.when(F.col("__prev_end").isNull() | (F.col("__t") > F.col("__prev_end")), F.col("__t")))
    if blocks:
        # The second scan reads its input twice (block totals and rows); materialise the
        # first scan once in the shared checkpoint folder instead of computing it twice.
        checkpoint_root(df.sparkSession)
        x = x.checkpoint(eager=True)
        x = in_small_tasks(x, x.count(), key, *[expr for _, expr in blocks])
    x = segmented_scan(x, [key], order, blocks, {"session_start_us": ("max", F.col("__start"))})
    return x.drop("__t", "__prev_end", "__start")


# ---------------------------------------------------------------- count windows

def count_window_tumbling(numbered: DataFrame, key: str, n: str, size: int, aggs: Sequence[Column]) -> DataFrame:
    """One result per full group of ``size`` consecutive rows of a key (trailing partial ignored).

    ``numbered`` carries a 1-based row number ``n`` per key.
    """
    g = numbered.withColumn("window_no", F.floor((F.col(n) - 1) / size).cast("bigint") + 1)
    return (
        g.groupBy(key, "window_no")
        .agg(F.count(F.lit(1)).alias("row_count"), *aggs)
        .where(F.col("row_count") == size)
    )


def count_window_sliding(numbered: DataFrame, key: str, n: str, size: int, slide: int, aggs: Sequence[Column]) -> DataFrame:
    """After every ``slide`` rows of a key, a result over its last ``size`` rows.

    A firing at row ``m`` (a multiple of ``slide``) holds rows ``max(1, m - size + 1)..m``;
    each row is copied only into the firings that hold it.
    """
    fire = F.filter(
        F.sequence(F.col(n), F.col(n) + size - 1),
        lambda m: F.pmod(m, F.lit(slide)) == 0,
    )
    g = numbered.withColumn("end_row", F.explode(fire))
    return (
        g.groupBy(key, "end_row")
        .agg(F.count(F.lit(1)).alias("row_count"), F.max(n).alias("__last"), *aggs)
        .where(F.col("__last") == F.col("end_row"))
        .drop("__last")
    )


# ---------------------------------------------------------------- global windows

def global_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    blocks,
    contents: dict[str, tuple[str, Column]],
    fire_when: Column,
) -> DataFrame:
    """One endless window per key that fires only where ``fire_when`` holds.

    ``contents`` are running aggregates of the window so far (``out -> (op, value)``, as
    in :func:`weir.operators.scan.segmented_scan`); each firing row reports them at the
    row that fired it.  Without a firing the window emits nothing.
    """
    return segmented_scan(df, keys, order, blocks, contents).where(fire_when)


# ---------------------------------------------------------------- user function over windows

def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    whole_groups: bool = False,
) -> DataFrame:
    """Run a user pandas function over all rows of each window (``keys`` include the window).

    With ``whole_groups=True`` the function receives several complete windows at once
    and groups them itself (vectorised); otherwise it is called once per window.
    """
    from weir.functions.udf import grouped_map

    return grouped_map(df, keys, fn, schema, whole_groups=whole_groups)
