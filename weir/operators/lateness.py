"""Watermarks and late data on tables, in exact arrival order.

A stream's watermark trails the largest event time seen so far.  On a table with an
arrival column the same rule is applied exactly: for each row, ``m`` is the largest
event time among rows that arrived strictly earlier (ties broken by a delivery id).
With a tumbling window ending at ``end``, a delay ``d`` and an allowed lateness ``L``,
a row is

* ``on_time``  when there is no earlier row or ``m < end + d`` (it is in the first firing),
* ``revision`` when ``end + d <= m < end + d + L`` (the window fires again with it),
* ``too_late`` when ``m >= end + d + L`` (dropped, or sent to a late output).

``m`` is a global running maximum.  It is computed with a segmented scan over arrival
time blocks, so no task holds more than one block of rows.  Exact copies (equal in
every column) are first collapsed into one row with a ``copies`` count by a map-side
partial aggregation, so a hot group of copies never lands whole in one task, and
copies never count as "earlier" than each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from weir.functions.text import MAX_EPOCH_SECONDS
from weir.operators.scan import ROWS_PER_BLOCK, block_width_us, in_small_tasks, segmented_scan, with_blocks
from weir.operators.windows import tumbling_seconds

ON_TIME, REVISION, TOO_LATE = "on_time", "revision", "too_late"


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct combination of ``columns`` with its number of ``copies``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def expand_copies(df: DataFrame) -> DataFrame:
    """Undo :func:`collapse_copies`: each row repeated ``copies`` times."""
    return df.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("__copy", "copies")


def with_prior_max(
    df: DataFrame,
    value: Column,
    arrival: str,
    tiebreak: Sequence[Column],
    rows_per_block: int = ROWS_PER_BLOCK,
    out: str = "prior_max",
    keys: Sequence[str] = (),
    width_us: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly earlier in ``(arrival, *tiebreak)``.

    Rows must be distinct in that order (collapse copies first).  Null when no earlier row
    has a value.  Arrival time is cut into blocks of about ``rows_per_block`` rows;
    pass ``width_us`` (see :func:`arrival_block_width`) to size them from the raw input.
    """
    order = [F.col(arrival), *tiebreak]
    x, blocks = with_blocks(df, keys, F.unix_micros(F.col(arrival)), rows_per_block=rows_per_block, width_us=width_us)
    out_df = segmented_scan(x, keys, order, blocks, {out: ("max", value)}, inclusive=False)
    return out_df.drop(*[b for b, _ in blocks])


def arrival_block_width(raw: DataFrame, arrival: str = "arrival", rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Arrival block width for :func:`with_prior_max`, measured on the raw input."""
    return block_width_us(raw, F.unix_micros(F.col(arrival)), rows_per_block)


def lateness_class(m: Column, end: Column, delay: int, lateness: int = 0) -> Column:
    """``on_time`` / ``revision`` / ``too_late`` of a row whose window ends at ``end`` (seconds).

    No event time reaches a limit beyond the range of bigint, so such a limit is never passed.
    """

    def before(seconds: int) -> Column:
        return F.coalesce(m < F.try_add(end, F.lit(seconds)), F.lit(True))

    return (
        F.when(before(delay), F.lit(ON_TIME))
        .when(before(delay + lateness), F.lit(REVISION))
        .otherwise(F.lit(TOO_LATE))
    )


def classify(
    collapsed: DataFrame,
    ts: str,
    arrival: str,
    tiebreak: Sequence[Column],
    size: int,
    delay: int,
    lateness: int,
    rows_per_block: int = ROWS_PER_BLOCK,
    width_us: int | None = None,
) -> DataFrame:
    """Add ``start_s``, ``end_s`` (window bounds in seconds), ``prior_max`` and ``class``."""
    start, end = tumbling_seconds(F.col(ts), size)
    x = collapsed.withColumn("start_s", start).withColumn("end_s", end)
    x = with_prior_max(x, F.col(ts), arrival, tiebreak, rows_per_block, width_us=width_us)
    return x.withColumn("class", lateness_class(F.col("prior_max"), F.col("end_s"), delay, lateness))


def firings(
    classified: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    value: str | None = None,
    ids: str | None = None,
    rows: int = 0,
) -> DataFrame:
    """Window results with allowed lateness: one row per firing.

    Firing 0 holds the ``on_time`` rows of a window (only if there are any); each
    ``revision`` row, in ``order`` and each copy separately, makes the next firing, which
    holds all on-time and revision rows of the window up to and including it.  Returns
    ``keys``, ``start_s``, ``end_s``, ``revision``, ``row_count`` and, when asked,
    ``vc_sum`` (sum of ``value``) and ``ids`` (ascending, copies repeated).  ``rows``, the number
    of rows if known, sets into how many tasks they are dealt.

    One shuffle by window: an unordered window over the group gives the on-time totals
    once per group, an ordered running frame gives each revision's running totals, and
    the group's first row (on-time rows sort first) carries firing 0.
    """
    group = [*keys, "start_s", "end_s"]
    is_rev = F.col("class") == REVISION
    on = F.col("class") == ON_TIME
    x = classified.where(F.col("class") != TOO_LATE)
    # Revision copies are separate firings; on-time copies only add weight.
    x = x.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.when(is_rev, F.col("copies")).otherwise(F.lit(1)).cast("int"))))
    x = x.withColumn("__w", F.when(is_rev, F.lit(1)).otherwise(F.col("copies")))
    x = in_small_tasks(x, rows, *group)
    whole = W.partitionBy(*group)
    ordered = W.partitionBy(*group).orderBy(is_rev.cast("int"), *order, F.col("__copy"))
    running = ordered.rowsBetween(W.unboundedPreceding, 0)
    x = x.withColumn("__on_n", F.sum(F.when(on, F.col("__w"))).over(whole))
    x = x.withColumn("__rev_k", F.sum(F.when(is_rev, F.lit(1))).over(running))
    x = x.withColumn("__first", F.row_number().over(ordered) == 1)
    if value:
        v = F.col(value).cast("bigint")
        x = x.withColumn("__on_sum", F.sum(F.when(on, v * F.col("__w"))).over(whole))
        x = x.withColumn("__rev_sum", F.sum(F.when(is_rev, v)).over(running))
    if ids:
        x = x.withColumn("__on_ids", F.flatten(F.collect_list(F.when(on, F.array_repeat(F.col(ids), F.col("__w").cast("int")))).over(whole)))
        x = x.withColumn("__rev_ids", F.collect_list(F.when(is_rev, F.col(ids))).over(running))

    # Each row yields at most one firing: the group's first row, if on time, fires 0;
    # every revision row fires its running number.  One filter keeps it a single pass.
    x = x.where((F.col("__first") & on) | is_rev)
    zero = F.lit(0)
    k = F.when(is_rev, F.col("__rev_k")).otherwise(zero)
    cols = [*group, k.cast("int").alias("revision"),
            (F.coalesce(F.col("__on_n"), zero) + k).cast("bigint").alias("row_count")]
    if value:
        both = F.coalesce(F.col("__on_sum"), zero) + F.coalesce(F.col("__rev_sum"), zero)
        rev_total = F.when(F.col("__on_sum").isNull() & F.col("__rev_sum").isNull(), F.lit(None)).otherwise(both)
        cols.append(F.when(is_rev, rev_total).otherwise(F.col("__on_sum")).cast("bigint").alias("vc_sum"))
    if ids:
        arr = F.when(is_rev, F.concat(F.col("__on_ids"), F.col("__rev_ids"))).otherwise(F.col("__on_ids"))
        cols.append(F.array_sort(arr).alias("ids"))
    return x.select(*cols)


def watermark_columns(prior_max: Column, ts: Column, delay_seconds: int) -> list[Column]:
    """Watermark ``m - delay - 1 ms`` (timestamp), how far behind it the row is (ms), and lateness."""
    # try_ arithmetic: a bad clock value gives null instead of failing the job
    wm_ms = F.try_subtract(F.try_multiply(prior_max, F.lit(1000)), F.lit(delay_seconds * 1000 + 1))
    behind = F.try_subtract(wm_ms, F.try_multiply(ts, F.lit(1000)))
    return [
        F.when(F.abs(wm_ms) <= F.lit(MAX_EPOCH_SECONDS * 1000), F.timestamp_millis(wm_ms)).alias("watermark"),
        behind.alias("behind_ms"),
        F.coalesce(behind >= 0, F.lit(False)).alias("late"),
    ]
