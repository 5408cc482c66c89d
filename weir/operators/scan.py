"""Segmented prefix scans: running aggregates that do not put a hot key in one task.

A running aggregate over ``Window.partitionBy(key).orderBy(order)`` sends every row of a
key to one task.  When one sensor, word or feed holds a large share of the rows, that
task does a large share of the job.  The scan below splits each key's ordered rows into
*blocks* (a coarse, monotone prefix of the order, usually a time bucket), then

1. runs the window inside each ``(key, block)`` partition,
2. aggregates each ``(key, block)`` to one row (map-side partial aggregation),
3. takes the running aggregate of earlier blocks over that small block table, and
4. joins the carry back on ``(key, block)`` and combines it with the in-block value.

Only associative operators are supported (``sum``, ``count``, ``max``, ``min``); ``max``
and ``min`` of structs give "arg-max" and "first row" style aggregates.  The join in
step 4 reuses the hash partitioning of step 1, so the rows are shuffled once; the extra
shuffles carry one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def _combine(op: str, carry: Column, inner: Column) -> Column:
    if op == "max":
        return F.greatest(carry, inner)
    if op == "min":
        return F.least(carry, inner)
    # sum and count: null only when both sides are null
    return F.when(carry.isNull() & inner.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    )


def segmented_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    blocks: Sequence[tuple[str, Column]],
    specs: Mapping[str, tuple[str, Column]],
    inclusive: bool = True,
    merge: bool = False,
) -> DataFrame:
    """Add one running-aggregate column per entry of ``specs``.

    ``keys``     non-null partition columns (may be empty for one global order);
    ``order``    the total order inside a key; rows tied on it must be exact copies;
    ``blocks``   ``(name, expr)`` pairs, a coarse prefix of ``order`` (monotone in it);
                 a block column already present in ``df`` (see :func:`with_blocks`) is kept;
                 with no blocks the scan is one window per key;
    ``specs``    ``out -> (op, value)`` with ``op`` in sum/count/max/min;
    ``inclusive`` include the current row (``True``) or only strictly earlier rows;
    ``merge``    for rows split from far fewer ones: by the size of their file Spark would
                 broadcast them all and leave the rest of the scan to one task.
    """
    if not blocks and not keys:
        raise ValueError("a scan over one global order needs blocks (see with_blocks)")
    if not blocks:
        # Every key fits in one task: a plain running window per key.
        frame = W.partitionBy(*keys).orderBy(*order).rowsBetween(W.unboundedPreceding, 0 if inclusive else -1)
        return df.select("*", *[_AGG[op](value).over(frame).alias(out) for out, (op, value) in specs.items()])
    bnames = [n for n, _ in blocks]
    x = df
    for name, expr in blocks:
        x = x.withColumn(name, expr)
    for out, (_, value) in specs.items():
        x = x.withColumn(f"__scan_v_{out}", value)

    totals = x.groupBy(*keys, *bnames).agg(
        *[_AGG[op](f"__scan_v_{out}").alias(f"__scan_t_{out}") for out, (op, _) in specs.items()]
    )
    carry_w = W.partitionBy(*keys).orderBy(*bnames).rowsBetween(W.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        *bnames,
        *[
            (F.max if op == "max" else F.min if op == "min" else F.sum)(f"__scan_t_{out}")
            .over(carry_w)
            .alias(f"__scan_c_{out}")
            for out, (op, _) in specs.items()
        ],
    )

    inner_w = (
        W.partitionBy(*keys, *bnames)
        .orderBy(*order)
        .rowsBetween(W.unboundedPreceding, 0 if inclusive else -1)
    )
    for out, (op, _) in specs.items():
        x = x.withColumn(f"__scan_i_{out}", _AGG[op](f"__scan_v_{out}").over(inner_w))

    y = x.join(carry.hint("merge") if merge else carry, on=[*keys, *bnames], how="inner")
    for out, (op, _) in specs.items():
        y = y.withColumn(out, _combine(op, F.col(f"__scan_c_{out}"), F.col(f"__scan_i_{out}")))
    drop = [c for c in y.columns if c.startswith("__scan_")] + [b for b in bnames if b not in df.columns]
    return y.drop(*drop)


def time_block(ts: Column, width_seconds: float) -> Column:
    """Block number of a timestamp column: whole multiples of ``width_seconds`` since 1970."""
    width_us = int(round(width_seconds * 1_000_000))
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("bigint")


def seconds_block(ts_seconds: Column, width_seconds: int) -> Column:
    """Block number of an epoch-seconds column."""
    return F.floor(ts_seconds / F.lit(width_seconds)).cast("bigint")


# Rows one task should sort; keys with more rows are cut into time blocks.
ROWS_PER_BLOCK = 250_000


def in_small_tasks(df: DataFrame, rows: int, *columns: str | Column) -> DataFrame:
    """``df``, which has ``rows`` rows, shuffled by ``columns`` so that a task gets about ``ROWS_PER_BLOCK`` of them.

    Left as it is if all rows are few enough for one task. The number of tasks grows with the rows, so the
    memory of a task doesn't.
    """
    return df.repartition(-(-rows // ROWS_PER_BLOCK), *columns) if rows > ROWS_PER_BLOCK else df


def aggregate_blocks(
    df: DataFrame, rows: int, keys: Sequence[str], blocks: Sequence[tuple[str, Column]], specs: Mapping[str, tuple[str, Column]]
) -> DataFrame:
    """``specs`` of each group of ``keys``, for the ``rows`` rows that a scan over ``blocks`` of :func:`with_blocks` returned.

    A group may reach over many blocks. Each block is aggregated where the scan left it, so a large group isn't
    brought together in one task; what is left of the blocks is then dealt to small tasks.
    """
    names = [name for name, _ in blocks]
    found = df.groupBy(*keys, *names).agg(*[_AGG[op](value).alias(out) for out, (op, value) in specs.items()])
    if not names:
        return found
    merged = [(F.sum if op == "count" else _AGG[op])(out).alias(out) for out, (op, _) in specs.items()]
    return in_small_tasks(found, rows, *keys).groupBy(*keys).agg(*merged)


def _width_us(n: Column, quarters: Column, rows_per_block: int) -> Column:
    """Block width that gives about ``rows_per_block`` rows where most rows are.

    The middle half of the times sets it, so a stray time makes one more block and not wider ones.
    """
    middle = F.try_subtract(quarters[1], quarters[0]) + F.lit(1)
    return F.greatest(F.lit(1.0), F.ceil(middle * (2.0 * rows_per_block) / n)).cast("bigint")


def _quarters(time: str) -> Column:
    return F.percentile_approx(time, [0.25, 0.75], 1000)


def block_width_us(df: DataFrame, time_us: Column, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Block width (microseconds) giving about ``rows_per_block`` rows per block of one global time order.

    One aggregate over the time column; run it on the raw input rather than on a
    derived frame whose computation it would repeat.
    """
    times = df.select(time_us.alias("t")).agg(F.count("t").alias("n"), _quarters("t").alias("q"))
    width = times.select(_width_us(F.col("n"), F.col("q"), rows_per_block).alias("w")).where("n > 0").first()
    return width["w"] if width else 1_000_000


def with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    time_us: Column,
    out: str = "__blk",
    rows_per_block: int = ROWS_PER_BLOCK,
    width_us: int | None = None,
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Block column ``out`` sized from the data, for :func:`segmented_scan`.

    Returns the frame and the ``blocks`` argument for the scan: empty when no key needs
    splitting, in which case no column is added and the scan is a plain window per key.

    ``time_us`` is the leading order column as an integer (e.g. ``unix_micros``).

    * Without keys (one global order) the block width is ``width_us`` or, when not
      given, :func:`block_width_us` of ``df``.
    * With keys, every key with more than ``rows_per_block`` rows gets a block width of its own
      from a table that is broadcast (it has less than one row for ``rows_per_block`` rows of input);
      every other key is one block.
    """
    t = "__blk_t"
    x = df.withColumn(t, time_us)
    if not keys:
        width = width_us or block_width_us(df, time_us, rows_per_block)
        return x.withColumn(out, F.floor(F.col(t) / F.lit(width)).cast("bigint")).drop(t), [(out, F.col(out))]

    counts = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), _quarters(t).alias("q"))
    rows, most = _sizes(counts)
    if most <= rows_per_block:
        return in_small_tasks(df, rows, *keys), []
    widths = counts.where(F.col("n") > rows_per_block).select(*keys, _width_us(F.col("n"), F.col("q"), rows_per_block).alias("__blk_w"))
    # A shuffle by key would put all rows of a large key into one task.
    x = x.join(F.broadcast(widths), on=list(keys), how="left")
    block = F.when(F.col("__blk_w").isNull(), F.lit(0)).otherwise(F.floor(F.col(t) / F.col("__blk_w")))
    x = x.withColumn(out, block.cast("bigint")).drop(t, "__blk_w")
    return in_small_tasks(x, rows, *keys, out), [(out, F.col(out))]


def _sizes(counts: DataFrame) -> tuple[int, int]:
    """Rows of all keys and of the largest one, from a table with the rows ``n`` of each."""
    found = counts.agg(F.sum("n").alias("rows"), F.max("n").alias("most")).first()
    return found["rows"] or 0, found["most"] or 0


def with_key_blocks(
    df: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[tuple[str, Column]],
    rows_per_block: int = ROWS_PER_BLOCK,
) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Apply fixed ``blocks`` only to keys with more than ``rows_per_block`` rows.

    For orders without one numeric time column (for example file, line and position). All
    other keys get constant blocks, so they run as one window each and add one row to the
    block table.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    rows, most = _sizes(counts)
    if most <= rows_per_block:
        return in_small_tasks(df, rows, *keys), []
    large = counts.where(F.col("n") > rows_per_block).select(*keys, F.lit(True).alias("__hot"))
    x = df.join(F.broadcast(large), on=list(keys), how="left")
    for name, expr in blocks:
        # A constant (not null, which would not join) for keys that are not split.
        const = F.lit(0).cast(df.select(expr.alias(name)).schema[name].dataType)
        x = x.withColumn(name, F.when(F.col("__hot"), expr).otherwise(const))
    names = [name for name, _ in blocks]
    return in_small_tasks(x.drop("__hot"), rows, *keys, *names), [(name, F.col(name)) for name in names]
