"""Two-input joins on one key: window, interval and full-history joins (all inner), and as-of joins.

Null keys never match.  Time-bounded joins add a time bucket to the equi-join key, so
a hot key is cut into short spans and no key's rows are paired wholesale before the
time condition is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from weir.functions.text import epoch_seconds_to_timestamp
from weir.operators.windows import tumbling_seconds


def window_join(left: DataFrame, right: DataFrame, key: str, lts: str, rts: str, size: int) -> DataFrame:
    """Pairs with equal key in the same tumbling event-time window of ``size`` seconds.

    Both inputs must have distinct column names apart from ``key``.  Adds ``window_start``.
    """
    l = left.withColumn("__w", tumbling_seconds(F.col(lts), size)[0])
    r = right.withColumn("__w", tumbling_seconds(F.col(rts), size)[0])
    return l.join(r, on=[key, "__w"], how="inner").withColumn("window_start", epoch_seconds_to_timestamp("__w")).drop("__w")


def interval_join(
    left: DataFrame, right: DataFrame, key: str, lts: str, rts: str, lower: int, upper: int, bucket: int | None = None
) -> DataFrame:
    """Pairs with equal key and ``lts + lower <= rts <= lts + upper`` (both ends inclusive).

    Right rows are placed in buckets of ``bucket`` seconds; each left row lists the
    (at most two, with the default size) buckets its range touches, and the join runs on
    ``(key, bucket)`` followed by the exact range test.  Every pair is found once.
    """
    size = bucket or max(1, upper - lower + 1)

    def shifted(by: int) -> Column:
        # A limit beyond the range of bigint is the range's own end.
        end = (1 << 63) - 1 if by > 0 else -(1 << 63)
        return F.coalesce(F.try_add(F.col(lts), F.lit(by)), F.lit(end))

    earliest, latest = shifted(lower), shifted(upper)
    left = left.withColumn("__b", F.explode(F.sequence(F.floor(earliest / size), F.floor(latest / size))))
    right = right.withColumn("__b", F.floor(F.col(rts) / size))
    joined = left.where(F.col(lts).isNotNull()).join(right, on=[key, "__b"], how="inner")
    return joined.where((F.col(rts) >= earliest) & (F.col(rts) <= latest)).drop("__b")


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, version: str) -> DataFrame:
    """Each of ``rows`` with the version of its key in force at time ``at``; without one, the version's columns are null.

    A version holds from ``since`` until the key's next one; of several with equal ``since`` the largest ``version`` holds. For
    versions that are few for each key, such as a registry: they become ranges that don't overlap, so a row meets
    one version only, and a key with very many rows is broadcast to or split among tasks by adaptive execution.
    """
    facts = [c for c in versions.columns if c not in (key, since)]
    latest = versions.where(F.col(key).isNotNull()).groupBy(key, since).agg(F.max_by(F.struct(*facts), version).alias("__v"))
    until = F.lead(since).over(W.partitionBy(key).orderBy(since))
    ranges = latest.select(F.col(key).alias("__key"), F.col(since).alias("__since"), until.alias("__until"), "__v")
    holds = (F.col(at) >= F.col("__since")) & (F.col("__until").isNull() | (F.col(at) < F.col("__until")))
    joined = rows.join(ranges, (F.col(key) == F.col("__key")) & holds, "left")
    return joined.select(*rows.columns, *[F.col(f"__v.{c}").alias(c) for c in facts])


def full_history_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Every pair of rows with equal key, over all history and in any arrival order.

    The result is by definition the per-key product of both sides; adaptive execution
    splits a skewed key's partitions across tasks.
    """
    return left.join(right, on=key, how="inner")
