"""Data distribution: which shard each row goes to, and optionally the exchange that moves it.

Each operator returns the rows unchanged plus an integer ``shard`` column.  The shard is
computed where the row is, with the same rule Spark's exchange would apply, so a job
that only needs the assignment shuffles nothing; ``move=True`` also performs the
exchange, after which ``spark_partition_id()`` equals ``shard``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Low bits of monotonically_increasing_id(): the row's position within its partition.
_ROW_IN_PARTITION = (1 << 33) - 1


def _row_index() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))


def partition_by_key(df: DataFrame, n: int, *keys: str, move: bool = False) -> DataFrame:
    """Equal keys (nulls included) get one shard: Spark's hash partitioning,
    ``pmod(murmur3(keys), n)``."""
    if move:
        return df.repartition(n, *keys).withColumn("shard", F.spark_partition_id())
    return df.withColumn("shard", F.pmod(F.hash(*keys), F.lit(n)).cast("int"))


def partition_random(df: DataFrame, n: int, seed: int = 17, move: bool = False) -> DataFrame:
    """A uniformly random shard per row, independent of its values.

    The draw is seeded per input partition, so a retried task redraws the same shards
    for the same rows and no row moves between shards.
    """
    out = df.withColumn("shard", F.floor(F.rand(seed) * n).cast("int"))
    return _place(out, n) if move else out


def partition_rebalance(df: DataFrame, n: int, move: bool = False) -> DataFrame:
    """Round-robin over ``n`` shards within each input partition (starting at an offset
    given by the partition), which spreads even a single hot key evenly: shard counts
    differ by at most one per input partition."""
    shard = F.pmod(F.spark_partition_id() + _row_index(), F.lit(n)).cast("int")
    out = df.withColumn("shard", shard)
    return _place(out, n) if move else out


def partition_rescale(df: DataFrame, n: int, move: bool = False) -> DataFrame:
    """Change the parallelism among neighbouring partitions only.

    Shrinking maps consecutive input partitions to one shard; growing splits each input
    partition round-robin over its own consecutive shards.  With ``move=True`` a shrink
    merges partitions without a shuffle (``coalesce``) and a growth uses an exchange.
    """
    current = df.rdd.getNumPartitions()
    if move:
        moved = df.coalesce(n) if n <= current else _place(_rescale_shard(df, n, current), n).drop("shard")
        return moved.withColumn("shard", F.spark_partition_id())
    return _rescale_shard(df, n, current)


def _rescale_shard(df: DataFrame, n: int, current: int) -> DataFrame:
    pid = F.spark_partition_id()
    if n <= current:
        shard = F.floor(pid * n / current)
    else:
        first = F.floor(pid * n / current)
        shard = first + F.pmod(_row_index(), F.floor((pid + 1) * n / current) - first)
    return df.withColumn("shard", shard.cast("int"))


def partition_broadcast(df: DataFrame, n: int) -> DataFrame:
    """A copy of every row for each shard ``0..n-1`` (``n`` times the rows)."""
    return df.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn("shard", F.col("shard").cast("int"))


def partition_global(df: DataFrame, move: bool = False) -> DataFrame:
    """Assign every row to shard 0; ``move=True`` also gathers the rows into one partition,
    which is only sensible for a small final result."""
    out = df.withColumn("shard", F.lit(0))
    return out.repartition(1) if move else out


def partition_custom(df: DataFrame, n: int, shard: Column, move: bool = False) -> DataFrame:
    """A user rule picks the shard; the value is used as the partition id, not hashed again."""
    out = df.withColumn("shard", shard.cast("int"))
    return _place(out, n) if move else out


def _place(df: DataFrame, n: int) -> DataFrame:
    """Move each row to the partition named by its ``shard`` column."""
    return df.repartitionById(n, F.col("shard"))
