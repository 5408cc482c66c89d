"""Assigns documents to shards through a weighted tree of regions, racks and shards.

At each level a document draws an exponential waiting time for every child, with the child's
weight as its rate, and goes to the child with the shortest one. A draw depends only on the
document and the child, so a change of weights moves documents only into subtrees that gained
weight or out of subtrees that lost some.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
SHARDS = 24


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    number: int
    weight: float = 1.0


def layout(shards: int) -> list[Shard]:
    """Regions of RACKS_PER_REGION racks with SHARDS_PER_RACK equal shards each."""
    return [Shard(i // (SHARDS_PER_RACK * RACKS_PER_REGION), i // SHARDS_PER_RACK, i) for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """One more shard, in a region of its own: it takes documents, and no others move."""
    free = [max((getattr(s, level) for s in tree), default=-1) + 1 for level in ("region", "rack", "number")]
    return [*tree, Shard(*free, weight)]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that ``key`` belongs to. Missing keys share one shard."""
    return _descend(key, tree, ("region", "rack", "number"))


def _descend(key: Column, tree: list[Shard], levels: tuple[str, ...]) -> Column:
    level, *below = levels
    children = sorted({getattr(s, level) for s in tree})
    if len(children) == 1:
        return _descend(key, tree, tuple(below)) if below else F.lit(children[0])
    waits = []
    for child in children:
        weight = sum(s.weight for s in tree if getattr(s, level) == child)
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(child), key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        waits.append(F.struct((-F.log(draw) / F.lit(weight)).alias("wait"), F.lit(child).alias("child")))
    chosen = F.least(*waits)["child"]
    if not below:
        return chosen
    out = F.lit(None).cast("int")
    for child in children:
        own = _descend(key, [s for s in tree if getattr(s, level) == child], tuple(below))
        out = F.when(chosen == child, own).otherwise(out)
    return out


def with_slots(rows: DataFrame, key: str, shard: str, tie: list[str], rows_per_bucket: int = 100_000) -> DataFrame:
    """Adds ``slot``: a number from 0 without gaps in each shard.

    Rows are numbered within hash buckets of the key, and each bucket begins where the ones before it
    end, so a shard is never sorted by one task.
    """
    from pyspark.sql import Window

    buckets = max(1, -(-rows.count() // rows_per_bucket))
    bucket = F.pmod(F.xxhash64(F.lit("slot"), *[F.col(c) for c in (key, *tie)]), F.lit(buckets)).cast("int")
    rows = rows.withColumn("bucket", bucket)
    sizes = rows.groupBy(shard, "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy(shard).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(shard, "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    numbered = rows.withColumn("at", F.row_number().over(Window.partitionBy(shard, "bucket").orderBy(key, *tie)))
    joined = numbered.join(firsts, [shard, "bucket"])
    return joined.withColumn("slot", F.col("first") + F.col("at") - 1).drop("bucket", "first", "at")


def shard_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Shard and slot of each document (doc_id, text), and its shard after one more is added.

    Size is the UTF-8 length of the text, none if missing, and 8. Equal rows get slots of their
    own; documents without a doc_id share a shard. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    slotted = with_slots(sized, "doc_id", "shard", ["text_crc32", "size"])
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of three regions."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), layout(SHARDS))
