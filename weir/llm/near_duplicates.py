"""Groups of near-duplicate documents with b-bit MinHash.

Documents with equal shingle sets are one node from the start. Nodes that share a band of
minima are candidates. Each keeps only the low bits of its minima, packed into a few numbers,
from which the similarity of a pair is estimated by counting bits; likely pairs are confirmed on
the full sets. In a crowded band every node is compared with a node drawn at random, not with
all others: bands draw differently, so a large group of copies soon is one component, and only
nodes outside a band's largest component are then compared with its other nodes. A parity bit map of
each set gives the least number of shingles by which two sets differ, so that of many pairs a little
too far apart nearly none reaches the comparison of full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.components import connected_components
from weir.llm.shingles import MinHasher, Shingler
from weir.llm.storage import prepare_workers, saved

#: A pair of similarity 0.85 shares no band in one of 100,000 cases, one of 0.8 in 3,000.
BANDS, ROWS = 20, 5
BITS = 2
#: Six standard deviations of the estimate at 100 minima.
MARGIN = 0.26
DRAWS = 3
PARITY_BITS = 1024
SMALL_TABLE_ROWS = 500_000
#: So many 64-bit keys are sent to all tasks, so that texts without one of them needn't be shuffled.
KEYS_FOR_ALL = 4_000_000
#: A band or node with more rows than this is worked on in several tasks.
PART_ROWS = 500

SIGNATURES = "doc_id long, text_key long, n_shingles long, node binary, bands array<long>, sketch array<long>"


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, node (a hash of the whole set), band keys and packed low bits of each document."""
    prepare_workers(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        shingler, hasher = Shingler(width), MinHasher(BANDS, ROWS)
        for batch in batches:
            rows = []
            for own in shingler.sets(batch["text"].to_pylist()):
                if len(own):
                    low = hasher.minima(own)
                    node = xxhash.xxh3_128_digest(own.tobytes())
                    rows.append((len(own), node, hasher.band_keys(low), hasher.low_bits(low, BITS)))
                else:
                    rows.append((0, None, None, None))
            if rows:
                size, node, bands, sketch = zip(*rows, strict=True)
                columns = [pa.array(size, "int64"), pa.array(node, "binary")]
                columns += [pa.array(x, pa.list_(pa.int64())) for x in (bands, sketch)]
                names = ["doc_id", "text_key", "n_shingles", "node", "bands", "sketch"]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *columns], names)

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(sign, SIGNATURES)


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from packed low bits: the share of equal ones, less those that are equal by chance."""
    slots, even = BANDS * ROWS, 0x5555555555555555
    differ = []
    for i in range(-(-slots * BITS // 64)):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        differ.append(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(even))))
    equal = 1 - reduce(add, differ) / F.lit(slots)
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


def parity(hashes: np.ndarray) -> np.ndarray:
    """A bit for each of PARITY_BITS parts of the hash range: whether the set has an odd number of hashes there."""
    part = (hashes >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=PARITY_BITS).astype(np.uint8) & 1).view(np.int64)


def least_difference(a: str, b: str) -> Column:
    """A number of shingles that two sets with these parities have at least, together, that the other lacks."""
    return reduce(add, [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_BITS // 64)])


def _parts(rows: str) -> Column:
    """Into how many parts so many rows of one key are cut."""
    return F.ceil(F.col(rows) / PART_ROWS).cast("int")


def _for_each_part(facts: DataFrame, rows: str = "count") -> DataFrame:
    """A copy of each row for every part of its key, which has ``rows`` rows."""
    return facts.withColumn("part", F.explode(F.sequence(F.lit(0), _parts(rows) - 1)))


def _for_all(table: DataFrame) -> DataFrame:
    """``table``, to be sent to all tasks if it is small."""
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


def _in_parts(table: DataFrame, key: str, sizes: DataFrame, spread_by: str) -> DataFrame:
    """``table`` with the part of each row. Only keys of ``sizes`` (key, count) with many rows have several."""
    busy = _for_all(sizes.where(F.col("count") > PART_ROWS).select(key, _parts("count").alias("parts")))
    part = F.pmod(F.xxhash64(spread_by), F.coalesce("parts", F.lit(1))).cast("int")
    return table.join(busy, key, "left").withColumn("part", part).drop("parts")


def _with_set(pairs: DataFrame, sets: DataFrame, own: str, other: str) -> DataFrame:
    """Adds the full set of one node of each pair. A node of very many pairs is copied, so that tasks share its pairs."""
    sizes = saved(pairs.groupBy(own).count(), "pairs-of-nodes")
    hashes = sets.select(F.col("node").alias(own), F.col("hashes").alias(f"{own}_hashes"))
    if sizes.count() <= SMALL_TABLE_ROWS:
        hashes = hashes.join(F.broadcast(sizes), own)
    else:
        # Sets are large, so they are shuffled once, to the pairs, and not to count those first.
        hashes = hashes.join(_for_all(sizes.where(F.col("count") > PART_ROWS)), own, "left").fillna(1, "count")
    return _in_parts(pairs, own, sizes, other).join(_for_each_part(hashes).drop("count"), [own, "part"]).drop("part")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""

    @F.pandas_udf("long")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b, strict=True)], dtype="int64")

    pairs = saved(pairs, "likely-pairs")
    rows = _with_set(_with_set(pairs, sets, "a", "b"), sets, "b", "a")
    rows = rows.select("a", "b", F.size("a_hashes").alias("na"), F.size("b_hashes").alias("nb"), shared("a_hashes", "b_hashes").alias("both"))
    return rows.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def full_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The sorted shingle hashes and parity of each of ``nodes`` (node, doc_id, text_key), read again from the texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(width)
        for batch in batches:
            sets = list(shingler.sets(batch["text"].to_pylist()))
            columns = [pa.array(x, pa.list_(pa.int64())) for x in ([s.view(np.int64) for s in sets], [parity(s) for s in sets])]
            yield pa.RecordBatch.from_arrays([batch["node"], *columns], ["node", "hashes", "parity"])

    wanted = nodes.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
    rows, count = docs.select("doc_id", "text"), nodes.count()
    if count <= SMALL_TABLE_ROWS:
        wanted = F.broadcast(wanted)
    elif count <= KEYS_FOR_ALL:
        rows = rows.join(F.broadcast(wanted.select("key")), F.xxhash64("text") == F.col("key"), "left_semi")
    same = (F.xxhash64("text") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))
    found = rows.join(wanted, same).select("node", "text")
    sets = saved(found.mapInArrow(read, "node binary, hashes array<long>, parity array<long>"), "full-sets")
    # Only a document that is there twice gives a node two sets.
    return sets if sets.count() == count else saved(sets.dropDuplicates(["node"]), "full-sets")


def likely(percent: int) -> Column:
    """Whether a and b, with sizes, parities and sketches, may be similar enough."""
    sizes = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    near = (100 + percent) * least_difference("a_parity", "b_parity") <= (100 - percent) * (F.col("a_size") + F.col("b_size"))
    return sizes & (estimated_similarity("a_sketch", "b_sketch") >= percent / 100 - MARGIN) & near


def without_loners(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drops nodes with so many shingles that no other node of ``rows`` has that they can't be linked."""
    hashes = sets.join(_for_all(rows.select("node").distinct()), "node", "left_semi").select("node", F.explode("hashes").alias("h"))
    alone = hashes.groupBy("h").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    own = F.coalesce("own", F.lit(0))
    counted = rows.join(alone.groupBy("node").agg(F.count("*").alias("own")), "node", "left")
    return saved(counted.where(100 * (F.col("size") - own) >= percent * F.col("size")).drop("own"), "without-loners")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each document (doc_id, text): n_shingles, component_id and kept.

    Documents are linked if their sets of ``width``-word shingles have at least ``percent`` % in
    common; component_id is the smallest doc_id that links lead to, and that document is kept.
    Letters A to Z count as lower-case. A shorter text is one shingle. Missing texts and texts without
    words are linked with nothing. Repeated doc_ids are rows of their own; a row without a
    doc_id is kept only if its group has none. ``text_key`` is a hash of the text; ``first`` holds for
    one text of each group, whatever its doc_ids.
    """
    rows = saved(signatures(docs, width), "signatures")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key", "n_shingles", "bands", "sketch")).alias("first")
    )
    nodes = saved(nodes.select("node", "first.*").withColumnRenamed("n_shingles", "size"), "nodes")
    # Few nodes share a band, so what is known of a node is added only once those are found.
    member = nodes.select("node", F.explode("bands").alias("band"))
    shared = saved(member.groupBy("band").count().where("count > 1"), "band-sizes")
    crowd = _in_parts(member, "band", shared, "node").join(_for_each_part(shared), ["band", "part"])
    crowd = saved(crowd, "shared-bands")
    nodes = saved(nodes.drop("bands").join(crowd.select("node").distinct(), "node", "left_semi"), "candidates")
    sets = full_sets(docs, nodes, width)
    facts = saved(nodes.select("node", "size", "sketch").join(sets.select("node", "parity"), "node"), "facts")
    roots = _linked(crowd, facts, sets, percent)

    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    least = rows.where("node is not null").groupBy("node").agg(F.min(order).alias("least"))
    joined = saved(least.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted-nodes")
    heads = saved(joined.groupBy("root").agg(F.min("least").alias("leader")), "leaders")
    leaders = joined.join(heads, "root").select("node", "leader")
    out = rows.select("doc_id", "text_key", "n_shingles", "node").join(leaders, "node", "left")
    alone = F.col("node").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("leader.doc_id"))
    same = F.col("doc_id").eqNullSafe(component)
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        same.alias("kept"),
        "text_key",
        (alone | (same & (F.col("text_key") == F.col("leader.text_key")))).alias("first"),
    )


def without_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group, and every row that is in none."""
    groups = saved(groups.select("doc_id", "text_key", "first"), "groups-of-texts")
    # Most texts are there once and stay. Only the others have to be brought together.
    unclear = groups.groupBy("text_key").agg(F.count("*").alias("n"), F.min("first").alias("first"))
    unclear = saved(unclear.where("n > 1 or not first").select(F.col("text_key").alias("unclear_key")), "unclear-texts")
    if unclear.count() > KEYS_FOR_ALL:
        return _chosen(docs, groups)
    same, unclear = F.xxhash64(docs["text"]) == F.col("unclear_key"), F.broadcast(unclear)
    return docs.join(unclear, same, "left_anti").union(_chosen(docs.join(unclear, same, "left_semi"), groups))


def _chosen(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``docs`` that are the first of their group, once each."""
    row = F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))
    keys = [row.alias("id"), F.xxhash64("text").alias("text")]
    chosen = groups.where("first").select(row.alias("id"), F.col("text_key").alias("text")).distinct()
    # The caller's columns stay together in one, so that none can clash with the keys.
    kept = docs.select(*keys, F.struct(*docs.columns).alias("row")).join(chosen, ["id", "text"], "left_semi")
    return kept.dropDuplicates(["id", "text"]).select("row.*")


def _linked(crowd: DataFrame, known: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of all nodes with links. ``known`` has size, sketch and parity of each node."""
    facts = ("size", "sketch", "parity", "root")
    side = {c: [F.col("node").alias(c), *[F.col(x).alias(f"{c}_{x}") for x in facts]] for c in "ab"}
    links, roots, left = None, None, saved(crowd.join(known, "node").withColumn("root", F.col("node")), "open-bands")
    for draw in range(DRAWS + 1):
        if draw < DRAWS:
            order = F.xxhash64(F.lit(draw), "band", "node")
            chosen = left.groupBy("band", "count").agg(F.min(F.struct(order.alias("order"), "node", *facts)).alias("x"))
            some = chosen.select("band", "count", "x.*")
        else:
            # Exact for what random draws left: all nodes outside the largest component of their band.
            left = without_loners(left, sets, percent)
            sizes = left.groupBy("band", "count", "root").agg(F.count("*").alias("n"))
            main = sizes.groupBy("band", "count").agg(F.max(F.struct("n", "root")).alias("main"))
            main = _for_each_part(main).drop("count")
            some = left.join(main, ["band", "part"]).where("root != main.root").drop("part")
        some = _for_each_part(some).select("band", "part", *side["b"])
        pairs = left.select("band", "part", *side["a"]).join(some, ["band", "part"])
        pairs = pairs.where((F.col("a_root") != F.col("b_root")) & likely(percent))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = saved(confirmed(pairs, sets, percent), "confirmed-links")
        links = found if links is None else links.union(found)
        if draw == 0 or not found.isEmpty():
            roots = connected_components(links)
        rooted = crowd.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        # In a band of two nodes the first draw has compared all there is.
        open_bands = rooted.where("count > 2").groupBy("band", "count").agg(F.min("root").alias("x"), F.max("root").alias("y"))
        open_bands = _for_each_part(open_bands.where("x != y")).select("band", "part")
        left = saved(rooted.join(open_bands, ["band", "part"]).join(known, "node"), "open-bands")
        if left.isEmpty():
            break
    return roots


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=85)
