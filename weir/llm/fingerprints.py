"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

A fingerprint is cut into two segments. Of two fingerprints that differ in two bits at most, one
segment differs in one bit at most, so each fingerprint looks up its own segments and all
neighbours one bit away in a table of segments, and the whole distance of what it finds is checked.
Segments that very many fingerprints share are not compared pair by pair: two fingerprints are within
two bits exactly if they have a common neighbour one bit away from each, and all that share a
neighbour are linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.components import connected_components
from weir.llm.storage import prepare_workers, saved

BITS = 64
SEGMENT = BITS // 2
RADIUS = 2
SEED = 42
#: Fingerprints that share a segment are compared one by one up to this number.
CROWD = 32
#: Shingles whose bits are counted at once.
AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """A bit for each of 64 positions: whether over half of the text's shingle hashes have it.

    Shingles are ``width`` neighbouring words, repeats included; a shorter text is one. Letters A to Z count
    as lower-case. A missing text or one without words has fingerprint zero.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True))
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, AT_ONCE):
        hashes = b"".join([xxhash.xxh64_digest(line[a:b], SEED) for a, b in spans[i : i + AT_ONCE]])
        votes += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, BITS // 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def with_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs``; the 64 bits are held in a signed number."""
    prepare_workers(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            own = np.array([fingerprint(t, width) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(own.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sign, "doc_id long, fingerprint long")


def _segments(number: Column) -> list[Column]:
    """The halves of a fingerprint; the second one has a further bit, so that the two are told apart."""
    low = (1 << SEGMENT) - 1
    return [F.shiftrightunsigned(number, SEGMENT), number.bitwiseAND(F.lit(low)).bitwiseOR(F.lit(1 << SEGMENT))]


def _asked(prints: DataFrame) -> DataFrame:
    """(a, segment): the segments of each fingerprint and those with one more bit set.

    A neighbour with one bit less finds this one instead.
    """
    rows = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*_segments(F.col("fingerprint")))).alias("segment"))
    rows = rows.select("a", "segment", F.explode(F.array(*[F.lit(1 << i if i < SEGMENT else 0) for i in range(SEGMENT + 1)])).alias("bit"))
    return rows.where("segment & bit = 0").select("a", F.col("segment").bitwiseOR(F.col("bit")).alias("segment"))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct numbers of ``prints`` (fingerprint) within RADIUS bits of each other.

    Numbers that share a crowded segment are linked through their smallest common neighbour, not pair by pair.
    """
    number = F.col("fingerprint")
    table = prints.select(number, F.explode(F.array(*_segments(number))).alias("segment"))
    crowded = saved(table.groupBy("segment").count().where(F.col("count") > CROWD).select("segment"), "crowded-segments")
    asked = _asked(prints)

    known = table.join(crowded, "segment", "left_anti").withColumnRenamed("fingerprint", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Both tables are far larger than the one they are made from, so neither may be sent whole to every task.
    pairs = asked.join(known.hint("merge"), "segment").where((F.col("a") != F.col("b")) & (distance <= RADIUS))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    if crowded.isEmpty():
        return pairs.distinct()

    crowd = asked.join(crowded, "segment", "left_semi").select("a").distinct()
    flips = [F.col("a").bitwiseXOR(F.lit((1 << i) - (1 << BITS) * (i == BITS - 1))) for i in range(BITS)]
    around = saved(crowd.select("a", F.explode(F.array("a", *flips)).alias("point")), "neighbours")
    first = around.groupBy("point").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return pairs.union(around.join(first, "point").where("a != b").select("b", "a")).distinct()


def fingerprint_groups(docs: DataFrame, width: int = 3) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): fingerprint, as 16 hexadecimal digits, and component_id.

    Rows whose fingerprints differ in at most two bits are linked, and component_id is the smallest doc_id that links
    lead to. Texts that are missing or have no words share fingerprint zero and are linked like any others. Repeated
    doc_ids are rows of their own; a row without a doc_id is linked too, but gives its group no component_id.
    """
    rows = saved(with_fingerprints(docs, width), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return rows.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in two bits at most."""
    return fingerprint_groups(spark.read.parquet(f"{folder}/documents.parquet"))
