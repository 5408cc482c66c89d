"""Packs documents into training sequences of a fixed length, as full as can be.

Best-fit packing in a tree: each task packs its own pieces, nearly full sequences are done, and
the others go on as single items to fewer tasks, until one task packs what is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.storage import prepare_workers, saved
from weir.llm.tokens import tokenizer_file, worker_encoder

END_ID = 0
SEQUENCE_LENGTH = 2048


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of each document (doc_id, text) and END_ID, cut into pieces only where longer than ``length``.

    A missing text counts as empty: one piece with END_ID alone. Repeated and missing doc_ids
    are kept as they are; other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer.value), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for i, text in enumerate(batch["text"]):
                ids = memoryview(encoder.encode(text.as_py() or "") + end)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                of, piece, start, size, crc = (pa.array(c, "int64") for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(of), piece.cast("int32"), start, size, crc],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of each item.

    ``room`` has a bit for each free length that some bin has, so the tightest bin that fits
    is found with a few operations on one integer.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, count = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = room >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            at = with_room[free].pop()
            if not with_room[free]:
                room &= ~(1 << free)
        else:
            free, at, count = capacity, count, count + 1
        bins[i], offsets[i] = at, capacity - free
        if free > size:
            with_room[free - size].append(at)
            room |= 1 << (free - size)
    return bins, offsets


def pack_round(items: DataFrame, tasks: int, level: int, capacity: int) -> DataFrame:
    """Packs (item, size) within each of ``tasks`` parts; returns item, size, bin and offset."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat([pd.DataFrame({"item": [], "size": []}, dtype="int64"), *batches])
        bins, offsets = best_fit(own["size"].to_numpy(), capacity)
        first = level << 56 | TaskContext.get().partitionId() << 32
        yield pd.DataFrame({"item": own["item"], "size": own["size"], "bin": first + bins, "offset": offsets})

    spread = items.repartition(tasks) if tasks > 1 else items.coalesce(1)
    return saved(spread.mapInPandas(pack, "item long, size long, bin long, offset long"), "packed-items")


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, slack: int = 8, items_per_task: int = 200_000
) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (with a column length from 1 to ``capacity``).

    Sequences with at most ``slack`` free places are done; the others are items of the next
    round. A round that merges less than a twentieth of its items is the last: what is left then can't be
    merged, however many tasks remain. No task holds more than about ``items_per_task`` items.
    """
    prepare_workers(pieces.sparkSession)
    placed = saved(pieces.withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    items = placed.select("item", F.col("length").alias("size"))
    left, level, rounds = items.count(), 1, []
    while left:
        tasks = -(-left // items_per_task)
        packed = pack_round(items, tasks, level, capacity)
        rounds.append(packed)
        filled = packed.groupBy("bin").agg(F.sum("size").alias("size"))
        items = filled.where(F.col("size") < capacity - slack).select(F.col("bin").alias("item"), "size")
        before, left = left, items.count()
        level += 1
        if tasks == 1 or (level > 2 and left > 0.95 * before):
            break
    if not rounds:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    place = rounds[0].select("item", F.col("bin").alias("sequence_id"), "offset")
    for packed in rounds[1:]:
        moved = packed.select(F.col("item").alias("sequence_id"), "bin", F.col("offset").alias("shift"))
        place = place.join(moved, "sequence_id", "left").select(
            "item",
            F.coalesce("bin", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placed.join(place, "item").drop("item")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Packs all documents into sequences of at most 2048 ids; one row per piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_pieces(token_pieces(docs, tokenizer_file(tokenizer_folder)))
