"""Token ids of all documents in compressed binary files, in document order, decoded in parallel.

A file begins with MAGIC and a frequency table; its blocks follow. Each block holds whole
documents and can be decoded alone: lengths and ids of its documents, the coder's checkpoints,
the coded words, and a checksum over all of that. Sizes are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm import rans
from weir.llm.storage import create_file, file_folder, open_file, prepare_workers, saved
from weir.llm.tokens import tokenizer_file, worker_encoder

MAGIC = b"TOKRANS1"
TABLE_HEAD = struct.Struct("<II")  # symbols, checksum
BLOCK_HEAD = struct.Struct("<QIIIIQI")  # ids, lanes, steps between checkpoints, checkpoints, documents, words, checksum
END_ID = 1

BLOCKS_SCHEMA = "part int, path string, table_bytes long, offset long, bytes long, start long, tokens long, docs long"
DOCS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def table_bytes(table: rans.Table) -> bytes:
    body = table.symbols.astype("<u4").tobytes() + table.freqs.astype("<u4").tobytes()
    return MAGIC + TABLE_HEAD.pack(len(table.symbols), zlib.crc32(body)) + body


def read_table(data: bytes) -> rans.Table:
    n, crc = TABLE_HEAD.unpack_from(data, len(MAGIC))
    body = data[len(MAGIC) + TABLE_HEAD.size :]
    if data[: len(MAGIC)] != MAGIC or zlib.crc32(body) != crc:
        raise ValueError("not a token file, or its frequency table is damaged")
    return rans.Table(np.frombuffer(body, "<u4", n), np.frombuffer(body, "<u4", n, 4 * n).astype(np.int64))


def block_bytes(doc_ids: list[int | None], ids: list[bytes], table: rans.Table) -> bytes:
    """One block: a missing document id is kept as missing."""
    block = rans.encode(np.frombuffer(b"".join(ids), "<u4"), table)
    body = b"".join(
        (
            np.array([d is not None for d in doc_ids], "u1").tobytes(),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            np.array([len(x) // 4 for x in ids], "<u8").tobytes(),
            block.places.astype("<i8").tobytes(),
            block.states.astype("<u4").tobytes(),
            block.words.astype("<u2").tobytes(),
        )
    )
    sizes = (block.n, block.lanes, block.every, len(block.places), len(doc_ids), len(block.words))
    return BLOCK_HEAD.pack(*sizes, zlib.crc32(body)) + body


def read_block(data: bytes) -> tuple[list[int | None], np.ndarray, rans.Block]:
    """Document ids, their numbers of token ids, and the coded block."""
    n, lanes, every, checkpoints, docs, words, crc = BLOCK_HEAD.unpack_from(data)
    at = BLOCK_HEAD.size
    if zlib.crc32(memoryview(data)[at:]) != crc:
        raise ValueError("damaged block in a token file")

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    there, ids, lengths = take("u1", docs), take("<i8", docs), take("<u8", docs).astype(np.int64)
    places, states = take("<i8", checkpoints), take("<u4", checkpoints * lanes).reshape(-1, lanes)
    block = rans.Block(n, lanes, every, states, places, take("<u2", words))
    return [int(d) if t else None for d, t in zip(ids, there, strict=True)], lengths, block


def write_token_files(
    docs: DataFrame, tokenizer_json: str, block_ids: int = 1 << 20, file_ids: int = 1 << 23
) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) in ascending doc_id order and lists the blocks written.

    Missing texts count as empty; each document ends with END_ID; a missing doc_id comes first
    and equal ones follow each other. Other columns are not read. A task codes about
    ``file_ids`` ids at a time, so its memory doesn't depend on the size of its partition;
    only a single larger document makes a larger block.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = file_folder(spark, "token-files")
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_encoder(tokenizer.value), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        start, size, held = 0, 0, []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"]), strict=True):
                held.append((doc_id, ids + end))
                size += len(held[-1][1]) // 4
                if size >= file_ids:
                    yield write_file(folder, part, start, held, block_ids)
                    start, size, held = start + size, 0, []
        if held:
            yield write_file(folder, part, start, held, block_ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    blocks = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, BLOCKS_SCHEMA)
    return saved(blocks, "token-blocks")


def write_file(folder: str, part: int, start: int, held: list[tuple[int | None, bytes]], block_ids: int) -> pa.RecordBatch:
    """One file of blocks of about ``block_ids`` ids; returns a row for each block."""
    table = rans.table_of(np.frombuffer(b"".join(x for _, x in held), "<u4"))
    path, out = create_file(folder, f"part-{part:06d}")
    rows = []
    with out:
        head = table_bytes(table)
        out.write(head)
        offset, first, size = len(head), 0, 0
        for i, (_, ids) in enumerate(held):
            size += len(ids) // 4
            if size >= block_ids or i == len(held) - 1:
                doc_ids, coded = zip(*held[first : i + 1], strict=True)
                data = block_bytes(list(doc_ids), list(coded), table)
                out.write(data)
                rows.append((part, path, len(head), offset, len(data), start, size, i + 1 - first))
                offset, start, first, size = offset + len(data), start + size, i + 1, 0
    names = [c.split()[0] for c in BLOCKS_SCHEMA.split(", ")]
    columns = [pa.array(c) for c in zip(*rows, strict=True)]
    return pa.RecordBatch.from_arrays([columns[0].cast("int32"), *columns[1:]], names)


def read_token_files(blocks: DataFrame, blocks_per_task: int = 16) -> DataFrame:
    """Decodes the listed blocks, in parallel, into one row per document.

    ``start`` counts the ids of all documents before it. Only totals per writing task, a small
    table, pass through one task.
    """
    from pyspark.sql import Window

    spark = blocks.sparkSession
    prepare_workers(spark)
    ends = blocks.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ends.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, slots = None, None
        for batch in batches:
            for b in batch.itertuples():
                with open_file(b.path) as f:
                    if b.path != path:
                        path, slots = b.path, read_table(f.read_at(b.table_bytes, 0)).of_slots()
                    doc_ids, lengths, block = read_block(f.read_at(b.bytes, b.offset))
                ids = rans.decode(block, slots).astype("<u4", copy=False)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(ids[s:e]) for s, e in zip(starts, ends, strict=True)]
                yield pd.DataFrame(
                    {"doc_id": pd.array(doc_ids, "Int64"), "start": b.first + b.start + starts, "n_tokens": lengths, "ids_crc32": sums}
                )

    tasks = max(1, -(-blocks.count() // blocks_per_task), spark.sparkContext.defaultParallelism)
    return blocks.join(firsts, "part").repartition(tasks).mapInPandas(read, DOCS_SCHEMA)


def document_token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Writes the ids of all documents to files and reads them back: place, number and checksum of each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, tokenizer_file(tokenizer_folder)))
