"""Web captures as WARC archives: written by tasks, read back record by record, and assembled.

A capture is a transaction of up to three records: the request, the response (or a revisit of
an earlier response with the same payload) and metadata. The other two name the response in
WARC-Concurrent-To, by which they are joined into one nested row.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.llm.storage import create_file, file_folder, open_file, prepare_workers, saved

VERSION = b"WARC/1.1"
#: Host and path of a url; it also takes malformed ones apart.
HOST_AND_PATH = re.compile(r"(?:[^:/?#]+:)?(?://([^/?#]*))?([^?#]*)")
DATE = "2024-03-10T00:00:00Z"
ARCHIVE_BYTES = 64 << 20
BROADCAST_ROWS = 500_000
RECORDS = "type string, id string, concurrent_to string, uri string, digest string, headers map<string,string>, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = {"WARC-Type": kind, "WARC-Date": DATE, **headers, "Content-Length": str(len(block))}
    head = b"".join(f"{k}: {v}\r\n".encode() for k, v in lines.items())
    return gzip.compress(VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def transaction(page_id: int | None, url: str | None, payload: bytes, original: int | None, original_url: str | None) -> bytes:
    """Request, response or revisit, and metadata of one page.

    A missing url is written as about:blank, and characters that would break a header are escaped.
    """
    uri = quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~")
    response, digest = f"<urn:uuid:{uuid.uuid4()}>", f"sha1:{payload_digest(payload)}"
    to = {"WARC-Target-URI": uri, "WARC-Concurrent-To": response}
    host, path = HOST_AND_PATH.match(uri).groups()
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host or ''}\r\n\r\n".encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    own = {"WARC-Record-ID": response, "WARC-Target-URI": uri, "WARC-Payload-Digest": digest, "Content-Type": "application/http; msgtype=response"}
    fields = {"payload-length": len(payload)} | ({"page": page_id} if page_id is not None else {})
    if original is None:
        main = record("response", own, http + payload)
    else:
        fields["refers-to-page"] = original
        target = quote(original_url or "about:blank", safe="%/:?#[]@!$&'()*+,;=~")
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        main = record("revisit", own | {"WARC-Profile": profile, "WARC-Refers-To-Target-URI": target}, http)
    about = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    ids = [{"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>"} for _ in range(2)]
    first = record("request", ids[0] | to | {"Content-Type": "application/http; msgtype=request"}, request)
    return first + main + record("metadata", ids[1] | to | {"Content-Type": "application/warc-fields"}, about)


def write_archives(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) and lists the archives (path, records).

    Of pages with equal html, missing html being empty, the one with the smallest page_id is a
    response and the others revisit it. Repeated rows of that page are responses too, as are
    pages that have no page_id to refer to. Other columns are not read.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = file_folder(spark, "warc")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    same = rows.groupBy("sha1").agg(F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")).alias("first"), F.count("*").alias("n"))
    same = saved(same.where("n > 1").select("sha1", "first.page_id", "first.url"), "equal-payloads")
    same = same.select("sha1", F.col("page_id").alias("original"), F.col("url").alias("original_url"))
    linked = rows.join(F.broadcast(same) if same.count() <= BROADCAST_ROWS else same, "sha1", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, size, count = None, None, 0, 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

        for batch in batches:
            for row in zip(*[batch[c] for c in ("page_id", "url", "payload", "original", "original_url")], strict=True):
                if out is None:
                    path, out = create_file(folder, f"part-{TaskContext.get().partitionId():06d}.warc.gz")
                data = transaction(*[x.as_py() for x in row])
                out.write(data)
                size, count = size + len(data), count + 3
                if size >= ARCHIVE_BYTES:
                    yield listed()
                    out, size, count = None, 0, 0
        if out is not None:
            yield listed()

    chosen = linked.select("page_id", "url", "payload", refers.alias("original"), "original_url")
    return saved(chosen.mapInArrow(write, "path string, records long"), "archives")


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream, one after the other."""
    while version := stream.readline():
        if version.strip() != VERSION:
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        length = int(headers["Content-Length"])
        block = stream.read(length)
        if len(block) < length or stream.read(4) != b"\r\n\r\n":
            raise ValueError("an archive ends within a record")
        yield headers, block


def read_records(archives: DataFrame, batch_bytes: int = 8 << 20) -> DataFrame:
    """The records of the listed archives; an HTTP block is split off its payload."""
    spark = archives.sparkSession
    prepare_workers(spark)
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = [pa.string()] * 5 + [pa.map_(pa.string(), pa.string()), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                with open_file(path) as f, gzip.open(f) as stream:
                    for h, block in parse(stream):
                        if h["WARC-Type"] != "metadata":
                            block = block.partition(b"\r\n\r\n")[2]
                        digest = payload_digest(block) if h["WARC-Type"] == "response" else h.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                        if h["WARC-Type"] == "response" and h["WARC-Payload-Digest"] != f"sha1:{digest}":
                            raise ValueError(f"damaged payload of {h['WARC-Record-ID']}")
                        rows.append((h["WARC-Type"], h["WARC-Record-ID"], h.get("WARC-Concurrent-To"), h.get("WARC-Target-URI"), digest, list(h.items()), block))
                        size += len(block)
                        if size >= batch_bytes:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    files = max(1, archives.count())
    return archives.select("path").repartition(files).mapInArrow(read, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and metadata, null where an archive has none."""
    main = records.where(F.col("type").isin("response", "revisit")).drop("concurrent_to")

    def part(kind: str) -> DataFrame:
        own = records.where(F.col("type") == kind)
        return own.select(F.col("concurrent_to").alias("id"), F.struct(F.col("id").alias("record_id"), "headers", "payload").alias(kind))

    fields = F.str_to_map(F.rtrim(F.col("metadata.payload").cast("string"), F.lit("\r\n")), F.lit("\r\n"), F.lit(": "))
    return main.join(part("request"), "id", "left").join(part("metadata"), "id", "left").withColumn("fields", fields)


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives, reads those back, and tells what each page's capture holds."""
    rows = captures(read_records(write_archives(spark.read.parquet(f"{folder}/pages.parquet"))))
    size = F.when(F.col("type") == "response", F.octet_length("payload")).otherwise(F.col("fields")["payload-length"])
    return rows.select(
        F.col("fields")["page"].cast("long").alias("page_id"),
        size.cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("fields")["refers-to-page"].cast("long").alias("refers_to"),
        F.col("uri"),
    )
