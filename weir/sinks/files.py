"""Text-file sinks: named part files, hourly folders and rolling files, batch or stream.

Spark's own file sink names files ``part-...``.  These sinks write each batch (or each
micro-batch, through ``foreachBatch``) into a fresh staging folder and then *commit* it
by renaming: files get their final names inside the staging folder, and the staging
folder is renamed into place as ``batch-<id>``.  A replayed micro-batch finds its folder
already committed and writes nothing, so a restart neither loses nor repeats a line.
Readers skip the ``_staging`` folder, as Spark skips every path starting with ``_``.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weir.session import hadoop_fs, list_dirs, list_files, move, remove_own_dir

UTF8_LINE_SEP = "\n"
#: Lines that a task sorts at once to cut them into files; a power of two.
LINES_AT_ONCE = 1 << 18


def _batch_dir(folder: str, batch_id: int) -> str:
    return f"{folder}/batch-{batch_id:012d}"


def _committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    fs, p = hadoop_fs(spark, _batch_dir(folder, batch_id))
    return bool(fs.exists(p))


def _stage(spark: SparkSession, folder: str, batch_id: int) -> str:
    return f"{folder}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:8]}"


def _name_parts(spark: SparkSession, staged: str, batch_id: int, prefix: str, suffix: str) -> None:
    parts = sorted(p for p in list_files(spark, staged) if p.rsplit("/", 1)[-1].startswith("part-"))
    for i, p in enumerate(parts):
        move(spark, p, f"{staged}/{prefix}-{batch_id:012d}-{i:05d}{suffix}")
    for p in list_files(spark, staged):
        name = p.rsplit("/", 1)[-1]
        if name.startswith("_") or name.startswith("."):
            fs, jp = hadoop_fs(spark, p)
            fs.delete(jp, False)


def _commit(spark: SparkSession, staged: str, folder: str, batch_id: int) -> None:
    fs, src = hadoop_fs(spark, staged)
    _, dst = hadoop_fs(spark, _batch_dir(folder, batch_id))
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not commit {staged}")


def write_text_parts(
    df: DataFrame,
    column: str,
    folder: str,
    batch_id: int = 0,
    prefix: str = "part",
    suffix: str = ".txt",
    max_records_per_file: int | None = None,
) -> bool:
    """Write ``column`` as UTF-8 lines into files ``<prefix>-<batch>-<n><suffix>``.

    Returns ``False`` (writing nothing) if this batch is already committed.
    """
    spark = df.sparkSession
    if _committed(spark, folder, batch_id):
        return False
    staged = _stage(spark, folder, batch_id)
    writer = df.select(F.col(column).cast("string").alias("value")).write.option("lineSep", UTF8_LINE_SEP)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.text(staged)
    _name_parts(spark, staged, batch_id, prefix, suffix)
    _commit(spark, staged, folder, batch_id)
    return True


def write_hourly_buckets(df: DataFrame, column: str, time_col: str, folder: str, batch_id: int = 0,
                         fmt: str = "yyyy-MM-dd HH") -> bool:
    """Write lines into one folder per hour of ``time_col`` (UTC), named like ``2024-03-10 00``.

    Files land in ``<folder>/<hour>/batch-<id>/``; rows of one hour are only ever in
    that hour's folder.
    """
    spark = df.sparkSession
    marker = f"{folder}/_commits/{batch_id:012d}"
    fs, mp = hadoop_fs(spark, marker)
    if fs.exists(mp):
        return False
    staged = _stage(spark, folder, batch_id)
    out = df.select(F.date_format(F.col(time_col), fmt).alias("bucket"), F.col(column).cast("string").alias("value"))
    # No shuffle: each task writes its own file per hour it holds, so a busy hour is
    # written by many tasks; the commit below moves whole hour folders.
    out.write.partitionBy("bucket").option("lineSep", UTF8_LINE_SEP).text(staged)
    for d in list_dirs(spark, staged):
        name = d.rsplit("/", 1)[-1]
        if not name.startswith("bucket="):
            continue
        hour = _unescape(name[len("bucket="):])
        _name_parts(spark, d, batch_id, "part", ".txt")
        target = f"{folder}/{hour}/batch-{batch_id:012d}"
        fs2, tp = hadoop_fs(spark, target)
        if fs2.exists(tp):
            # An earlier attempt of this same micro-batch already moved this hour into
            # place; the input of a replayed batch is the same, so that copy is complete.
            continue
        fs2.mkdirs(tp.getParent())
        _, sp = hadoop_fs(spark, d)
        if not fs2.rename(sp, tp):
            raise OSError(f"could not commit {d}")
    remove_own_dir(spark, staged)
    fs.create(mp).close()
    return True


def _unescape(value: str) -> str:
    return unquote(value)


def _any_file(spark: SparkSession, pattern: str) -> bool:
    fs, path = hadoop_fs(spark, pattern)
    return bool(fs.globStatus(path))


def read_lines(spark: SparkSession, folder: str, glob: str = "batch-*/*") -> DataFrame:
    """Read back committed text files, one row per line, splitting on ``\\n`` only; none if there are no files."""
    if not _any_file(spark, f"{folder}/{glob}"):
        return spark.createDataFrame([], "line string")
    return spark.read.option("lineSep", UTF8_LINE_SEP).text(f"{folder}/{glob}").withColumnRenamed("value", "line")


def read_hourly_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Read back :func:`write_hourly_buckets` output as ``bucket`` (the folder name) and ``line``."""
    if not _any_file(spark, f"{folder}/[0-9]*/batch-*/*"):
        return spark.createDataFrame([], "bucket string, line string")
    df = spark.read.option("lineSep", UTF8_LINE_SEP).text(f"{folder}/[0-9]*/batch-*/*")
    hour = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/batch-[0-9]+/[^/]+$", 1)
    return df.select(F.url_decode(hour).alias("bucket"), F.col("value").alias("line"))


def write_size_capped(
    df: DataFrame,
    column: str,
    folder: str,
    batch_id: int,
    max_bytes: int,
    prefix: str = "part",
    suffix: str = ".txt",
) -> bool:
    """Write lines into files that close once they reach ``max_bytes``.

    Inside each run of ``LINES_AT_ONCE`` lines of a partition a line's start offset (running
    UTF-8 byte count) picks its chunk, so a finished file exceeds ``max_bytes`` by at most its
    last line, and only the last file of a run is less full than the limit allows.  Each chunk
    becomes one file.
    """
    from pyspark.sql import Window as W

    spark = df.sparkSession
    if _committed(spark, folder, batch_id):
        return False
    staged = _stage(spark, folder, batch_id)
    x = (
        df.select(F.col(column).cast("string").alias("value"))
        .withColumn("__i", F.monotonically_increasing_id())
        # The upper bits hold the partition, so no run has lines of two.
        .withColumn("__p", F.floor(F.col("__i") / LINES_AT_ONCE))
        .withColumn("__n", F.octet_length("value") + 1)
    )
    w = W.partitionBy("__p").orderBy("__i").rowsBetween(W.unboundedPreceding, 0)
    x = x.withColumn("__chunk", F.floor((F.sum("__n").over(w) - F.col("__n")) / max_bytes).cast("bigint"))
    x.select("value", "__p", "__chunk").write.partitionBy("__p", "__chunk").option("lineSep", UTF8_LINE_SEP).text(staged)
    parts = sorted(
        f for d in list_dirs(spark, staged) for c in list_dirs(spark, d) for f in list_files(spark, c)
        if f.rsplit("/", 1)[-1].startswith("part-")
    )
    for i, f in enumerate(parts):
        move(spark, f, f"{staged}/{prefix}-{batch_id:012d}-{i:05d}{suffix}")
    for d in list_dirs(spark, staged):
        remove_own_dir(spark, d)
    for f in list_files(spark, staged):
        if f.rsplit("/", 1)[-1].startswith(("_", ".")):
            fs, jp = hadoop_fs(spark, f)
            fs.delete(jp, False)
    _commit(spark, staged, folder, batch_id)
    return True


def write_routes(tagged: DataFrame, path: str, column: str = "route", mode: str = "append") -> None:
    """Write a route-tagged frame once, one Parquet folder per route (``route=<name>``), so
    every output is a separate table and every row is written exactly once."""
    tagged.write.mode(mode).partitionBy(column).parquet(path)


def read_route(spark: SparkSession, path: str, name: str, column: str = "route") -> DataFrame:
    """One output of :func:`write_routes`, read with partition pruning on the route."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(name))
