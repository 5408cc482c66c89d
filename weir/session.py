"""Session helpers: time zone, scratch folders and Hadoop file-system access."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps format and window identically everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only when
    neither is set and the session runs in local mode, as in a test, a fresh local folder
    is made and registered on the session; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder; jobs write checkpoints and outputs there")
        root = tempfile.mkdtemp(prefix="weir-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/weir/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that owns ``path`` and the JVM Path for it (driver side only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the plain files directly inside ``folder`` (empty if it does not exist)."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(jpath) if s.isFile()]


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the sub-folders directly inside ``folder``."""
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory()]


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, replacing a file already at ``dst`` (used for idempotent commits)."""
    fs, s = hadoop_fs(spark, src)
    _, d = hadoop_fs(spark, dst)
    if fs.exists(d):
        fs.delete(d, False)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own_dir(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder that the caller created in this run."""
    fs, jpath = hadoop_fs(spark, folder)
    if fs.exists(jpath):
        fs.delete(jpath, True)


_SHIPPED_CONF = "spark.weir.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``weir`` importable in Python workers by adding it to the context's Python files.

    Python UDFs defined in this package refer to its modules by name, so executors need
    the package too.  Once per Spark context the package is zipped in memory, written
    below the shared checkpoint root and distributed with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    marker = sc.applicationId
    if spark.conf.get(_SHIPPED_CONF, None) == marker:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.join("weir", os.path.relpath(full, pkg)))
    target = f"{checkpoint_root(spark)}/weir/pyfiles-{marker}/weir.zip"
    fs, jpath = hadoop_fs(spark, target)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, marker)
