"""Table storage on any Hadoop-compatible file system (local, HDFS, object stores).

Published tables are immutable versions: ``<root>/<name>/version=<stamp>``.
A version is complete once Spark's job commit has written ``_SUCCESS``;
readers take the newest complete version, so a reader never sees a half-written
table and a writer never deletes anything. Old versions are left for
retention tooling to expire.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.skyledger.warehouse"
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a single file rather than a folder."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(jpath))


def create_file_exclusively(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file only if it does not exist yet; True when this call created it."""
    fs, jpath = _fs(spark, path)
    try:
        out = fs.create(jpath, False)
    except Exception:  # the file system reports an existing file as an IO error
        return False
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_small_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_stamp() -> str:
    """A sortable, unique version stamp: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, taken from ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session must name a folder that every executor can reach.
    """
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir (or spark.skyledger.warehouse) to a folder shared by the cluster")
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and run state.

    ``spark.skyledger.warehouse`` when set; otherwise a folder inside the
    session's checkpoint directory (see :func:`ensure_checkpoint_dir`).
    """
    root = spark.sparkContext.getConf().get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/skyledger"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/runs/{job}/{new_stamp()}"


def table_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    base = f"{root}/{name}"
    names = [n for n in list_children(spark, base) if n.startswith("version=")]
    return [f"{base}/{n}" for n in names if path_exists(spark, f"{base}/{n}/{SUCCESS_MARKER}")]


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    versions = table_versions(spark, root, name)
    return versions[-1] if versions else None


def publish_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new complete version of table ``name``; returns its path."""
    path = f"{root}/{name}/version={new_stamp()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    path = latest_version(spark, root, name)
    return None if path is None else spark.read.parquet(path)
