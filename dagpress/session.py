"""Session conventions shared by every job.

* All instants in the archive are UTC, so jobs pin the session time zone to UTC.
* Iterative jobs cut their lineage with reliable checkpoints.  The checkpoint
  folder must be a shared location (HDFS, object store) named by the cluster in
  ``spark.checkpoint.dir``; the library never invents a machine-local one on a
  cluster, only for a ``local[...]`` session where it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so date parts and formats are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, taken from the session.

    ``SparkContext.setCheckpointDir`` wins; otherwise ``spark.checkpoint.dir``
    from the configuration is installed on the context.  Raises when neither is
    set, because a silent machine-local fallback breaks on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder shared by all executors"
            )
        # A single-machine session has one file system, so a fresh private
        # folder is shared by construction.
        configured = tempfile.mkdtemp(prefix="dagpress-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/dagpress-{label}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system (any scheme)."""
    fs, jpath = _hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly under ``folder`` or below it (metadata listing only)."""
    fs, jpath = _hadoop_path(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if suffix and not name.endswith(suffix):
            continue
        out.append(status.getPath().toString())
    return sorted(out)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file on the cluster file system.  It gets its name only once
    it is whole, so a crash never leaves half of it."""
    fs, jpath = _hadoop_path(spark, path)
    _, draft = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(draft, jpath):
        raise RuntimeError(f"{path} exists already")


# Rows per partition once a result's size is known (narrow id tables).
ROWS_PER_PARTITION = 1_000_000
# Bytes per partition, which decide for wide rows.
BYTES_PER_PARTITION = 64 * 1024 * 1024


def stored_bytes(staged) -> int:
    """The size of a persisted and computed DataFrame, in memory and on disk."""
    return int(str(staged.select("*")._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def right_sized(staged, rows: int, rows_per_partition: int = ROWS_PER_PARTITION):
    """Narrow a persisted DataFrame to about one partition per
    ``rows_per_partition`` rows or BYTES_PER_PARTITION, whichever gives more
    partitions (never widening it, never shuffling).

    Adaptive execution does not resize what is cached or checkpointed, so a
    small result would otherwise keep the full shuffle width in every later
    stage."""
    current = staged.rdd.getNumPartitions()
    wanted = max(1, -(-rows // rows_per_partition))
    if wanted < current:
        wanted = max(wanted, -(-stored_bytes(staged) // BYTES_PER_PARTITION))
    return staged.coalesce(wanted) if wanted < current else staged


def durable(df, rows_per_partition: int = ROWS_PER_PARTITION):
    """Reliable checkpoint computed once and right-sized: an eager checkpoint
    runs its plan for a count and again to write the files unless the rows
    are cached, so they are persisted for the duration of the write."""
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = staged.count()
        return right_sized(staged, rows, rows_per_partition).checkpoint()
    finally:
        staged.unpersist()
