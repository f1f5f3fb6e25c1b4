"""Session helpers: the shared working folder, sized broadcasts, table reads.

Intermediate tables, saved models and job outputs that the library writes on
its own live under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder is shared storage, so lineage cut by ``checkpoint()``
or by writing a table survives the loss of executors.  Only a local-mode
session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size under which a derived table is shipped to every task instead of being
# shuffled.  Tables are measured before they are broadcast.
DEFAULT_BROADCAST_BYTES = 64 << 20

# Whether Spark joins small partitions of a persisted plan, and up to which size.
JOIN_SMALL = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridrisk-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running gridrisk jobs"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables the library writes itself."""
    return "/".join([shared_dir(spark).rstrip("/"), "gridrisk", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def fingerprint(*values: object) -> str:
    """Short stable digest of the values, used to name derived outputs."""
    return hashlib.sha1("\x1f".join(map(str, values)).encode()).hexdigest()[:16]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """Names a table by its files, their sizes and times, so that outputs saved for it expire when it is replaced."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    files = []
    while found.hasNext():
        status = found.next()
        files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return fingerprint(*sorted(files))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the shared folder, cutting its lineage.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the count and again for the write.  Small tables
    get few partitions, as later steps run one task for each.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = {name: spark.conf.get(name) for name in JOIN_SMALL}
    try:
        for name, value in JOIN_SMALL.items():
            spark.conf.set(name, value)
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        stored = cached.checkpoint(eager=True)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    cached.unpersist()
    return stored


def measured_bytes(df: DataFrame) -> int:
    """About how much memory the rows take: eight bytes a value, and what texts, binaries and arrays hold."""
    values = sum(max(1, kind.count(":")) for _, kind in df.dtypes)
    sizes = [F.count(F.lit(1)) * (16 + 8 * values)]
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            sizes.append(F.sum(F.octet_length(F.col(f"`{name}`"))))
        elif kind.startswith("array"):
            sizes.append(8 * F.sum(F.size(F.col(f"`{name}`"))))
    return int(df.select(sum((F.coalesce(s, F.lit(0)) for s in sizes), F.lit(0))).first()[0])


def sized_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Materialise a derived table and mark it for broadcast if it is small.

    The table is checkpointed to the shared folder (cutting its lineage, so a
    lost executor does not recompute the upstream scan) and measured.  Above
    ``max_bytes`` it is returned unmarked and joins fall back to a shuffle.
    """
    stored = materialize(df)
    if measured_bytes(stored) <= max_bytes:
        return F.broadcast(stored)
    return stored


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new name on its file system; fails if it keeps the old one."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"could not rename {source} to {target}")


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers pass only folders they created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
