"""Partitioned Parquet tables that accept upserts.

A batch is merged only with the stored partitions it touches: those are read
(partition-pruned), combined with the batch by the caller's merge function,
checkpointed to cut the lineage back to the files about to be replaced, and
written back with dynamic partition overwrite.  Untouched partitions are never
read or rewritten, so a late delivery for one domain-year costs one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.session import fresh_path, materialize, path_exists, remove_path

# Whether Spark deletes the shuffle files of a query when the query has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """Write ``df`` to a new table in the session's shared folder and return the table.

    Later steps then read the table instead of computing ``df`` again, also when
    executors are lost in between.  ``rows_a_file`` bounds files of very large rows.
    What was shuffled for the table is deleted once it is written.
    """
    spark, path = df.sparkSession, fresh_path(df.sparkSession, "steps", name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("maxRecordsPerFile", rows_a_file).parquet(path, compression="zstd")
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` has written, once nothing reads it any more."""
    remove_path(table.sparkSession, table.stored_at)


def table_exists(spark, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_stored(spark, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with ``like``'s schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _write(rows: DataFrame, path: str, partition_by: Sequence[str], overwrite: str) -> None:
    # Rebalancing gives each partition as many files as its size calls for.
    (rows.hint("rebalance", *[F.col(c) for c in partition_by]).write.mode("overwrite")
     .option("partitionOverwriteMode", overwrite).partitionBy(*partition_by).parquet(path))


def upsert(batch: DataFrame, path: str, merge: Callable[[DataFrame], DataFrame],
           partition_by: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the stored table.

    ``merge`` maps a set of rows (stored and new, same schema) to the rows to
    keep; it must be idempotent and order-free (e.g. latest version per key),
    so re-applying a batch after a failure leaves the table unchanged.
    """
    spark = batch.sparkSession
    if not table_exists(spark, path):
        _write(merge(batch), path, partition_by, "static")
        return read_stored(spark, path, batch)
    batch = materialize(batch)
    stored, touched = read_stored(spark, path, batch), batch.select(*partition_by).distinct()
    same = reduce(lambda a, b: a & b, [stored[c].eqNullSafe(touched[c]) for c in partition_by])
    current = stored.join(touched, same, "left_semi")
    _write(materialize(merge(current.unionByName(batch))), path, partition_by, "dynamic")
    return read_stored(spark, path, batch)
