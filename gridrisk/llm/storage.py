"""How much of a table of large rows a task reads at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def small_partitions(spark: SparkSession, size: str) -> Iterator[None]:
    """Within the block, tasks read tables in parts of at most this size, as Python gets a whole part of large rows at once."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)
