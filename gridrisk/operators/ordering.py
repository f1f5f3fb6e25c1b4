"""Distributed row positions, head and tail in a stated order.

A window with no partition (or one partitioned by a two-valued label) would
pull every row into one task.  ``ordered_positions`` instead range-partitions
the rows by the order key, sorts each range, and adds up the ranges' sizes on a
table with one row for each.  Every task sorts only its own range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.session import materialize, sized_broadcast


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ordered_positions(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = (),
                      name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    ``order_by`` must order the rows of a group totally (ties get an arbitrary
    but gapless numbering).  Groups and order keys may be skewed: a hot group
    spans many ranges, whose number follows the input's size.  The rows are
    sorted and stored once, so pass only keys and what has to stay with them.
    """
    keys = _cols([*group_by, *order_by])
    # Spark's increasing id holds the range in its upper bits and the row's place in the lower 33.
    ranged = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_at", F.monotonically_increasing_id()))
    which, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = ranged.groupBy(which.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    offsets = F.broadcast(sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    numbered = ranged.withColumn("_range", which).join(offsets, "_range").select(
        *df.columns, (place + F.col("_offset")).alias(name))
    if not group_by:
        return numbered
    starts = numbered.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(group_by)]).agg(F.min(name).alias("_start"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(group_by)])
    return numbered.join(sized_broadcast(starts), same).select(*df.columns, (F.col(name) - F.col("_start")).alias(name))


def running_totals(df: DataFrame, column: str, order_by: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``before``: the sum of ``column`` over the group's earlier rows.

    ``order_by`` must differ between the rows of a group.  Rows are
    range-partitioned, so a hot group spans many tasks.
    """
    ranged = materialize(df.repartitionByRange(*_cols([*group_by, *order_by])).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group_by, "_range").orderBy(*_cols(order_by)).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*group_by, "_range").agg(F.sum(column).alias("_sum"))
    offsets = sums.select(*group_by, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = ranged.withColumn("_before", F.coalesce(F.sum(column).over(inside), F.lit(0)))
    return within.join(sized_broadcast(offsets), [*group_by, "_range"]).select(
        *df.columns, (F.col("_offset") + F.col("_before")).alias("before"))


def head_rows(df: DataFrame, n: int = 5, order_by: str = "report_id") -> DataFrame:
    """The first ``n`` rows by ``order_by``, all columns unchanged (a top-k)."""
    return df.orderBy(F.col(order_by).asc()).limit(n)


def tail_rows(df: DataFrame, n: int = 5, order_by: str = "report_id") -> DataFrame:
    """The last ``n`` rows by ``order_by``, returned in ascending order (a top-k)."""
    return df.orderBy(F.col(order_by).desc()).limit(n).orderBy(F.col(order_by).asc())
