"""Connected areas and periods of unusual heat in a temperature grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.operators.components import connected_components
from gridrisk.operators.spatial import grid_axes
from gridrisk.sources.store import stored


def hot_cells(merged: DataFrame, top: int) -> DataFrame:
    """Cells and months that fewer than ``top`` years beat in the same calendar month."""
    # A window holds one cell's Januaries, Februaries and so on.
    years = Window.partitionBy("domain", "latitude", "longitude", F.month("valid_time")).orderBy(F.desc("t2m"))
    ranked = merged.where("t2m IS NOT NULL").withColumn("place", F.rank().over(years))
    return ranked.where(F.col("place") <= top).drop("place", "t2m")


def heat_events(merged: DataFrame, top: int = 2) -> DataFrame:
    """One row for each connected set of hot cells and months: where and when it begins, when it ends, its size.

    ``merged`` has one row for each domain, month and cell.  Hot cells touch the same
    cell in the months before and after, and their neighbours on either axis in the
    same month.  The neighbour is the next coordinate that the domain has, with or
    without a temperature; longitude doesn't wrap around.
    """
    axes = grid_axes(merged).withColumn("at", F.row_number().over(Window.partitionBy("domain", "axis").orderBy("coord")))
    axes = stored(axes, "grid_axes")
    lat, lon = (axes.where(F.col("axis") == a).select("domain", F.col("coord").alias(c), F.col("at").alias(i))
                for a, c, i in (("lat", "latitude", "i"), ("lon", "longitude", "j")))
    month = (F.year("valid_time") * 12 + F.month("valid_time")).alias("month")
    placed = hot_cells(merged, top).join(lat, ["domain", "latitude"]).join(lon, ["domain", "longitude"])
    placed = placed.select("domain", "valid_time", "latitude", "longitude", "i", "j", month)
    hot = stored(placed.withColumn("id", F.monotonically_increasing_id()), "hot_cells")

    # Months in a row are one node from here on, named by the first; that shortens all paths through time.
    cell = Window.partitionBy("domain", "i", "j").orderBy("month")
    begins = F.coalesce(F.col("month") - F.lag("month").over(cell) > 1, F.lit(True))
    spell = F.last(F.when(F.col("begins"), F.col("id")), ignorenulls=True).over(cell)
    spells = stored(hot.withColumn("begins", begins).withColumn("spell", spell).drop("begins", "id"), "hot_spells")

    def touching(along: str, across: str) -> DataFrame:
        line = Window.partitionBy("domain", "month", across).orderBy(along)
        near = F.lag(along).over(line) == F.col(along) - 1
        return spells.select(F.when(near, F.lag("spell").over(line)).alias("a"), F.col("spell").alias("b")).where("a IS NOT NULL").distinct()

    events = connected_components(touching("i", "j").unionByName(touching("j", "i")))
    named = spells.join(events.withColumnRenamed("node", "spell"), "spell", "left").withColumn("event", F.coalesce("component", "spell"))
    # Cells are summed up first, so that a very large event is not one task's work.
    cells = named.groupBy("event", "domain", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("months"), F.min("valid_time").alias("first"), F.max("valid_time").alias("last"))
    begin = F.min(F.struct("first", "latitude", "longitude"))
    whole = cells.groupBy("event", "domain").agg(
        begin.alias("begin"), F.max("last").alias("last_month"), F.sum("months").alias("cell_months"), F.count(F.lit(1)).alias("cells"))
    return whole.select("domain", F.col("begin.first").alias("first_month"), "begin.latitude", "begin.longitude", "last_month", "cell_months", "cells")
