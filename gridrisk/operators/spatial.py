"""Point-in-grid operations: bounding boxes, nearest-cell snapping, local series.

Points (country centroids) are matched to domains with a range join written
as an equi-join on one-degree latitude bands, so no domain is ever paired with
every point.  Snapping works per axis, as the source grids are rectilinear:
each point's coordinate is sorted together with the domain's distinct axis
values, and range-framed window aggregates give the nearest value below and
above it.  A window partition holds one domain's axis, whose length is fixed
by the grid resolution, never by the number of months or deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.functions import KELVIN_OFFSET, calendar_year
from gridrisk.operators.climate import grid_extent
from gridrisk.session import materialize


def _bands(lo: str, hi: str) -> F.Column:
    return F.explode(F.sequence(F.floor(F.col(lo)).cast("int"), F.floor(F.col(hi)).cast("int")))


def points_in_extent(extent: DataFrame, points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Pairs (extent row, point) with the point inside the extent, edges included.

    ``extent`` has ``domain, lat_min, lat_max, lon_min, lon_max``.  Longitudes
    compare as plain numbers (no wrap-around).
    """
    banded_extent = extent.select("*", _bands("lat_min", "lat_max").alias("_band"))
    banded_points = points.withColumn("_band", F.floor(F.col(lat)).cast("int"))
    joined = banded_extent.join(banded_points, "_band")
    inside = (
        (F.col(lat) >= F.col("lat_min")) & (F.col(lat) <= F.col("lat_max"))
        & (F.col(lon) >= F.col("lon_min")) & (F.col(lon) <= F.col("lon_max"))
    )
    return joined.filter(inside).drop("_band")


def bbox_filter(grid: DataFrame, centroids: DataFrame) -> DataFrame:
    """(domain, m49, lat, lon) for each centroid inside a domain's grid extent."""
    return points_in_extent(grid_extent(grid), centroids.select("m49", "lat", "lon")).select(
        "domain", "m49", "lat", "lon")


def grid_axes(grid: DataFrame) -> DataFrame:
    """Distinct coordinate values per domain and axis ('lat' or 'lon'), from one scan."""
    both = F.expr("stack(2, 'lat', latitude, 'lon', longitude) AS (axis, coord)")
    return grid.select("domain", both).distinct()


def extent_of_axes(axes: DataFrame) -> DataFrame:
    """Latitude and longitude bounds of each domain, from its distinct axis values."""
    lat, lon = F.col("axis") == "lat", F.col("axis") == "lon"
    return axes.groupBy("domain").agg(
        F.min(F.when(lat, F.col("coord"))).alias("lat_min"), F.max(F.when(lat, F.col("coord"))).alias("lat_max"),
        F.min(F.when(lon, F.col("coord"))).alias("lon_min"), F.max(F.when(lon, F.col("coord"))).alias("lon_max"))


def _axis_neighbours(axes: DataFrame, points: DataFrame) -> DataFrame:
    """For each (domain, point id, axis, coord): nearest axis values below and above."""
    queries = points.select("domain", "axis", "pid", "coord", F.lit(None).cast("double").alias("_axis_value"))
    values = axes.select("domain", "axis", F.lit(None).cast("long").alias("pid"), "coord",
                         F.col("coord").alias("_axis_value"))
    # Both frames begin at the first row, so each is kept up to date row by row.
    axis = Window.partitionBy("domain", "axis")
    below, above = (axis.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                    for order in (F.asc("coord"), F.desc("coord")))
    return (
        queries.unionByName(values)
        .select("domain", "axis", "pid", "coord",
                F.max("_axis_value").over(below).alias("below"),
                F.min("_axis_value").over(above).alias("above"))
        .filter(F.col("pid").isNotNull())
    )


def _snap_inside(grid: DataFrame, centroids: DataFrame) -> DataFrame:
    """Centroids inside each domain with their snapped cell and edge/tie flags.

    ``centroids`` has ``m49, lat, lon`` with ``m49`` unique; it identifies the
    point, so the result is deterministic whatever the partitioning.  The grid
    is scanned once, for its distinct axis values (a partial aggregate); the
    extents come from those.
    """
    return _snap_against_axes(materialize(grid_axes(grid)), centroids)


def _snap_against_axes(axes: DataFrame, centroids: DataFrame) -> DataFrame:
    inside = points_in_extent(extent_of_axes(axes), centroids.select("m49", "lat", "lon"))
    axis_points = inside.select("domain", F.lit("lat").alias("axis"), F.col("m49").cast("long").alias("pid"),
                                F.col("lat").alias("coord")).unionByName(
        inside.select("domain", F.lit("lon").alias("axis"), F.col("m49").cast("long").alias("pid"),
                      F.col("lon").alias("coord")))
    near = _axis_neighbours(axes, axis_points)
    up = F.col("above") - F.col("coord")
    down = F.col("coord") - F.col("below")
    near = near.select(
        "domain", "pid", "axis",
        F.when(up <= down, F.col("above")).otherwise(F.col("below")).alias("snapped"),
        ((up == down) & (F.col("above") != F.col("below"))).cast("int").alias("is_tie"),
    )
    per_point = near.groupBy("domain", "pid").agg(
        F.max(F.when(F.col("axis") == "lat", F.col("snapped"))).alias("cell_latitude"),
        F.max(F.when(F.col("axis") == "lon", F.col("snapped"))).alias("cell_longitude"),
        F.max("is_tie").alias("_tied"),
    )
    on_edge = ((F.col("lat") == F.col("lat_min")) | (F.col("lat") == F.col("lat_max"))
               | (F.col("lon") == F.col("lon_min")) | (F.col("lon") == F.col("lon_max")))
    return inside.withColumn("pid", F.col("m49").cast("long")).join(per_point, ["domain", "pid"]).select(
        "domain", "m49", "lat", "lon", "cell_latitude", "cell_longitude",
        on_edge.alias("on_edge"), (F.col("_tied") == 1).alias("tied"))


def snap_points(grid: DataFrame, centroids: DataFrame) -> DataFrame:
    """Nearest grid cell, axis by axis, for every centroid inside a domain's extent.

    Axes are the distinct coordinates of all the domain's rows (missing values
    included).  An exact tie between two axis values goes to the larger one.
    Returns ``domain, m49, lat, lon, cell_latitude, cell_longitude``.
    """
    return _snap_inside(grid, centroids).drop("on_edge", "tied")


def snap_report(grid: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per domain: centroids in bounds, on an edge, and tied between two cells.

    Domains with no centroid inside report zeros.
    """
    axes = materialize(grid_axes(grid))
    counts = _snap_against_axes(axes, centroids).groupBy("domain").agg(
        F.count(F.lit(1)).alias("in_bounds"),
        F.sum(F.col("on_edge").cast("long")).alias("on_edge"),
        F.sum(F.col("tied").cast("long")).alias("tied"),
    )
    return axes.select("domain").distinct().join(counts, "domain", "left").select(
        "domain",
        F.coalesce("in_bounds", F.lit(0)).cast("long").alias("in_bounds"),
        F.coalesce("on_edge", F.lit(0)).cast("long").alias("on_edge"),
        F.coalesce("tied", F.lit(0)).cast("long").alias("tied"),
    )


def cell_series(merged: DataFrame, snapped: DataFrame) -> DataFrame:
    """Monthly kelvin series of each snapped point's cell, from merged cells.

    ``snapped`` has ``domain, m49, cell_latitude, cell_longitude`` and should be
    small (at most one row per domain and point); mark it for broadcast first.
    Cells are joined on the grid's own coordinate values.
    """
    cells = merged.select("domain", F.col("latitude").alias("cell_latitude"),
                          F.col("longitude").alias("cell_longitude"), "valid_time", "t2m")
    return snapped.select("domain", "m49", "cell_latitude", "cell_longitude").join(
        cells, ["domain", "cell_latitude", "cell_longitude"]).select(
        "domain", "m49", "cell_latitude", "cell_longitude", "valid_time",
        F.col("t2m").cast("double").alias("t2m_k"))


def local_annual_mean(series: DataFrame) -> DataFrame:
    """Yearly Celsius mean of each point's cell series; NULL when all months are NULL."""
    return series.groupBy("domain", calendar_year("valid_time").alias("year"), "m49").agg(
        F.avg(F.col("t2m_k") - F.lit(KELVIN_OFFSET)).alias("climate_t2m_local_mean_c"))
