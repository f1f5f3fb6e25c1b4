"""Grid reductions: merge deliveries, then reduce space and time.

The merge keeps, for each (domain, valid_time, latitude, longitude), the value
of the best delivery: a final version beats a preliminary one, and a later
arrival beats an earlier one.  It is one hash aggregate keyed by the cell, so
it partitions on a high-cardinality key and never gathers a domain or a month
into one task.  Every statistic then reads the merged cells:

* monthly domain means are partial-aggregated per task before a tiny shuffle;
* yearly features summarise the monthly means (sample std, min, max);
* yearly cell means reuse the merge's partitioning when asked to.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.functions import KELVIN_OFFSET, calendar_year, delivery_rank, nan_to_null
from gridrisk.session import sized_broadcast

CELL_KEY = ["domain", "valid_time", "latitude", "longitude"]
YEARLY_FEATURES = [
    "climate_t2m_domain_mean_c",
    "climate_t2m_domain_std_monthly_c",
    "climate_t2m_domain_min_monthly_c",
    "climate_t2m_domain_max_monthly_c",
]

#: A task that merges deliveries clustered by year sorts about so many of them in memory.
CLUSTERED_ROWS = 2_000_000


def _more_partitions(grid: DataFrame) -> list[int]:
    """How many partitions bound a task's deliveries, if the session's own number doesn't."""
    partitions = math.ceil(grid.count() / CLUSTERED_ROWS)
    return [partitions] if partitions > int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def merge_cells(grid: DataFrame, *, cluster_by_year: bool = False, with_delivery: bool = False) -> DataFrame:
    """One value per (domain, valid_time, latitude, longitude): the best delivery's.

    ``t2m`` is NULL where the chosen delivery holds NULL or NaN.  With
    ``cluster_by_year`` the rows are first hash-partitioned by (domain, year,
    latitude, longitude), so a later per-cell yearly aggregate needs no second
    shuffle.  A larger grid then gets more partitions, not larger ones.  With ``with_delivery`` the chosen ``expver`` and ``received_at``
    are returned too.
    """
    rank = delivery_rank("expver", "received_at")
    source = grid.select(*CELL_KEY, nan_to_null("t2m").alias("t2m"), rank.alias("_rank"),
                         *(["expver", "received_at"] if with_delivery else []))
    keys = list(CELL_KEY)
    if cluster_by_year:
        source = source.withColumn("year", calendar_year("valid_time"))
        source = source.repartition(*_more_partitions(grid), "domain", "year", "latitude", "longitude")
        keys = ["domain", "year", "valid_time", "latitude", "longitude"]
    aggs = [F.max_by("t2m", "_rank").alias("t2m")]
    if with_delivery:
        aggs += [F.max_by("expver", "_rank").alias("expver"), F.max_by("received_at", "_rank").alias("received_at")]
    return source.groupBy(*keys).agg(*aggs)


def domain_monthly_series(merged: DataFrame) -> DataFrame:
    """Unweighted mean over a domain's cells for each month, in kelvin and Celsius.

    NULL cells are skipped; a month whose cells are all NULL gives NULL.
    """
    monthly = merged.groupBy("domain", "valid_time").agg(F.avg(F.col("t2m").cast("double")).alias("t2m_k"))
    return monthly.select("domain", "valid_time", "t2m_k", (F.col("t2m_k") - F.lit(KELVIN_OFFSET)).alias("t2m_c"))


def domain_yearly_features(monthly: DataFrame) -> DataFrame:
    """Mean, sample std, min and max of the monthly Celsius means per calendar year.

    Partial years are kept and months are not weighted; one month gives a
    NULL std.
    """
    return monthly.groupBy("domain", calendar_year("valid_time").alias("year")).agg(
        F.avg("t2m_c").alias("climate_t2m_domain_mean_c"),
        F.stddev_samp("t2m_c").alias("climate_t2m_domain_std_monthly_c"),
        F.min("t2m_c").alias("climate_t2m_domain_min_monthly_c"),
        F.max("t2m_c").alias("climate_t2m_domain_max_monthly_c"),
    )


def yearly_cell_means(merged: DataFrame) -> DataFrame:
    """Yearly Celsius mean of every cell, leaving out cell-years with no value.

    Pass cells merged with ``cluster_by_year=True`` to avoid a second shuffle.
    """
    if "year" not in merged.columns:
        merged = merged.withColumn("year", calendar_year("valid_time"))
    yearly = (
        merged.filter(F.col("t2m").isNotNull())
        .groupBy("domain", "year", "latitude", "longitude")
        .agg(F.avg(F.col("t2m").cast("double")).alias("_t2m_k"))
    )
    return yearly.select("domain", "year", "latitude", "longitude",
                         (F.col("_t2m_k") - F.lit(KELVIN_OFFSET)).alias("t2m_c"))


def months_per_year(grid: DataFrame) -> DataFrame:
    """Distinct months per domain and calendar year, whatever their values."""
    return (
        grid.select("domain", calendar_year("valid_time").alias("year"), "valid_time")
        .groupBy("domain", "year")
        .agg(F.countDistinct("valid_time").alias("months"))
    )


def grid_extent(grid: DataFrame) -> DataFrame:
    """Latitude and longitude bounds of each domain over all its rows."""
    return grid.groupBy("domain").agg(
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
    )


def drop_missing(grid: DataFrame, value: str = "t2m") -> DataFrame:
    """Rows whose value is neither NULL nor NaN, repeats kept."""
    return grid.filter(F.col(value).isNotNull() & ~F.isnan(value))


def with_celsius(grid: DataFrame) -> DataFrame:
    """Every grid row with ``t2m`` replaced by ``t2m_c`` in degrees Celsius."""
    others = [c for c in grid.columns if c != "t2m"]
    return grid.select(*others, (nan_to_null(F.col("t2m").cast("double")) - F.lit(KELVIN_OFFSET)).alias("t2m_c"))


def monthly_anomalies(monthly: DataFrame) -> DataFrame:
    """Monthly domain means, each calendar month's mean over all years, and the difference."""
    normal = F.avg("t2m_c").over(Window.partitionBy("domain", F.month("valid_time")))
    return monthly.select("domain", "valid_time", "t2m_c", normal.alias("normal_c"), (F.col("t2m_c") - normal).alias("anomaly_c"))


def delivery_audit(*shapes: DataFrame) -> DataFrame:
    """Deliveries per domain and month over tables of cells or slabs; exact replays count once.

    ``days_late`` runs from the end of the month to the last arrival.
    """
    parts = [rows.select("domain", F.col("valid_time").cast("timestamp_ntz").alias("valid_time"), "expver",
                         F.col("received_at").cast("timestamp_ntz").alias("received_at")).distinct() for rows in shapes]
    counted = reduce(DataFrame.unionByName, parts).distinct().groupBy("domain", "valid_time").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("expver") == "0005").alias("preliminary"),
        F.count_if(F.col("expver") == "0001").alias("final"), F.max("received_at").alias("last_received_at"))
    late = F.expr("last_received_at - CAST(add_months(trunc(valid_time, 'MM'), 1) AS TIMESTAMP_NTZ)")
    units = {"DAY": 1, "HOUR": 24, "MINUTE": 1440, "SECOND": 86400}
    days = sum(F.extract(F.lit(unit), F.col("_late")).cast("double") / n for unit, n in units.items())
    return counted.withColumn("_late", late).withColumn("days_late", days).drop("_late")


def newest_months(grid: DataFrame) -> DataFrame:
    """``domain, delivered_at, valid_time, t2m_c``: after each delivery of a domain's newest month so far, its mean then.

    Deliveries of older months never change what is newest and are left out.  The
    mean covers each cell's best value among the deliveries up to that time.
    """
    deliveries = grid.select("domain", "valid_time", F.col("received_at").alias("delivered_at")).distinct()
    # A window holds the deliveries of one domain, not their cells.
    sofar = Window.partitionBy("domain").orderBy("delivered_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = deliveries.withColumn("_newest", F.max("valid_time").over(sofar)).where("valid_time = _newest").drop("_newest")
    newest = sized_broadcast(newest)
    known = grid.join(newest, ["domain", "valid_time"]).where("received_at <= delivered_at")
    if more := _more_partitions(known):
        known = known.repartition(*more, "domain", "valid_time", "delivered_at", "latitude", "longitude")
    cells = known.groupBy("domain", "valid_time", "delivered_at", "latitude", "longitude").agg(
        F.max_by(nan_to_null("t2m"), delivery_rank("expver", "received_at")).alias("t2m"))
    return cells.groupBy("domain", "valid_time", "delivered_at").agg(
        (F.avg(F.col("t2m").cast("double")) - F.lit(KELVIN_OFFSET)).alias("t2m_c"))


#: Sizes of the stored summaries: ranks within about 0.3 %, numbers of cells within about 1 %.
QUANTILE_SIZE, CELL_BITS = 1024, 14


def monthly_summaries(merged: DataFrame) -> DataFrame:
    """One small row for each domain and month: count, quantile sketch and distinct-cell sketch of its Celsius values."""
    value = F.col("t2m").cast("double") - F.lit(KELVIN_OFFSET)
    return merged.where(F.col("t2m").isNotNull()).groupBy("domain", "valid_time").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("temperatures"),
        F.hll_sketch_agg(F.xxhash64("latitude", "longitude"), CELL_BITS).alias("cells"))


def summarised_periods(summaries: DataFrame, *period: F.Column) -> DataFrame:
    """Temperature quantiles and covered cells of each domain and ``period``, from monthly summaries alone."""
    merged = summaries.groupBy("domain", *period).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("temperatures").alias("_t"), F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("cells"))
    quantiles = [F.kll_sketch_get_quantile_double("_t", F.lit(p)).alias(name) for name, p in (("q10", 0.1), ("q50", 0.5), ("q90", 0.9))]
    return merged.select(*[c for c in merged.columns if c not in ("n", "_t", "cells")], "n", *quantiles, "cells")
