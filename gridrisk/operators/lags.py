"""How closely a rate follows earlier values of yearly features within the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions import nan_to_null
from gridrisk.operators.cases import RATE_COLUMN, REPORT_KEY
from gridrisk.operators.climate import YEARLY_FEATURES
from gridrisk.operators.features import CLIMATE_FEATURES, LOCAL_FEATURE
from gridrisk.session import sized_broadcast


def lag_correlations(reports: DataFrame, yearly: DataFrame, local: DataFrame, max_lag: int = 3) -> DataFrame:
    """``feature, lag, pairs, correlation`` for each climate feature, 0 to ``max_lag`` years before the report.

    ``reports`` has one row for each report key.  Rates and values are compared as
    departures from their means within a place, so that warm places with many cases
    don't count as a relation.  Without any variation, the correlation is null.
    """
    place = [c for c in REPORT_KEY if c != "DIM_TIME"]
    rate = nan_to_null(F.col(RATE_COLUMN).cast("double"))
    rows = reports.select(*place, F.col("DIM_TIME").alias("reported"), rate.alias("rate")).dropna(subset=["reported", "rate"])
    rows = rows.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))).withColumn("year", F.col("reported") - F.col("lag"))
    rows = rows.join(sized_broadcast(yearly.select("domain", "year", *YEARLY_FEATURES)), ["domain", "year"], "left")
    local = local.select("domain", "year", F.col("m49").alias("DIM_GEO_CODE_M49"), LOCAL_FEATURE)
    rows = rows.join(sized_broadcast(local), ["domain", "year", "DIM_GEO_CODE_M49"], "left")
    # A place has one report a year.  Its sums of squares are those of departures from its own means.
    kinds = {"n": F.regr_count, "xy": F.regr_sxy, "xx": F.regr_sxx, "yy": F.regr_syy}
    sums = [f("rate", c).alias(f"{k}_{c}") for c in CLIMATE_FEATURES for k, f in kinds.items()]
    places = rows.groupBy("lag", *place).agg(*sums)
    totals = places.groupBy("lag").agg(*[F.sum(f"{k}_{c}").alias(f"{k}_{c}") for c in CLIMATE_FEATURES for k in kinds])
    every = reports.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag")).join(totals, "lag", "left")
    features = F.array(*[F.struct(F.lit(c).alias("feature"), *[F.col(f"{k}_{c}").alias(k) for k in kinds]) for c in CLIMATE_FEATURES])
    each = every.select("lag", F.explode(features).alias("f")).select("lag", "f.*")
    varies = (F.col("xx") > 0) & (F.col("yy") > 0)
    return each.select("feature", "lag", F.coalesce("n", F.lit(0)).cast("long").alias("pairs"),
                       F.when(varies, F.col("xy") / F.sqrt("xx") / F.sqrt("yy")).alias("correlation"))
