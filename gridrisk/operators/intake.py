"""Case reports that would get a wrong label, no climate or the wrong country without anyone noticing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.functions import nan_to_null
from gridrisk.operators.cases import RATE_COLUMN, MissingColumnError
from gridrisk.session import sized_broadcast


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Text with each letter and its accents as one character where there is one."""
    return names.map(lambda name: None if name is None else unicodedata.normalize("NFC", name))


def differing_names(reports: DataFrame, centroids: DataFrame) -> DataFrame:
    """Country codes and names (``m49, GEO_NAME_SHORT``) of reports that the country list names otherwise.

    Case, spaces at either end and the way in which accents are stored don't matter.
    """
    used = reports.select(F.col("DIM_GEO_CODE_M49").alias("m49"), "GEO_NAME_SHORT").distinct()
    plain = lambda c: composed(F.lower(F.trim(composed(F.col(c)))))
    return used.join(sized_broadcast(centroids.select("m49", "name")), "m49").where(plain("GEO_NAME_SHORT") != plain("name")).drop("name")


def with_problems(reports: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``problems``, the list of what is wrong with each report; it is empty for most.

    ``rate_missing`` (training would take it for no outbreak), ``bounds_disorder``
    (lower bound, rate and upper bound don't ascend), ``year_missing``,
    ``country_missing``, ``country_unknown`` (not in ``centroids``) and
    ``name_differs`` (the code belongs to another name there).  A missing rate
    column is an error.
    """
    if RATE_COLUMN not in reports.columns:
        raise MissingColumnError(f"rate column {RATE_COLUMN!r} is absent")
    low, rate, high = (nan_to_null(F.col(c).cast("double")) for c in (RATE_COLUMN, "RATE_PER_1000_N", "RATE_PER_1000_NU"))
    code = F.col("DIM_GEO_CODE_M49")
    known = sized_broadcast(centroids.select(F.col("m49").alias("_known")).distinct())
    other = sized_broadcast(differing_names(reports, centroids).select(F.col("m49").alias("_m49"), F.col("GEO_NAME_SHORT").alias("_name")))
    checks = {
        "rate_missing": low.isNull(),
        "bounds_disorder": low.isNotNull() & rate.isNotNull() & high.isNotNull() & ((low > rate) | (rate > high)),
        "year_missing": F.col("DIM_TIME").isNull(),
        "country_missing": code.isNull(),
        "country_unknown": code.isNotNull() & F.col("_known").isNull(),
        "name_differs": F.col("_m49").isNotNull(),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in checks.items()]))
    joined = reports.join(known, code == F.col("_known"), "left").join(
        other, (code == F.col("_m49")) & (F.col("GEO_NAME_SHORT") == F.col("_name")), "left")
    return joined.select(*[reports[c] for c in reports.columns], found.alias("problems"))
