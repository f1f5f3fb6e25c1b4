"""Case report operations: labels, versions, projections and column roles.

Report versions are resolved with ``min_by`` / ``max_by`` aggregates over the
report key.  They combine map-side, so a country holding a large share of the
reports is reduced inside each task before the shuffle, never gathered into
one task as a window over the key would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrisk.functions import nan_to_null

REPORT_KEY = ["domain", "IND_CODE", "DIM_TIME", "DIM_GEO_CODE_M49", "DIM_ADMIN1_CODE"]
RATE_COLUMN = "RATE_PER_1000_NL"
LABEL = "outbreak"
OUTBREAK_THRESHOLD = 50.0

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class MissingColumnError(ValueError):
    """A column the job depends on is absent."""


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def column_roles(df: DataFrame) -> DataFrame:
    """(column_name, role): 'numeric' for integer and floating types, else 'categorical'."""
    rows = [(f.name, "numeric" if is_numeric(f.dataType) else "categorical") for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, role string")


def label_outbreaks(cases: DataFrame, threshold: float = OUTBREAK_THRESHOLD, rate: str = RATE_COLUMN,
                    label: str = LABEL) -> DataFrame:
    """Add ``label`` = 1 when the rate is strictly above ``threshold``, else 0.

    The rate column has NaN turned into NULL; a NULL rate gives 0 and the row
    is kept.  Fails if the rate column is absent.
    """
    if rate not in cases.columns:
        raise MissingColumnError(f"rate column {rate!r} is absent")
    cleaned = nan_to_null(F.col(rate).cast("double"))
    return cases.withColumn(rate, cleaned).withColumn(
        label, F.when(F.col(rate) > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int"))


def class_distribution(labelled: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows and share of each label value; shares are over non-NULL labels."""
    counts = labelled.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()
    return counts.select(label, "rows", (F.col("rows") / F.sum("rows").over(total)).alias("share"))


def _whole_row(df: DataFrame) -> F.Column:
    return F.struct(*[F.col(c) for c in df.columns])


def keep_first(df: DataFrame, key: list[str] = REPORT_KEY, order_by: str = "report_id") -> DataFrame:
    """One row per key (NULLs equal): the row with the smallest ``order_by``."""
    picked = df.groupBy(*key).agg(F.min_by(_whole_row(df), F.col(order_by)).alias("_row"))
    return picked.select("_row.*")


def latest_versions(df: DataFrame, key: list[str] = REPORT_KEY, version: str = "updated_at",
                    tie_break: str = "report_id") -> DataFrame:
    """One row per key (NULLs equal): the latest ``version``, ties to the larger ``tie_break``.

    Idempotent and order-free, so applying it to (stored rows + new batch)
    upserts the batch.
    """
    picked = df.groupBy(*key).agg(
        F.max_by(_whole_row(df), F.struct(F.col(version), F.col(tie_break))).alias("_row"))
    return picked.select("_row.*")


def project_keys_and_rate(cases: DataFrame, dataset: str = "case_reports") -> DataFrame:
    """Join keys and rate under the feature table's names, plus a constant source tag."""
    return cases.select(
        "report_id", "domain",
        F.col("DIM_TIME").cast("int").alias("year"),
        F.col("DIM_GEO_CODE_M49").cast("int").alias("m49"),
        F.col(RATE_COLUMN).cast("double").alias("rate"),
        F.lit(dataset).alias("dataset"),
    )


def rate_trends(reports: DataFrame) -> DataFrame:
    """Mean rate per country and year, its change against the year before, and that year's own change.

    Changes are NULL where a year they need has no rate; gaps are not bridged.
    """
    rate = F.col(RATE_COLUMN).cast("double")
    keyed = reports.select(F.col("DIM_GEO_CODE_M49").cast("int").alias("m49"), F.col("DIM_TIME").cast("int").alias("year"),
                           F.when(~F.isnan(rate), rate).alias("rate")).dropna(subset=["m49", "year"])
    # A window holds one country's years, one row each.
    years = Window.partitionBy("m49").orderBy("year")
    before, earlier = (F.max("rate").over(years.rangeBetween(-n, -n)) for n in (1, 2))
    return keyed.groupBy("m49", "year").agg(F.avg("rate").alias("rate")).select(
        "m49", "year", "rate", (F.col("rate") - before).alias("rate_change"), (before - earlier).alias("rate_change_lag1"))


def version_history(reports: DataFrame, key: list[str] = REPORT_KEY) -> DataFrame:
    """Every version of each report with its place, ``version``, and when the next one replaced it, ``valid_to``.

    Versions go by ``updated_at``, then ``report_id``.  Exact repeats of a version count
    once, and earlier places and spans are worked out anew, so the history of (stored
    rows + new reports) is that of all reports.
    """
    columns = [c for c in reports.columns if c not in ("version", "valid_to")]
    # A window holds the versions of one report.
    versions = Window.partitionBy(*key).orderBy("updated_at", "report_id")
    return reports.select(*columns).distinct().select(
        *columns, F.row_number().over(versions).alias("version"), F.lead("updated_at").over(versions).alias("valid_to"))


def known_at(history: DataFrame, time: F.Column) -> DataFrame:
    """The versions that were valid at ``time``."""
    return history.where((F.col("updated_at") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def case_totals(reports: DataFrame) -> DataFrame:
    """Cases, population and population-weighted rate for every choice of domain, country and year to total.

    Indicators and geographic levels stay apart.  ``all_domains``, ``all_countries`` and
    ``all_years`` mark what is totalled, which tells totals from reports without a value.
    """
    rate, people = nan_to_null(F.col(RATE_COLUMN).cast("double")), F.col("POPULATION_AT_RISK")
    parts = {"domain": "all_domains", "m49": "all_countries", "year": "all_years"}
    kinds = ["IND_CODE", "DIM_GEO_CODE_TYPE"]
    # Reports are added up once; the eight groupings then start from these sums.
    finest = reports.groupBy(*kinds, "domain", F.col("DIM_GEO_CODE_M49").cast("int").alias("m49"), F.col("DIM_TIME").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("CASES_N").alias("cases"), F.sum(people).alias("population"),
        F.sum(rate * people).alias("weighted"), F.sum(F.when(rate.isNotNull(), people)).alias("weight"))
    choices = [[*kinds, *[p for k, p in enumerate(parts) if n >> k & 1]] for n in range(8)]
    totals = finest.groupingSets(choices, *kinds, *parts).agg(
        *[F.sum(c).alias(c) for c in ("reports", "cases", "population", "weighted", "weight")],
        *[(F.grouping(p) == 1).alias(flag) for p, flag in parts.items()])
    return totals.select(*kinds, *parts, *parts.values(), "reports", "cases", "population", F.try_divide("weighted", "weight").alias("rate"))
