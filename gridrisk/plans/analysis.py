"""Jobs that check what goes into the models and what drives outbreaks: intake, revised labels, lags, heat."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators import cases, climate, features, heat, intake, lags, metrics
from gridrisk.plans import cases as case_jobs
from gridrisk.plans import climate as climate_jobs
from gridrisk.session import fresh_path
from gridrisk.sources.store import stored


def case_intake(spark: SparkSession, tables_dir: str, accepted: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Split the case reports into sound ones and ones with problems, and list every problem.

    Sound reports are written to the new table ``accepted``, the others with their
    ``problems`` to ``quarantine``; by default both lie under the shared folder.
    """
    accepted, quarantine = accepted or fresh_path(spark, "accepted_reports"), quarantine or fresh_path(spark, "quarantined_reports")
    judged = intake.with_problems(climate_jobs.load_cases(spark, tables_dir), climate_jobs.load_centroids(spark, tables_dir))
    judged.where(F.size("problems") == 0).drop("problems").write.parquet(accepted)
    judged.where(F.size("problems") > 0).write.parquet(quarantine)
    return spark.read.parquet(quarantine).select("report_id", F.explode("problems").alias("problem"))


def revised_label_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged model's accuracy and F1 as logged, and against the latest revision of the reports it was tested on."""
    reports = climate_jobs.load_cases(spark, tables_dir)
    latest = cases.label_outbreaks(cases.latest_versions(reports.select(*cases.REPORT_KEY, "report_id", "updated_at", cases.RATE_COLUMN)))
    latest = latest.select(*[F.col(c).alias(f"_{c}") for c in cases.REPORT_KEY], F.col(cases.LABEL).alias("revised"))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in cases.REPORT_KEY])
    revised = reports.join(latest, same_key).select("report_id", "revised")
    logged = metrics.once_per_prediction(case_jobs.predictions(spark, tables_dir)).where(F.col("outbreak").isNotNull())
    # Few distinct outcomes are left of each model, and both sets of figures come from their counts.
    outcomes = stored(logged.join(revised, "report_id").groupBy(*metrics.GROUP, "outbreak", "revised", "prediction").count(), "outcomes")
    return metrics.revised_metrics(outcomes)


def climate_lag_correlation(spark: SparkSession, tables_dir: str, max_lag: int = 3) -> DataFrame:
    """How closely incidence follows each temperature feature of the same and of earlier years within a place."""
    reports, grid = cases.latest_versions(climate_jobs.load_cases(spark, tables_dir)), climate_jobs.load_grid(spark, tables_dir)
    local = features.local_features(grid, features.case_countries(climate_jobs.load_centroids(spark, tables_dir), reports))
    return lags.lag_correlations(reports, features.yearly_domain_features(grid), local, max_lag)


def heat_events(spark: SparkSession, tables_dir: str, top: int = 2) -> DataFrame:
    """Connected areas and periods in which cells had one of their ``top`` warmest years for the season."""
    merged = stored(climate.merge_cells(climate_jobs.load_grid(spark, tables_dir)), "merged_grid")
    return heat.heat_events(merged, top)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.
# ---------------------------------------------------------------------------

REPORT_PROBLEMS_SQL = """
WITH reports AS (
    SELECT *, CASE WHEN NOT isnan(RATE_PER_1000_NL) THEN RATE_PER_1000_NL END AS low,
           CASE WHEN NOT isnan(RATE_PER_1000_N) THEN RATE_PER_1000_N END AS rate,
           CASE WHEN NOT isnan(RATE_PER_1000_NU) THEN RATE_PER_1000_NU END AS high
    FROM case_reports LEFT JOIN country_centroids ON m49 = DIM_GEO_CODE_M49)
SELECT report_id, 'rate_missing' AS problem FROM reports WHERE low IS NULL
UNION ALL SELECT report_id, 'bounds_disorder' FROM reports WHERE low > rate AND high IS NOT NULL OR rate > high AND low IS NOT NULL
UNION ALL SELECT report_id, 'year_missing' FROM reports WHERE DIM_TIME IS NULL
UNION ALL SELECT report_id, 'country_missing' FROM reports WHERE DIM_GEO_CODE_M49 IS NULL
UNION ALL SELECT report_id, 'country_unknown' FROM reports WHERE DIM_GEO_CODE_M49 IS NOT NULL AND m49 IS NULL
UNION ALL SELECT report_id, 'name_differs' FROM reports WHERE nfc_normalize(lower(trim(GEO_NAME_SHORT))) <> nfc_normalize(lower(trim(name)))
"""

REVISED_METRICS_SQL = f"""
WITH latest AS ({case_jobs.LATEST_VERSION_PER_KEY_SQL}),
revised AS (
    SELECT r.report_id, coalesce(l.RATE_PER_1000_NL > 50 AND NOT isnan(l.RATE_PER_1000_NL), false)::INT AS revised
    FROM case_reports r JOIN latest l ON {" AND ".join(f"r.{c} IS NOT DISTINCT FROM l.{c}" for c in cases.REPORT_KEY)}),
logged AS (
    SELECT p.*, revised FROM (SELECT DISTINCT ON (pred_id) * FROM model_predictions) p JOIN revised USING (report_id)
    WHERE outbreak IS NOT NULL)
SELECT run_id, model, count(*) AS rows, count(*) FILTER (revised <> outbreak) AS changed,
       avg((prediction = outbreak)::INT) AS accuracy, avg((prediction = revised)::INT) AS revised_accuracy,
       coalesce(2 * sum(prediction * outbreak) / nullif(sum(prediction + outbreak), 0), 0) AS f1,
       coalesce(2 * sum(prediction * revised) / nullif(sum(prediction + revised), 0), 0) AS revised_f1
FROM logged GROUP BY run_id, model
"""

LAG_CORRELATIONS_SQL = f"""
WITH yearly AS MATERIALIZED ({climate_jobs.YEARLY_DOMAIN_FEATURES_SQL}), nearby AS MATERIALIZED ({climate_jobs.LOCAL_YEARLY_MEANS_SQL}),
reports AS (
    SELECT domain, DIM_GEO_CODE_M49 AS m49, (domain, IND_CODE, DIM_GEO_CODE_M49, DIM_ADMIN1_CODE)::VARCHAR AS place,
           DIM_TIME AS reported, RATE_PER_1000_NL AS rate
    FROM ({case_jobs.LATEST_VERSION_PER_KEY_SQL}) WHERE DIM_TIME IS NOT NULL AND NOT isnan(RATE_PER_1000_NL)),
features AS (
    UNPIVOT (SELECT domain, NULL::INT AS m49, year, {", ".join(climate.YEARLY_FEATURES)} FROM yearly)
    ON {", ".join(climate.YEARLY_FEATURES)} INTO NAME feature VALUE v
    UNION ALL SELECT domain, m49, year, '{features.LOCAL_FEATURE}', {features.LOCAL_FEATURE} FROM nearby),
pairs AS (
    SELECT feature, lag, rate - avg(rate) OVER own AS x, v - avg(v) OVER own AS y
    FROM reports r CROSS JOIN (SELECT unnest([0, 1, 2, 3]) AS lag) JOIN features f
      ON f.domain = r.domain AND f.year = reported - lag AND (f.m49 = r.m49 OR feature <> '{features.LOCAL_FEATURE}')
    WHERE v IS NOT NULL WINDOW own AS (PARTITION BY feature, lag, place))
SELECT feature, lag, count(*) AS pairs, sum(x * y) / nullif(sqrt(sum(x * x) * sum(y * y)), 0) AS correlation FROM pairs GROUP BY feature, lag
"""
