"""Case report, country and prediction-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.operators import cases, countries, metrics, ordering, profile
from gridrisk.session import fingerprint, path_exists, read_table, table_path, table_version, work_path
from gridrisk.sources import store


def load_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def labelled_cases(spark: SparkSession, tables_dir: str, threshold: float = cases.OUTBREAK_THRESHOLD) -> DataFrame:
    return cases.label_outbreaks(load_cases(spark, tables_dir), threshold)


def threshold_label(spark: SparkSession, tables_dir: str, threshold: float = cases.OUTBREAK_THRESHOLD) -> DataFrame:
    """Outbreak label per report: rate strictly above the threshold."""
    return labelled_cases(spark, tables_dir, threshold).select("report_id", cases.RATE_COLUMN, cases.LABEL)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.class_distribution(labelled_cases(spark, tables_dir))


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.table_info(load_cases(spark, tables_dir))


def numeric_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(load_cases(spark, tables_dir))


def numeric_describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe_numeric(load_cases(spark, tables_dir), approximate=True)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric columns, outbreak label included."""
    return profile.correlation_matrix(labelled_cases(spark, tables_dir))


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.column_roles(load_cases(spark, tables_dir))


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cases.project_keys_and_rate(load_cases(spark, tables_dir))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ordering.head_rows(load_cases(spark, tables_dir), n)


def tail_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return ordering.tail_rows(load_cases(spark, tables_dir), n)


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of every scoring request in request order."""
    requests = read_table(spark, tables_dir, "score_requests").select("request_id")
    return ordering.ordered_positions(requests, order_by=["request_id"])


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first published version of each report key, by source row order."""
    return cases.keep_first(load_cases(spark, tables_dir))


def case_revisions_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Latest version of each report key, kept as a stored, upsertable table.

    The first run writes the table; later runs merge the reports into it, so
    newly republished versions replace older ones and nothing else changes.
    """
    source = load_cases(spark, tables_dir)
    target = target or work_path(spark, "case_reports_latest", table_version(spark, tables_dir, "case_reports"))
    return store.upsert(source, target, cases.latest_versions, partition_by=["domain", "DIM_TIME"])


def case_trend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and year, how the incidence rate changed, as features that don't look ahead."""
    return cases.rate_trends(cases.latest_versions(load_cases(spark, tables_dir)))


def code_point_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.code_point_join(read_table(spark, tables_dir, "iso_codes"),
                                     read_table(spark, tables_dir, "country_points"))


def normalize_m49(spark: SparkSession, tables_dir: str) -> DataFrame:
    return countries.normalize_codes(read_table(spark, tables_dir, "iso_codes"))


def centroid_dimension(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The country dimension, built once and then reused from storage.

    If a stored dimension exists at ``target`` it is returned unchanged and
    nothing is written.
    """
    target = target or work_path(spark, "country_dimension", fingerprint(table_path(tables_dir, "iso_codes"),
                                                                           table_path(tables_dir, "country_points")))
    if not path_exists(spark, f"{target}/_SUCCESS"):
        built = countries.build_centroid_dimension(read_table(spark, tables_dir, "iso_codes"),
                                                   read_table(spark, tables_dir, "country_points"))
        built.write.mode("ignore").parquet(target)
    return spark.read.parquet(target)


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_predictions")


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.binary_metrics(predictions(spark, tables_dir))


def probability_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each logged model's probabilities rank outbreaks, and its best threshold."""
    return metrics.probability_metrics(predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(predictions(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(predictions(spark, tables_dir))


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.prediction_counts(predictions(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.
# ---------------------------------------------------------------------------

OUTBREAK_LABELS_SQL = """
SELECT report_id,
       CASE WHEN isnan(RATE_PER_1000_NL) THEN NULL ELSE RATE_PER_1000_NL END AS RATE_PER_1000_NL,
       CASE WHEN RATE_PER_1000_NL > 50 AND NOT isnan(RATE_PER_1000_NL) THEN 1 ELSE 0 END AS outbreak
FROM case_reports
"""

LABEL_SHARES_SQL = f"""
WITH l AS ({OUTBREAK_LABELS_SQL})
SELECT outbreak, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY outbreak
"""

KEYS_AND_RATE_SQL = """
SELECT report_id, domain, DIM_TIME AS year, DIM_GEO_CODE_M49 AS m49, RATE_PER_1000_NL AS rate,
       'case_reports' AS dataset
FROM case_reports
"""

FIRST_VERSION_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY domain, IND_CODE, DIM_TIME, DIM_GEO_CODE_M49, DIM_ADMIN1_CODE
                               ORDER BY report_id) AS rn FROM case_reports)
WHERE rn = 1
"""

LATEST_VERSION_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY domain, IND_CODE, DIM_TIME, DIM_GEO_CODE_M49, DIM_ADMIN1_CODE
                               ORDER BY updated_at DESC, report_id DESC) AS rn FROM case_reports)
WHERE rn = 1
"""

RATE_TRENDS_SQL = f"""
WITH rates AS (
    SELECT DIM_GEO_CODE_M49 AS m49, DIM_TIME AS year,
           avg(CASE WHEN NOT isnan(RATE_PER_1000_NL) THEN RATE_PER_1000_NL END) AS rate
    FROM ({LATEST_VERSION_PER_KEY_SQL}) WHERE m49 IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT a.m49, a.year, a.rate, a.rate - b.rate AS rate_change, b.rate - c.rate AS rate_change_lag1
FROM rates a LEFT JOIN rates b ON b.m49 = a.m49 AND b.year = a.year - 1
LEFT JOIN rates c ON c.m49 = a.m49 AND c.year = a.year - 2
"""

PROBABILITY_METRICS_SQL = """
WITH logged AS (
    SELECT DISTINCT pred_id, run_id, model, outbreak, p_outbreak FROM model_predictions
    WHERE outbreak IS NOT NULL AND p_outbreak IS NOT NULL AND NOT isnan(p_outbreak)),
ranked AS (
    SELECT *, sum(outbreak) OVER least AS tp, count(*) OVER least AS flagged,
           rank() OVER lowest + (count(*) OVER tied - 1) / 2 AS place, sum(outbreak) OVER every AS positives,
           count(*) OVER every AS n
    FROM logged WINDOW every AS (PARTITION BY run_id, model), tied AS (PARTITION BY run_id, model, p_outbreak),
        lowest AS (PARTITION BY run_id, model ORDER BY p_outbreak),
        least AS (PARTITION BY run_id, model ORDER BY p_outbreak DESC))
SELECT run_id, model, count(*) AS rows, sum(outbreak)::BIGINT AS positives,
       CASE WHEN max(positives) BETWEEN 1 AND max(n) - 1 THEN
           (sum(place) FILTER (outbreak = 1) - max(positives) * (max(positives) + 1) / 2) / (max(positives) * (max(n) - max(positives)))
       END AS roc_auc,
       CASE WHEN max(positives) > 0 THEN max(2 * tp / (flagged + positives)) END AS best_f1,
       CASE WHEN max(positives) > 0 THEN max({'f': 2 * tp / (flagged + positives), 'p': p_outbreak}).p END AS best_threshold
FROM ranked GROUP BY run_id, model
"""

FIRST_FIVE_REPORTS_SQL = "SELECT * FROM case_reports ORDER BY report_id LIMIT 5"

LAST_FIVE_REPORTS_SQL = "SELECT * FROM (SELECT * FROM case_reports ORDER BY report_id DESC LIMIT 5) ORDER BY report_id"

REQUEST_POSITIONS_SQL = """
SELECT request_id, (row_number() OVER (ORDER BY request_id) - 1)::BIGINT AS position FROM score_requests
"""

CODE_POINT_PAIRS_SQL = """
SELECT i.alpha_2 AS iso2, i.country_code, i.name, p.latitude, p.longitude
FROM iso_codes i JOIN country_points p ON i.alpha_2 IS NOT DISTINCT FROM p.ISO
"""

M49_CODES_SQL = """
SELECT name, country_code, country_code::INT AS m49 FROM iso_codes
"""

# First match per code in storage order (file row numbers).
CENTROID_DIMENSION_SQL = """
WITH i AS (SELECT *, row_number() OVER () AS io FROM iso_codes),
p AS (SELECT *, row_number() OVER () AS po FROM country_points),
pairs AS (
  SELECT i.country_code::INT AS m49, p.latitude AS lat, p.longitude AS lon, i.name, i.io, p.po
  FROM i JOIN p ON i.alpha_2 IS NOT DISTINCT FROM p.ISO)
SELECT m49, arg_min(lat, io * 1000000 + po) AS lat, arg_min(lon, io * 1000000 + po) AS lon,
       arg_min(name, io * 1000000 + po) AS name
FROM pairs GROUP BY m49
"""

PREDICTIONS_ONCE_SQL = "SELECT DISTINCT ON (pred_id) * FROM model_predictions"

BINARY_METRICS_SQL = f"""
WITH p AS ({PREDICTIONS_ONCE_SQL}),
c AS (
  SELECT run_id, model, count(*) AS rows,
         count(*) FILTER (WHERE outbreak = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE outbreak = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE outbreak = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE outbreak = 0 AND prediction = 0) AS tn
  FROM p WHERE outbreak IS NOT NULL GROUP BY run_id, model)
SELECT *, CASE WHEN rows = 0 THEN 0 ELSE (tp + tn) / rows END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

CONFUSION_CELLS_SQL = f"""
WITH p AS (SELECT * FROM ({PREDICTIONS_ONCE_SQL}) WHERE outbreak IS NOT NULL),
cls AS (SELECT DISTINCT run_id, model, outbreak AS c FROM p
        UNION SELECT DISTINCT run_id, model, prediction FROM p),
pairs AS (SELECT a.run_id, a.model, a.c AS actual, b.c AS predicted FROM cls a JOIN cls b USING (run_id, model)),
counts AS (SELECT run_id, model, outbreak AS actual, prediction AS predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT pairs.run_id, pairs.model, pairs.actual::INT AS actual, pairs.predicted::INT AS predicted,
       coalesce(n, 0)::BIGINT AS rows
FROM pairs LEFT JOIN counts USING (run_id, model, actual, predicted)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_CELLS_SQL}),
per AS (
  SELECT run_id, model, actual AS c, sum(rows) AS support, sum(rows) FILTER (WHERE actual = predicted) AS hits
  FROM cm GROUP BY ALL),
pred AS (SELECT run_id, model, predicted AS c, sum(rows) AS pn FROM cm GROUP BY ALL),
s AS (
  SELECT per.run_id, per.model, per.c, support, hits,
         CASE WHEN pn = 0 THEN 0 ELSE hits / pn END AS precision,
         CASE WHEN support = 0 THEN 0 ELSE hits / support END AS recall
  FROM per JOIN pred USING (run_id, model, c)),
s2 AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM s),
t AS (SELECT run_id, model, sum(support) AS n, sum(hits) AS hits, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
             sum(precision * support) AS wp, sum(recall * support) AS wr, sum(f1 * support) AS wf FROM s2 GROUP BY ALL)
SELECT run_id, model, c::VARCHAR AS label, precision, recall, f1, support::BIGINT AS support FROM s2
UNION ALL SELECT run_id, model, 'accuracy', NULL, NULL, hits / n, n::BIGINT FROM t
UNION ALL SELECT run_id, model, 'macro avg', mp, mr, mf, n::BIGINT FROM t
UNION ALL SELECT run_id, model, 'weighted avg', wp / n, wr / n, wf / n, n::BIGINT FROM t
"""

PREDICTED_CLASS_COUNTS_SQL = f"""
SELECT run_id, model, prediction, count(*) AS rows FROM ({PREDICTIONS_ONCE_SQL}) GROUP BY ALL
"""

COLUMN_ROLES_SQL = """
SELECT column_name,
       CASE WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'HUGEINT')
                 OR data_type LIKE 'DECIMAL%' THEN 'numeric' ELSE 'categorical' END AS role
FROM (SELECT column_name, column_type AS data_type FROM (DESCRIBE case_reports))
"""

# Column lists of the case report table, in table order.
CASE_COLUMNS = [
    "report_id", "domain", "IND_CODE", "DIM_TIME", "DIM_TIME_TYPE", "DIM_GEO_CODE_M49", "DIM_GEO_CODE_TYPE",
    "GEO_NAME_SHORT", "DIM_ADMIN1_CODE", "ADMIN1_NAME", "RATE_PER_1000_N", "RATE_PER_1000_NL",
    "RATE_PER_1000_NU", "CASES_N", "POPULATION_AT_RISK", "DIM_PUBLISH_STATE_CODE", "COMMENTS", "updated_at",
]
CASE_NUMERIC_COLUMNS = [
    "report_id", "DIM_TIME", "DIM_GEO_CODE_M49", "RATE_PER_1000_N", "RATE_PER_1000_NL", "RATE_PER_1000_NU",
    "CASES_N", "POPULATION_AT_RISK",
]
CASE_FLOAT_COLUMNS = ["RATE_PER_1000_N", "RATE_PER_1000_NL", "RATE_PER_1000_NU"]


def sql_number(c: str) -> str:
    """DuckDB expression: the column as DOUBLE, NaN as NULL."""
    return f'CASE WHEN isnan("{c}"::DOUBLE) THEN NULL ELSE "{c}"::DOUBLE END'


COLUMN_INFO_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                       WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                       ELSE lower(column_type) END
                FROM (DESCRIBE case_reports) WHERE column_name = '{c}')
               AS data_type, {i} AS position,
               count({sql_number(c) if c in CASE_FLOAT_COLUMNS else f'"{c}"'}) AS non_null, count(*) AS rows
        FROM case_reports"""
    for i, c in enumerate(CASE_COLUMNS)
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, min(v) + avg(d) AS mean, stddev_samp(d) AS std,
               min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
               quantile_cont(v, 0.75) AS q75, max(v) AS max
        FROM (SELECT v, v - min(v) OVER () AS d FROM (SELECT {sql_number(c)} AS v FROM case_reports))"""
    for c in CASE_NUMERIC_COLUMNS
)

_LABELLED_NUMERIC = [*CASE_NUMERIC_COLUMNS, "outbreak"]

PAIRWISE_CORRELATION_SQL = f"""
WITH raw AS (
  SELECT {", ".join(f'{sql_number(c)} AS "{c}"' for c in CASE_NUMERIC_COLUMNS)},
         CASE WHEN RATE_PER_1000_NL > 50 AND NOT isnan(RATE_PER_1000_NL) THEN 1.0 ELSE 0.0 END AS outbreak
  FROM case_reports),
l AS (SELECT {", ".join(f'"{c}" - min("{c}") OVER () AS "{c}"' for c in _LABELLED_NUMERIC)} FROM raw)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
               CASE WHEN var_pop("{a}") FILTER (WHERE "{b}" IS NOT NULL) = 0
                      OR var_pop("{b}") FILTER (WHERE "{a}" IS NOT NULL) = 0 THEN NULL
                    ELSE corr("{a}", "{b}") END AS corr FROM l"""
    for a in _LABELLED_NUMERIC for b in _LABELLED_NUMERIC
)
