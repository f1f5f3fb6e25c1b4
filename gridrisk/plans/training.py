"""Training, evaluation and scoring jobs for the outbreak classifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.ml import model as forest_model
from gridrisk.ml import preprocess, split
from gridrisk.operators import cases as case_ops
from gridrisk.operators import features as feature_ops
from gridrisk.operators import metrics, ordering
from gridrisk.plans import cases as case_jobs
from gridrisk.plans.climate import load_centroids, load_grid
from gridrisk.session import fingerprint, fresh_path, materialize, path_exists, read_table, table_version, work_path

log = logging.getLogger(__name__)

ID = "report_id"
LABEL = case_ops.LABEL
# Columns that identify or time-stamp a report; they never become features.
NON_FEATURES = ("report_id", "updated_at")


class AlignmentError(ValueError):
    """Scoring input lacks feature columns the model was trained on."""


def feature_columns(columns: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    """Every column but the id, the time stamp, the label and ``exclude``."""
    skip = {*NON_FEATURES, LABEL, *exclude}
    return [c for c in columns if c not in skip]


def align(rows: DataFrame, names: Sequence[str], types: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then ``names`` in order, cast to ``types``; extras dropped.

    Names match exactly.  Raises one error naming every missing column.
    """
    present = set(rows.columns)
    missing = [c for c in names if c not in present]
    if missing:
        raise AlignmentError("scoring input lacks feature columns: " + ", ".join(missing))
    return rows.select(*keep, *[F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(names, types)])


def enriched_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = read_table(spark, tables_dir, "case_reports")
    feats = feature_ops.climate_feature_table(cases, load_grid(spark, tables_dir), load_centroids(spark, tables_dir))
    return feature_ops.enrich_cases(cases, feats)


def labelled_split(spark: SparkSession, tables_dir: str, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """Enriched, labelled cases with their train/test split, stored once.

    Checkpointed to the shared folder: the climate features behind it are
    computed once, and a lost executor does not recompute them.
    """
    labelled = materialize(case_ops.label_outbreaks(enriched_cases(spark, tables_dir)))
    return materialize(split.stratified_split(labelled, seed=seed))


def train_on(rows: DataFrame, exclude: Sequence[str] = (), num_trees: int = forest_model.NUM_TREES,
             seed: int = forest_model.SEED) -> forest_model.OutbreakModel:
    """Fit the weighted forest on ``rows`` (the training split); a ``split`` column is ignored."""
    rows = rows.drop("split")
    counts = split.class_counts(rows)
    weighted = rows.withColumn("weight", split.weight_column(counts))
    return forest_model.fit_outbreak_model(weighted, feature_columns(rows.columns, exclude),
                                           num_trees=num_trees, seed=seed)


def model_path(spark: SparkSession, tables_dir: str, num_trees: int = forest_model.NUM_TREES,
               seed: int = forest_model.SEED, kind: str = "models") -> str:
    """Where the model of this ``kind`` is kept for these tables and settings."""
    key = fingerprint(*(table_version(spark, tables_dir, t) for t in ("case_reports", "t2m_cells", "country_centroids")),
                      num_trees, forest_model.MAX_DEPTH, forest_model.MAX_BINS, seed)
    return work_path(spark, kind, key)


def outbreak_model(spark: SparkSession, tables_dir: str, num_trees: int = forest_model.NUM_TREES,
                   rows: DataFrame | None = None) -> forest_model.OutbreakModel:
    """The saved model for these tables, trained and saved first if absent.

    Callers that have the tables' ``labelled_split`` pass it as ``rows``.
    """
    path = model_path(spark, tables_dir, num_trees)
    if forest_model.bundle_complete(spark, path):
        return forest_model.load_bundle(spark, path)
    if path_exists(spark, path):
        raise ValueError(f"the model bundle at {path} is incomplete")
    if rows is None:
        rows = labelled_split(spark, tables_dir)
    fitted = train_on(rows.filter(F.col("split") == "train"), num_trees=num_trees)
    forest_model.save_bundle(fitted, path)
    return fitted


def model_and_cases(spark: SparkSession, tables_dir: str) -> tuple[forest_model.OutbreakModel, DataFrame]:
    """The saved model and every enriched case; if the model must be fitted first, the cases are enriched once for both."""
    if forest_model.bundle_complete(spark, model_path(spark, tables_dir)):
        return outbreak_model(spark, tables_dir), enriched_cases(spark, tables_dir)
    rows = labelled_split(spark, tables_dir)
    return outbreak_model(spark, tables_dir, rows=rows), rows


def evaluate(scored: DataFrame) -> DataFrame:
    """One row: counts and metrics of ``prediction`` against ``outbreak``."""
    counts = metrics.confusion_counts(scored.withColumn("_all", F.lit(1)), group=["_all"])
    return metrics.with_binary_metrics(counts).select(
        F.col("rows").alias("test_rows"), (F.col("tp") + F.col("fn")).alias("test_positives"),
        "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def train_and_evaluate(spark: SparkSession, tables_dir: str, num_trees: int = forest_model.NUM_TREES,
                       exclude: Sequence[str] = ()) -> DataFrame:
    """Enrich, label, split, fit, evaluate on the held-out split, save and check the bundle."""
    rows = labelled_split(spark, tables_dir)
    fitted = train_on(rows.filter(F.col("split") == "train"), exclude, num_trees=num_trees)
    path = model_path(spark, tables_dir, num_trees) if not exclude else fresh_path(spark, "models")
    forest_model.save_bundle(fitted, path)
    reloaded = forest_model.load_bundle(spark, path)
    probe = rows.orderBy(ID).limit(1)
    a = forest_model.score(fitted, probe, keep=[ID]).collect()
    b = forest_model.score(reloaded, probe, keep=[ID]).collect()
    if a != b:
        raise RuntimeError("reloaded model predicts differently from the fitted one")
    test = rows.filter(F.col("split") == "test")
    scored = forest_model.score(fitted, test, keep=[ID, LABEL])
    return evaluate(scored.withColumnRenamed(LABEL, "outbreak"))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 on the held-out split for four classifier families.

    All four share the split, the preprocessing (fitted on the training rows)
    and the balanced weights; the forest is the saved outbreak model.  Values
    are rounded to 4 decimals.
    """
    rows = labelled_split(spark, tables_dir)
    train = rows.filter(F.col("split") == "train").drop("split")
    test = rows.filter(F.col("split") == "test").drop("split")
    weighted = train.withColumn("weight", split.weight_column(split.class_counts(train)))
    names = feature_columns(train.columns)
    prep = preprocess.fit_preprocessing(weighted, names)
    scored = [forest_model.score(outbreak_model(spark, tables_dir, rows=rows), test, keep=[LABEL])
              .select(F.lit("random_forest").alias("model"), LABEL, "prediction")]
    for name, estimator in forest_model.baseline_classifiers().items():
        fitted = forest_model.fit_outbreak_model(weighted, names, estimator=estimator, prep=prep)
        scored.append(fitted.transform(test).select(
            F.lit(name).alias("model"), LABEL, F.col("prediction").cast("int").alias("prediction")))
    every = scored[0]
    for s in scored[1:]:
        every = every.unionByName(s)
    counts = metrics.confusion_counts(every, group=["model"])
    return metrics.with_binary_metrics(counts).select(
        "model", F.col("rows").alias("test_rows"),
        *[F.round(c, 4).alias(c) for c in ("accuracy", "precision", "recall", "f1")])


def random_forest_fit(spark: SparkSession, tables_dir: str, num_trees: int = forest_model.NUM_TREES) -> DataFrame:
    """Summary of the fitted model: trees, raw features used, training rows and accuracy."""
    rows = labelled_split(spark, tables_dir)
    fitted = outbreak_model(spark, tables_dir, num_trees, rows)
    train = rows.filter(F.col("split") == "train")
    scored = forest_model.score(fitted, train, keep=[LABEL])
    summary = scored.agg(F.count(F.lit(1)).alias("train_rows"),
                         F.avg((F.col("prediction") == F.col(LABEL)).cast("double")).alias("train_accuracy"))
    trees = fitted.pipeline.stages[-1].num_trees
    return summary.select(F.lit(trees).cast("int").alias("trees"),
                          F.lit(len(fitted.manifest.used_features)).cast("int").alias("raw_features"),
                          F.col("train_rows").cast("long"), "train_accuracy")


def _scored_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    fitted, rows = model_and_cases(spark, tables_dir)
    aligned = align(rows, fitted.manifest.feature_names, fitted.manifest.feature_types, keep=[ID])
    return forest_model.score(fitted, aligned, keep=[ID])


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_cases(spark, tables_dir).select(ID, "prediction")


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_cases(spark, tables_dir)


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every enriched case with the model and with a saved-and-reloaded copy, in one pass."""
    fitted, cases = model_and_cases(spark, tables_dir)
    copy_path = forest_model.save_bundle(fitted, fresh_path(spark, "models"))
    reloaded = forest_model.load_bundle(spark, copy_path)
    rows = align(cases, fitted.manifest.feature_names, fitted.manifest.feature_types,
                 keep=[ID])
    first = forest_model.score(fitted, rows, keep=[ID, *fitted.manifest.feature_names])
    first = first.withColumnRenamed("prediction", "_p1").withColumnRenamed("p_outbreak", "_q1")
    second = forest_model.score(reloaded, first, keep=[ID, "_p1", "_q1"])
    return second.select(ID, F.col("_p1").alias("prediction"), F.col("_q1").alias("p_outbreak"),
                         F.col("prediction").alias("prediction_reloaded"),
                         F.col("p_outbreak").alias("p_outbreak_reloaded"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = forest_model.feature_importance(outbreak_model(spark, tables_dir))
    rows = [(name, value, i + 1) for i, (name, value) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def request_features(spark: SparkSession, tables_dir: str) -> tuple[list[str], list[str]]:
    """The training feature list: case columns (minus id and time stamp), then climate columns."""
    schema = read_table(spark, tables_dir, "case_reports").schema
    names = [f.name for f in schema.fields if f.name not in NON_FEATURES]
    types = [f.dataType.simpleString() for f in schema.fields if f.name not in NON_FEATURES]
    return names + feature_ops.CLIMATE_FEATURES, types + ["double"] * len(feature_ops.CLIMATE_FEATURES)


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    names, types = request_features(spark, tables_dir)
    return align(read_table(spark, tables_dir, "score_requests"), names, types, keep=["request_id"])


def score_requests(fitted: forest_model.OutbreakModel, requests: DataFrame, id_col: str = "request_id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Align requests to the model's features and score them (stateless, stream-safe)."""
    carried = [id_col, *keep]
    aligned = align(requests, fitted.manifest.feature_names, fitted.manifest.feature_types, keep=carried)
    return forest_model.score(fitted, aligned, keep=carried)


def write_scores(fitted: forest_model.OutbreakModel, requests: DataFrame, target: str) -> DataFrame:
    """Score requests and write ``<target>/scores`` and ``<target>/class_counts``; returns the written scores.

    Scores carry each request's position in request order.  ``class_counts`` has
    the rows of each predicted class, and none for an empty input.
    """
    spark = requests.sparkSession
    positions = ordering.ordered_positions(requests.select("request_id"), order_by=["request_id"], name="row_number")
    scored = score_requests(fitted, requests).join(positions, "request_id")
    scored.select("request_id", "row_number", "prediction", "p_outbreak").write.parquet(f"{target}/scores")
    scores = spark.read.parquet(f"{target}/scores")
    counts = scores.groupBy("prediction").agg(F.count(F.lit(1)).alias("rows")).orderBy("prediction")
    counts.coalesce(1).write.parquet(f"{target}/class_counts")
    log.info("rows per predicted class in %s/class_counts: %s", target,
             {r["prediction"]: r["rows"] for r in spark.read.parquet(f"{target}/class_counts").collect()})
    return scores


def batch_score(spark: SparkSession, tables_dir: str, bundle: str | None = None, target: str | None = None) -> DataFrame:
    """Score every request with a saved model; the scores and the rows of each predicted class are written to ``target``."""
    fitted = forest_model.load_bundle(spark, bundle) if bundle else outbreak_model(spark, tables_dir)
    return write_scores(fitted, read_table(spark, tables_dir, "score_requests"), target or fresh_path(spark, "scored_requests"))


def score_latest(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Enrich the last ``n`` reports (by report_id) and score them with the saved model.

    The tail is taken before enriching: feature keys are unique, so the join
    cannot change which rows are last, and only the tail's domains and
    countries are reduced from the grid.
    """
    fitted = outbreak_model(spark, tables_dir)
    cases = read_table(spark, tables_dir, "case_reports")
    latest = materialize(ordering.tail_rows(cases, n))
    domains = latest.select("domain").distinct()
    grid = load_grid(spark, tables_dir).join(F.broadcast(domains), "domain", "left_semi")
    feats = feature_ops.climate_feature_table(latest, grid, load_centroids(spark, tables_dir))
    rows = feature_ops.enrich_cases(latest, feats)
    aligned = align(rows, fitted.manifest.feature_names, fitted.manifest.feature_types, keep=[ID])
    return forest_model.score(fitted, aligned, keep=[ID]).orderBy(ID)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    labelled = case_ops.label_outbreaks(read_table(spark, tables_dir, "case_reports"))
    return split.stratified_split(labelled).select(ID, LABEL, "split")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.balanced_weights(case_ops.label_outbreaks(read_table(spark, tables_dir, "case_reports")))


def _case_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str], list[str]]:
    cases = read_table(spark, tables_dir, "case_reports")
    numeric, categorical = preprocess.split_roles(cases, feature_columns(cases.columns))
    return cases, numeric, categorical


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases, numeric, _ = _case_features(spark, tables_dir)
    return preprocess.fit_medians(cases, numeric)


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases, numeric, _ = _case_features(spark, tables_dir)
    return preprocess.fit_medians(cases, numeric, approximate=True)


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases, numeric, _ = _case_features(spark, tables_dir)
    medians = {r["column_name"]: r["median"] for r in preprocess.fit_medians(cases, numeric).collect()}
    return preprocess.fit_scaling(cases, medians)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases, _, categorical = _case_features(spark, tables_dir)
    return preprocess.fit_modes(cases, categorical)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases, _, categorical = _case_features(spark, tables_dir)
    modes = {r["column_name"]: r["mode"] for r in preprocess.fit_modes(cases, categorical).collect()}
    return preprocess.fit_categories(cases, modes)


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every case report's preprocessed vector as (report_id, slot, name, value) rows."""
    cases, _, _ = _case_features(spark, tables_dir)
    return preprocess.long_features(cases, preprocess.fit_preprocessing(cases, feature_columns(cases.columns)), id_col=ID)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.
# ---------------------------------------------------------------------------

_FEATURES = [c for c in case_jobs.CASE_COLUMNS if c not in NON_FEATURES]
_NUMERIC = [c for c in _FEATURES if c in case_jobs.CASE_NUMERIC_COLUMNS]
_CATEGORICAL = [c for c in _FEATURES if c not in case_jobs.CASE_NUMERIC_COLUMNS]


def _median_of(c: str) -> str:
    return f"(SELECT quantile_cont({case_jobs.sql_number(c)}, 0.5) FROM case_reports)"


def _mode_of(c: str) -> str:
    return (f'(SELECT "{c}"::VARCHAR FROM case_reports WHERE "{c}" IS NOT NULL GROUP BY 1 '
            f'ORDER BY count(*) DESC, 1 LIMIT 1)')


BALANCED_WEIGHTS_SQL = f"""
WITH l AS ({case_jobs.OUTBREAK_LABELS_SQL})
SELECT outbreak, count(*) AS rows,
       (SELECT count(*) FROM l) / ((SELECT count(DISTINCT outbreak) FROM l) * count(*)) AS weight
FROM l GROUP BY outbreak
"""

EXACT_MEDIANS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_median_of(c)} AS median" for c in _NUMERIC) + ") WHERE median IS NOT NULL"

SCALING_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, avg(x) AS mean, stddev_pop(x) AS std,
               CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
        FROM (SELECT coalesce({case_jobs.sql_number(c)}, {_median_of(c)}) AS x FROM case_reports)"""
    for c in _NUMERIC) + ") WHERE mean IS NOT NULL"

MODES_SQL = " UNION ALL ".join(
    f"""(SELECT '{c}' AS column_name, "{c}"::VARCHAR AS mode, count(*) AS count FROM case_reports
         WHERE "{c}" IS NOT NULL GROUP BY 2 ORDER BY count(*) DESC, 2 LIMIT 1)"""
    for c in _CATEGORICAL)

CATEGORY_SLOTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, category, (row_number() OVER (ORDER BY category) - 1)::INT AS slot
        FROM (SELECT DISTINCT coalesce("{c}"::VARCHAR, {_mode_of(c)}) AS category FROM case_reports)
        WHERE category IS NOT NULL"""
    for c in _CATEGORICAL)
