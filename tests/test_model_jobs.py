"""Whole training, scoring and forecasting jobs with small forests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from gridrisk.operators import profile
from gridrisk.plans import cases as case_jobs
from gridrisk.plans import training
from gridrisk.session import read_table

TREES = 4


def test_preprocessed_vectors_have_all_positions(spark, sf0001):
    reports = read_table(spark, sf0001, "case_reports").count()
    slots = {r.column_name: r.slots for r in training.one_hot_encode(spark, sf0001).groupBy("column_name").agg(F.max("slot").alias("slots")).collect()}
    numeric = [r.column_name for r in training.standard_scale(spark, sf0001).collect()]
    rows = training.preprocess_features(spark, sf0001)
    per_report = rows.groupBy("report_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("feature_index").alias("places"))
    assert per_report.count() == reports
    assert {(r.n, r.places) for r in per_report.select("n", "places").distinct().collect()} == {(len(numeric) + len(slots),) * 2}
    named = rows.select("feature_index", "feature").distinct().collect()
    assert sorted(r.feature_index for r in named) == list(range(len(numeric) + sum(n + 1 for n in slots.values())))
    means = rows.where(F.col("feature_index") < len(numeric)).groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    assert all(abs(r.m) < 1e-6 and (abs(r.s - 1) < 1e-6 or r.s == 0) for r in means)


def test_approximate_quantiles_are_close_in_rank(spark, sf0001):
    table = read_table(spark, sf0001, "case_reports")
    medians = {r.column_name: r.median for r in training.impute_median_approx(spark, sf0001).collect()}
    for r in case_jobs.numeric_describe_approx(spark, sf0001).collect():
        values = profile.long_values(table, [r.column_name])
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75), *([(medians[r.column_name], 0.5)] if r.column_name in medians else [])):
            low, high = values.agg(F.count_if(F.col("value") < q), F.count_if(F.col("value") <= q)).first()
            assert low - 0.01 * r["count"] - 1 <= p * r["count"] <= high + 0.01 * r["count"] + 1
