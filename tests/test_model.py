"""Model invariants: probabilities, classes, reloads, importances, alignment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from gridrisk.plans import training


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up labelled rows: the label follows x with noise, plus a category and a missing-value column.
    df = spark.range(600).select(
        F.col("id").alias("report_id"),
        (F.col("id") % 97).cast("double").alias("x"),
        F.when(F.col("id") % 11 == 0, F.lit(None)).otherwise((F.col("id") * 7 % 13).cast("double")).alias("y"),
        F.when(F.col("id") % 3 == 0, "north").when(F.col("id") % 3 == 1, "south").otherwise(None).alias("zone"),
        F.lit(None).cast("string").alias("empty"),
    )
    return df.withColumn("outbreak", ((F.col("x") > 60) != (F.col("report_id") % 17 == 0)).cast("int"))


def test_alignment_orders_casts_ignores_extras_and_names_all_missing(spark):
    df = spark.createDataFrame([(1, "7", 2.0, "extra")], "request_id long, b string, a double, junk string")
    out = training.align(df, ["a", "b"], ["double", "int"], keep=["request_id"])
    assert out.columns == ["request_id", "a", "b"] and out.first().b == 7
    with pytest.raises(training.AlignmentError, match="c, d"):
        training.align(df, ["a", "c", "d"], ["double", "int", "int"])
