"""Outputs that are saved for later runs follow their tables; CSV codes stay text."""

from __future__ import annotations

import pytest

from gridrisk.plans import training
from gridrisk.session import table_version


def test_a_replaced_table_has_another_version(spark, tmp_path):
    path = f"{tmp_path}/numbers.parquet"
    spark.range(5).write.parquet(path)
    before = table_version(spark, str(tmp_path), "numbers")
    assert table_version(spark, str(tmp_path), "numbers") == before
    spark.range(9).write.mode("overwrite").parquet(path)
    assert table_version(spark, str(tmp_path), "numbers") != before


def test_an_incomplete_model_is_rejected(spark, sf0001):
    path = training.model_path(spark, sf0001, num_trees=1)
    spark.range(1).write.parquet(f"{path}/pipeline")
    with pytest.raises(ValueError, match="incomplete"):
        training.outbreak_model(spark, sf0001, num_trees=1)
