"""Storing derived tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridrisk.plans import training
from gridrisk.session import JOIN_SMALL, materialize


def test_small_tables_are_stored_in_few_partitions(spark):
    before = {name: spark.conf.get(name) for name in JOIN_SMALL}
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = materialize(counts)
    assert stored.rdd.getNumPartitions() == 1 and stored.count() == 7
    assert {name: spark.conf.get(name) for name in JOIN_SMALL} == before


def test_cases_are_enriched_once_for_the_model_and_its_scores(spark, tmp_path, monkeypatch):
    enriched, given = [], []
    monkeypatch.setattr(training, "model_path", lambda *_: str(tmp_path / "no_model_yet"))
    monkeypatch.setattr(training, "enriched_cases", lambda *_: enriched.append("cases") or "cases")
    monkeypatch.setattr(training, "labelled_split", lambda *_: enriched.append("split") or "split")
    monkeypatch.setattr(training, "outbreak_model", lambda *_, rows=None: given.append(rows) or "model")
    assert training.model_and_cases(spark, "tables") == ("model", "split")
    assert enriched == ["split"] and given == ["split"]
