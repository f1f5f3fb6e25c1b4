"""The corpus pipeline on a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from gridrisk.llm.sampling import labelled_sample


def test_stages_keep_their_columns_and_pack_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.5 * kept[0]
    left = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, sf0001).select("doc_id").collect()} == left


def test_rows_without_id_or_with_a_repeated_one_are_told_apart(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    leak = spark.read.parquet(f"{sf0001}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    # Made-up faults: every row occurs twice, and a third of the ids are missing.
    faulty = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 != 0, F.col("doc_id")))
    twice = faulty.unionByName(faulty)
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        got = stage(spark, twice, sf0001).collect()
        assert len(got) == stage(spark, docs, sf0001).count()
        assert any(r.doc_id is None for r in got)
    # A leaked item goes with its own row only, whether the id is missing or shared.
    clean = corpus_pipeline.without_benchmark(spark, docs, sf0001).limit(50).withColumn("doc_id", F.lit(None).cast("long"))
    left = corpus_pipeline.without_benchmark(spark, clean.unionByName(clean.limit(1).withColumn("text", F.lit(leak))), sf0001).collect()
    assert len(left) == 50 and leak not in {r.text for r in left}


def test_rows_without_ids_are_sampled_one_by_one(spark):
    rows = spark.range(6000).select(F.when(F.col("id") < 1000, F.col("id")).alias("doc_id"), F.lit("en").alias("lang"), F.hex("id").alias("text"))
    for some in (rows, rows.where("doc_id is null"), rows.where("doc_id is not null")):
        sample, sizes = labelled_sample(some, "lang", "doc_id", 500)
        assert sizes == {"en": some.count()} and 400 < sample.count() < 600


def test_the_language_stage_needs_no_ids(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    unnamed = corpus_pipeline.known_language(spark, docs.withColumn("doc_id", F.lit(None).cast("long")), sf001)
    assert unnamed.count() >= 0.98 * corpus_pipeline.known_language(spark, docs, sf001).count()
