"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept and the folder of
the other tables, and returns a DataFrame.  ``run`` writes every stage's result to
shared storage and hands the written table on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import jobs, language_id
from gridrisk.llm.decontamination import contaminated
from gridrisk.llm.exact_dedup import exact_duplicates
from gridrisk.llm.packing import packed_sequences
from gridrisk.llm.simhash import near_duplicates
from gridrisk.session import read_table
from gridrisk.sources.store import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the table's languages; keep all columns as they are."""
    found = language_id.identify_languages(docs, language_id.learn_dictionaries(docs))
    return found.where(~F.col("lang_rejected")).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number for each row, ``pipeline_row``, since ids may be missing or repeat."""
    return stored(docs.withColumn("pipeline_row", F.monotonically_increasing_id()), "numbered_documents")


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id."""
    rows = numbered(docs)
    found = exact_duplicates(rows.select(F.struct("doc_id", "pipeline_row").alias("row"), "text"), id_col="row")
    kept = found.where("kept").select("doc_id.pipeline_row")
    return rows.join(kept, "pipeline_row", "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    rows = numbered(docs)
    groups = near_duplicates(rows, words_each=3, radius=3, id_col="pipeline_row").select(F.col("doc_id").alias("pipeline_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "pipeline_row")
    first = rows.select("pipeline_row", "doc_id").join(groups, "pipeline_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.pipeline_row"), "pipeline_row", "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    rows = numbered(docs)
    leaked = contaminated(rows, read_table(spark, sf_dir, "benchmark"), id_col="pipeline_row").select(F.col("doc_id").alias("pipeline_row"))
    return rows.join(leaked, "pipeline_row", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packed_sequences(docs, jobs.tokenizer_path())


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
