"""The operators applied to whole tables on disk, with the settings used in production.

Every job takes the session and a folder of ``<table>.parquet`` files.  Tokenizer
files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm import (
    collocations, decontamination, exact_dedup, language_id, line_dedup, packing, repeated_spans, simhash, token_counts, token_files, toxicity,
    url_rules,
)
from gridrisk.session import fresh_path, read_table


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the documents by source, language and tokenizer version."""
    store = fresh_path(spark, "llm", "token_counts")
    documents = read_table(spark, tables_dir, "documents")
    token_counts.commit_batch(spark, store, "documents", documents, tokenizer_path(), "word_bpe_49k")
    return token_counts.token_totals(spark, store)


#: The same decisions as ``exact_duplicates``, stated with a window.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to files, read the files back, and return what they hold of each document."""
    files = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), fresh_path(spark, "llm", "token_ids"), tokenizer_path()
    )
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.packed_sequences(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def fold(doc_id: str, folds: int) -> Column:
    """A fixed share of the documents by id, to keep some out of learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; one in four is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    dictionaries = language_id.learn_dictionaries(documents.where(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, with evidence; one in three is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    examples = toxicity.learn_examples(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, examples)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words_each=3, radius=3)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that occur again are removed."""
    found = repeated_spans.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that occur before, up to two edits."""
    return line_dedup.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


#: Sites to leave out or let in: host with all subdomains, beginning of the path, verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")
