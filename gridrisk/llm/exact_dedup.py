"""Exact duplicates of texts, found by merging sorted runs of digests.

Each document gives a digest of its normalised text.  The digests of the input's
partitions form runs: sorted, with one row for each digest and the document that
stays.  Runs are merged ``fan_in`` at a time, round after round, until one run is
left, and every round keeps a single row for each digest.  A run is itself spread
over the cluster by digest, so no task holds a whole run, and a text that fills a
third of the table has shrunk to a row per run before anything is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.sources.store import stored


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_largest: bool = True,
    runs: int = 64,
    fan_in: int = 8,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    equals an empty one.  Of equal texts, the document with the largest id stays
    (the smallest if ``keep_largest`` is false).  Groups are verified at every
    merge: rows meet only if SHA-256, length in bytes and a second hash agree.

    Rows that repeat an id and its text count in ``group_size`` and share one
    decision.  Null ids lose to any other; a group of only null ids keeps them.
    Other columns of ``docs`` are ignored.
    """
    best = F.max if keep_largest else F.min
    text = ascii_lower(F.col(text_col))
    digests = stored(
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.xxhash64("text").alias("check"),
            F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"),
        ),
        "digests",
    )
    same = ["digest", "n_bytes", "check"]
    merged = digests.groupBy("run", *same).agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        run = stored(merged.sortWithinPartitions("run", "digest"), "digest_runs")
        merged = (
            run.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *same)
            .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        runs = -(-runs // fan_in)
    return digests.drop("run").join(merged.drop("run"), same).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
