"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A store is a folder of batches.  Committing a batch of changes writes signed
entries: ``+1`` rows for documents that were added or counted anew and ``-1`` rows
that take back what the store held of them before.  Totals are plain sums over
all entries, so inserts, deletes and revised counts only ever add up, and no
stored total is rewritten.

A batch has a name.  Its entries count from the moment that Spark marks their
folder as complete; a batch that is committed again, or whose first try broke
off, changes nothing or starts afresh.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.llm.texts import slices, text_encoder
from gridrisk.session import list_dir, path_exists

COUNTED = "doc_id long, source string, lang string, deleted boolean, n_tokens long"
ENTRIES = "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign int"
GROUPS = ["source", "lang", "tokenizer"]


def count_tokens(changes: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, deleted, n_tokens`` of whole texts; null counts as empty, deletes count nothing."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in slices(batches):
            _, edges = encoder.encode(batch["text"])
            kept = [batch[c] for c in ("doc_id", "source", "lang", "deleted")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.diff(edges))], names=[c.split()[0] for c in COUNTED.split(", ")])

    deleted = F.coalesce(F.col("deleted"), F.lit(False)) if "deleted" in changes.columns else F.lit(False)
    return changes.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        deleted.alias("deleted"),
        F.when(~deleted, F.col("text")).alias("text"),
    ).mapInArrow(count, COUNTED)


def committed(spark: SparkSession, store: str) -> list[str]:
    """Paths of the batches that count."""
    found = [f"{store}/{name}" for name in sorted(list_dir(spark, store)) if name.startswith("batch=")]
    return [path for path in found if path_exists(spark, f"{path}/_SUCCESS")]


def entries(spark: SparkSession, store: str) -> DataFrame:
    """All signed entries of a store."""
    paths = committed(spark, store)
    return spark.read.schema(ENTRIES).parquet(*paths) if paths else spark.createDataFrame([], ENTRIES)


def commit_batch(spark: SparkSession, store: str, batch: str, changes: DataFrame, tokenizer: str, version: str) -> bool:
    """Commit changes of documents under a batch name; false if the batch had been committed.

    ``changes`` has ``doc_id, text, source, lang`` and may have ``deleted``.  A
    document that the store holds for this tokenizer version is replaced; one that
    is deleted without being there changes nothing.  Counts that stay the same
    leave no entry.  Null sources and languages form groups of their own.  Rows
    that repeat an id within a batch all count, and a later batch takes them all
    back.  Documents with a null id can't be addressed: they count for good.
    One writer at a time commits to a store.
    """
    path = f"{store}/batch={batch}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return False
    counted = count_tokens(changes, tokenizer)
    added = counted.where(~F.col("deleted")).select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens", F.lit(1).alias("sign")
    )
    if committed(spark, store):
        held = entries(spark, store).where(F.col("tokenizer") == version)
        touched = changes.select(F.col("doc_id").cast("long").alias("doc_id"))
        taken_back = held.join(touched, "doc_id", "left_semi").withColumn("sign", -F.col("sign"))
        same = [c for c in added.columns if c != "sign"]
        net = added.unionByName(taken_back).groupBy(*same).agg(F.sum("sign").cast("int").alias("sign"))
        added = net.where(F.col("sign") != 0).select(*added.columns)
    added.write.mode("overwrite").parquet(path)
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` over all committed batches; emptied groups are left out."""
    totals = entries(spark, store).groupBy(*GROUPS).agg(
        F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
    )
    return totals.where(F.col("n_docs") != 0)
