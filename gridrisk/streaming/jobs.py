"""Structured Streaming jobs.

Each job reads a table as a file stream, processes it in micro-batches and
keeps its progress in a checkpoint under the shared folder, so a stopped or
failed run restarts where it left off.  Sinks are either exactly-once file
sinks or ``foreachBatch`` merges that are idempotent: replaying a batch after
a failure leaves the target unchanged.

* grid deliveries: each batch is merged into a stored cell table partitioned
  by (domain, year), touching only the partitions the batch hits; the
  monthly means of the touched months are then recomputed from the stored
  cells and merged into the series table.  Late, repeated and final
  deliveries supersede what they replace instead of adding to it.
* case reports: each batch is merged into the latest-version table.
* scoring requests: scored statelessly with a model loaded once per run.
* logged predictions: de-duplicated on ``pred_id`` in the state store (so a
  copy arriving much later still counts once), then counted per run and
  model; the running counts are rewritten per batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions import calendar_year, delivery_rank
from gridrisk.operators import cases as case_ops
from gridrisk.operators import climate, metrics
from gridrisk.plans import training
from gridrisk.session import (
    fingerprint, is_directory, read_table, shared_dir, sized_broadcast, table_path, table_version, work_path,
)
from gridrisk.sources import store
from gridrisk.sources.grid import ingest_grid

# Least number of files read per micro-batch (a table may be one file or a folder of them).
FILES_PER_BATCH = 64
# Each grid or case batch rewrites the partitions it touches, so a table that waits to be read is
# taken in at most so many batches, however many files it has.
BATCHES = 2


def _stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The source lists a folder; for one file it needs a glob that matches just
    that file, made here by bracketing the last character of its name.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    path = table_path(tables_dir, name)
    table = spark.read.parquet(path)
    files = files_per_batch or max(FILES_PER_BATCH, math.ceil(len(table.inputFiles()) / BATCHES))
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(_stream_path(spark, path))


def _state_dir(spark: SparkSession, job: str, tables_dir: str, *tables: str) -> str:
    return work_path(spark, "streams", job, fingerprint(*(table_version(spark, tables_dir, t) for t in tables)))


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


# --------------------------------------------------------------- grid series

def _best_cell(rows: DataFrame) -> DataFrame:
    """One row per cell: the best delivery by (final version, arrival)."""
    return rows.groupBy("domain", "year", "valid_time", "latitude", "longitude").agg(
        F.max_by("t2m", "_rank").alias("t2m"), F.max("_rank").alias("_rank"))


def merge_grid_batch(batch: DataFrame, batch_id: int, cells_path: str, series_path: str) -> None:
    """Merge one batch of deliveries into the cell table, then refresh the touched months."""
    spark = batch.sparkSession
    rows = ingest_grid(batch).select(
        "domain", calendar_year("valid_time").alias("year"), "valid_time", "latitude", "longitude", "t2m",
        delivery_rank("expver", "received_at").alias("_rank"))
    stored = store.upsert(_best_cell(rows), cells_path, _best_cell, partition_by=["domain", "year"])
    months = rows.select("domain", "year", "valid_time").distinct()
    touched = stored.join(sized_broadcast(months.select("domain", "year").distinct()), ["domain", "year"], "left_semi")
    touched = touched.join(sized_broadcast(months), ["domain", "year", "valid_time"], "left_semi")
    series = climate.domain_monthly_series(touched).withColumn("_batch", F.lit(batch_id).cast("long"))
    store.upsert(series, series_path, _latest_series, partition_by=["domain"])


def _latest_series(rows: DataFrame) -> DataFrame:
    """The mean computed by the latest batch wins: it saw every cell stored so far."""
    best = rows.groupBy("domain", "valid_time").agg(
        F.max_by(F.struct("t2m_k", "t2m_c"), "_batch").alias("_v"), F.max("_batch").alias("_batch"))
    return best.select("domain", "valid_time", "_v.t2m_k", "_v.t2m_c", "_batch")


def stream_domain_monthly(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Monthly domain means maintained from grid deliveries read as a stream."""
    state = _state_dir(spark, "domain_monthly", tables_dir, "t2m_cells")
    cells_path, series_path = f"{state}/cells", f"{state}/series"
    shared_dir(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_grid_batch(batch, batch_id, cells_path, series_path)

    source = _stream(spark, tables_dir, "t2m_cells", files_per_batch)
    _run(source.writeStream.foreachBatch(each), f"{state}/checkpoint")
    return spark.read.parquet(series_path).select("domain", "valid_time", "t2m_k", "t2m_c")


# ------------------------------------------------------------- case versions

CASE_PARTITIONS = ["domain", "DIM_TIME"]


def stream_case_upsert(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest version of each report key, maintained from the report export read as a stream."""
    state = _state_dir(spark, "case_upsert", tables_dir, "case_reports")
    target = f"{state}/latest"
    shared_dir(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch, target, case_ops.latest_versions, partition_by=CASE_PARTITIONS)

    source = _stream(spark, tables_dir, "case_reports", files_per_batch)
    _run(source.writeStream.foreachBatch(each), f"{state}/checkpoint")
    return store.read_stored(spark, target, read_table(spark, tables_dir, "case_reports"))


# ------------------------------------------------------------------- scoring

def stream_score_requests(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score requests as they arrive with the saved outbreak model (loaded once per run).

    Scoring is stateless, so the exactly-once file sink alone guarantees one
    output row per request across restarts.
    """
    fitted = training.outbreak_model(spark, tables_dir)
    state = _state_dir(spark, "score_requests", tables_dir, "score_requests", "case_reports", "t2m_cells",
                       "country_centroids")
    scored = training.score_requests(fitted, _stream(spark, tables_dir, "score_requests", files_per_batch))
    _run(scored.writeStream.format("parquet").option("path", f"{state}/scored").outputMode("append"),
         f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/scored").select("request_id", "prediction", "p_outbreak")


# ------------------------------------------------------------------- metrics

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _preferring_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Within the block, keep large de-duplication state on local disk (RocksDB) unless the session chose a store.

    The default store holds every key in executor memory; the set of seen
    prediction ids grows with the stream.
    """
    current = spark.conf.get(STATE_STORE_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if current is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, current)


def stream_prediction_metrics(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running accuracy, precision, recall and F1 per run and model over streamed predictions.

    Copies of a ``pred_id`` are dropped against the state store, without a
    watermark: a copy arriving at any later time still counts once.  The
    complete per-(run, model) counts are rewritten after each batch.
    """
    state = _state_dir(spark, "prediction_metrics", tables_dir, "model_predictions")
    target = f"{state}/counts"
    once = _stream(spark, tables_dir, "model_predictions", files_per_batch).dropDuplicates(["pred_id"])
    counts = metrics.confusion_counts(once, group=metrics.GROUP)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    with _preferring_rocksdb(spark):
        _run(counts.writeStream.outputMode("complete").foreachBatch(each), f"{state}/checkpoint")
    return metrics.with_binary_metrics(spark.read.parquet(target))
