"""Streams over tables delivered as several files equal the batch jobs, across restarts.

Each test copies a table into a folder of files in arrival order, streams the
first files, stops, adds the rest and restarts from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from gridrisk.operators import cases as case_ops
from gridrisk.operators import climate
from gridrisk.plans import climate as climate_jobs
from gridrisk.session import fresh_path, list_dir, read_table
from gridrisk.streaming import jobs as stream_jobs
from tests.compare import rows_match, spark_rows

PARTS = 4


def _deliver(spark, src_dir, name, order_col, parts_now):
    """A fresh tables folder whose ``name`` is a folder of files; returns (folder, add_rest)."""
    folder = fresh_path(spark, "stream_tables")
    table = read_table(spark, src_dir, name)
    # A test-sized table: one window over all rows is fine here.
    ranked = table.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col, F.monotonically_increasing_id())))

    def write(parts):
        for p in parts:
            ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
                f"{folder}/_staging_{p}")
            files = spark.read.parquet(f"{folder}/_staging_{p}").inputFiles()
            jvm = spark.sparkContext._jvm
            conf = spark.sparkContext._jsc.hadoopConfiguration()
            src = jvm.org.apache.hadoop.fs.Path(files[0])
            dst = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet/part-{p:03d}.parquet")
            fs = src.getFileSystem(conf)
            fs.mkdirs(dst.getParent())
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, src, fs, dst, False, conf)

    write(range(1, parts_now + 1))
    return folder, lambda: write(range(parts_now + 1, PARTS + 1))


def test_monthly_series_stream_restarts_to_the_batch_result(spark, sf001):
    folder, rest = _deliver(spark, sf001, "t2m_cells", "received_at", 2)
    stream_jobs.stream_domain_monthly(spark, folder, files_per_batch=1)
    rest()
    got = stream_jobs.stream_domain_monthly(spark, folder, files_per_batch=1)
    want = climate.domain_monthly_series(climate.merge_cells(climate_jobs.load_grid(spark, sf001)))
    ok, why = rows_match(spark_rows(got), spark_rows(want.select(*got.columns)))
    assert ok, why


def test_case_upsert_stream_restarts_to_the_batch_result(spark, sf001):
    folder, rest = _deliver(spark, sf001, "case_reports", "report_id", 1)
    stream_jobs.stream_case_upsert(spark, folder, files_per_batch=1)
    rest()
    got = stream_jobs.stream_case_upsert(spark, folder, files_per_batch=1)
    want = case_ops.latest_versions(read_table(spark, sf001, "case_reports"))
    ok, why = rows_match(spark_rows(got), spark_rows(want.select(*got.columns)))
    assert ok, why


def test_a_table_of_many_files_is_taken_in_few_batches(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_jobs, "FILES_PER_BATCH", 1)
    spark.read.parquet(f"{sf0001}/case_reports.parquet").repartition(7).write.parquet(f"{tmp_path}/case_reports.parquet")
    got = stream_jobs.stream_case_upsert(spark, str(tmp_path))
    commits = f"{stream_jobs._state_dir(spark, 'case_upsert', str(tmp_path), 'case_reports')}/checkpoint/commits"
    assert sorted(n for n in list_dir(spark, commits) if n.isdigit()) == ["0", "1"]
    assert got.count() == stream_jobs.stream_case_upsert(spark, sf0001).count()
