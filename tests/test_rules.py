"""Rules of the individual operators, on tiny frames built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Row

from gridrisk.functions import parse_m49
from gridrisk.ml import preprocess
from gridrisk.operators import cases, climate, features, ordering, profile, spatial
from gridrisk.plans import climate as climate_jobs


def test_label_threshold_is_strict_and_missing_rates_give_zero(spark):
    df = spark.createDataFrame([(1, 50.0), (2, 50.0001), (3, None), (4, float("nan")), (5, 120.0)],
                               "report_id long, RATE_PER_1000_NL double")
    got = {r.report_id: r.outbreak for r in cases.label_outbreaks(df).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 1}


def test_label_needs_the_rate_column(spark):
    with pytest.raises(cases.MissingColumnError):
        cases.label_outbreaks(spark.createDataFrame([(1,)], "report_id long"))


def test_m49_parsing_ignores_leading_zeros_and_rejects_other_text(spark):
    df = spark.createDataFrame([("004",), ("000",), ("840",)], "c string")
    assert [r[0] for r in df.select(parse_m49("c")).collect()] == [4, 0, 840]
    bad = spark.createDataFrame([("04a",)], "c string")
    with pytest.raises(Exception):
        bad.select(parse_m49("c")).collect()


def test_exact_median_averages_the_middle_pair(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None)], "x double, y double")
    got = {r.column_name: r.median for r in profile.exact_medians(df, ["x", "y"]).collect()}
    assert got == {"x": 2.5}


def test_scaling_uses_population_std_and_unit_scale_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "x double, c double")
    got = {r.column_name: r for r in preprocess.fit_scaling(df, {"x": 2.5, "c": 5.0}).collect()}
    assert got["x"].std == pytest.approx(1.118034, abs=1e-6)
    assert got["x"].mean == pytest.approx(2.5)
    assert got["c"].scale == 1.0


def test_mode_ties_go_to_the_smallest_value_and_case_matters(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("A",), (None,)], "c string")
    row = preprocess.fit_modes(df, ["c"]).collect()[0]
    assert (row.mode, row["count"]) == ("a", 2)


def test_one_hot_slots_follow_code_point_order_and_unseen_is_all_zero(spark):
    train = spark.createDataFrame([(1, "b", 1.0), (2, "a", 2.0), (3, None, 3.0), (4, "é", None)],
                                  "id long, c string, x double")
    fit = preprocess.fit_preprocessing(train, ["x", "c"])
    assert [r.category for r in fit.slots.table.orderBy("slot").collect()] == ["a", "b", "é"]
    assert fit.slots.modes["c"] == "a" and fit.slots.sizes["c"] == 3
    model = preprocess.fit_pipeline(train, fit)
    new = spark.createDataFrame([(9, "zzz", None)], "id long, c string, x double")
    vec = model.transform(fit.slots.index(new)).select("features").first()[0].toArray()
    assert list(vec[1:]) == [0.0, 0.0, 0.0]
    assert vec[0] == pytest.approx((2.0 - fit.means["x"]) / fit.scales["x"])


def test_all_missing_columns_are_dropped_from_the_features(spark):
    df = spark.createDataFrame([(1.0, None, None), (2.0, None, None)], "x double, n double, s string")
    fit = preprocess.fit_preprocessing(df, ["x", "n", "s"])
    assert fit.numeric == ["x"] and fit.categorical == [] and sorted(fit.dropped) == ["n", "s"]


def test_latest_version_prefers_later_time_then_larger_id(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [(1, "d", None, t1, 1.0), (2, "d", None, t2, 2.0), (3, "d", None, t2, 3.0), (4, "e", 5, t1, 4.0)]
    df = spark.createDataFrame(rows, "report_id long, domain string, k int, updated_at timestamp_ntz, v double")
    got = sorted(r.report_id for r in cases.latest_versions(df, key=["domain", "k"]).collect())
    assert got == [3, 4]


def test_positions_are_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000, 3).repartition(9)
    out = ordering.ordered_positions(df, order_by=["id"], name="pos").collect()
    assert sorted((r.id, r.pos) for r in out) == [(i * 3, i) for i in range(len(out))]


def test_tail_keeps_source_order(spark):
    df = spark.range(100).withColumnRenamed("id", "report_id")
    assert [r.report_id for r in ordering.tail_rows(df, 3).collect()] == [97, 98, 99]
    assert len(ordering.tail_rows(df, 500).collect()) == 100


def test_merge_prefers_final_version_then_latest_delivery(spark):
    t = dt.datetime(2022, 12, 1)
    r1, r2, r3 = dt.datetime(2023, 1, 5), dt.datetime(2023, 3, 5), dt.datetime(2023, 2, 5)
    rows = [("d", t, 1.0, 2.0, 280.0, "0005", r1), ("d", t, 1.0, 2.0, 281.0, "0005", r2),
            ("d", t, 1.0, 2.0, 279.0, "0001", r3), ("d", t, 1.0, 3.0, float("nan"), "0001", r3)]
    df = spark.createDataFrame(rows, "domain string, valid_time timestamp_ntz, latitude double, longitude double, "
                                     "t2m float, expver string, received_at timestamp_ntz")
    got = {r.longitude: r.t2m for r in climate.merge_cells(df).collect()}
    assert got == {2.0: 279.0, 3.0: None}


def test_snapping_breaks_exact_ties_to_the_larger_axis_value(spark):
    t = dt.datetime(2001, 1, 1)
    cells = [("d", t, lat, lon, 290.0, "0001", t) for lat in (0.0, 1.0) for lon in (10.0, 11.0)]
    grid = spark.createDataFrame(cells, "domain string, valid_time timestamp_ntz, latitude double, longitude double, "
                                        "t2m float, expver string, received_at timestamp_ntz")
    pts = spark.createDataFrame([(1, 0.5, 10.2), (2, 1.0, 11.0), (3, 5.0, 10.0)], "m49 int, lat double, lon double")
    got = {r.m49: (r.cell_latitude, r.cell_longitude) for r in spatial.snap_points(grid, pts).collect()}
    assert got == {1: (1.0, 10.0), 2: (1.0, 11.0)}


def test_enrich_matches_null_keys_and_keeps_every_case(spark):
    cs = spark.createDataFrame([(1, "d", None, 4), (2, "d", 2001, 4), (3, "x", 2001, 4)],
                               "report_id long, domain string, DIM_TIME int, DIM_GEO_CODE_M49 int")
    ft = spark.createDataFrame([("d", None, 4, 1.5), ("d", 2001, 4, 2.5)],
                               "domain string, year int, m49 int, climate_t2m_local_mean_c double")
    got = {r.report_id: r.climate_t2m_local_mean_c for r in features.enrich_cases(cs, ft).collect()}
    assert got == {1: 1.5, 2: 2.5, 3: None}


def test_correlation_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 4.1, 7.0), (3.0, 6.0, 7.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.corr for r in profile.correlation_matrix(df).collect()}
    assert got[("a", "c")] is None
    assert got[("a", "b")] == pytest.approx(float(np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.1, 6.0])[0, 1]), rel=1e-12)
    assert math.isclose(got[("a", "a")], 1.0)


def test_rows_grouped_by_month_count_distinct_months(spark):
    rows = [Row(domain="d", valid_time=dt.datetime(2001, m, 1)) for m in (1, 1, 2, 12)]
    df = spark.createDataFrame(rows, "domain string, valid_time timestamp_ntz")
    assert climate.months_per_year(df).collect()[0].months == 3


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.integers(0, 5, 30_000).astype(float), rng.normal(size=20_011)])
    df = spark.createDataFrame([("x", float(v)) for v in xs], "column_name string, value double")
    got = {r.p: r.quantile for r in profile.exact_quantiles(df, (0.1, 0.25, 0.5, 0.75, 0.999)).collect()}
    for p, q in got.items():
        assert q == pytest.approx(float(np.quantile(xs, p)), abs=1e-12)


def test_a_value_that_half_the_rows_share_is_ordered_once(spark, monkeypatch):
    df = spark.createDataFrame([("x", float(v % 50 if v % 2 else 7)) for v in range(4000)], "column_name string, value double")
    seen = []
    real = profile.running_totals
    monkeypatch.setattr(profile, "running_totals", lambda rows, *a, **k: seen.append(rows.count()) or real(rows, *a, **k))
    assert {r.p: r.quantile for r in profile.exact_quantiles(df, (0.5,)).collect()} == {0.5: 7.0}
    assert seen == [25]


def test_later_deliveries_merge_into_the_written_grid(spark, sf0001, tmp_path):
    cells = climate_jobs.load_grid(spark, sf0001)
    early = cells.where("received_at < timestamp_ntz'2023-01-01 00:00:00'")
    assert 0 < early.count() < cells.count()
    climate_jobs.merge_deliveries(early, str(tmp_path / "parts"))
    in_parts = climate_jobs.merge_deliveries(cells.subtract(early), str(tmp_path / "parts"))
    at_once = climate_jobs.merge_deliveries(cells, str(tmp_path / "whole"))
    assert in_parts.exceptAll(at_once).count() == at_once.exceptAll(in_parts).count() == 0
    # Files follow the size of a partition, not the number of tasks.
    for partition in (tmp_path / "whole").glob("domain=*/year=*"):
        assert len(list(partition.glob("*.parquet"))) == 1


def test_malformed_slabs_are_kept_aside(spark, tmp_path):
    # Made-up slabs: the second one has a row of values too few.
    rows = [("a", [1.0, 2.0], [5.0], [[280.0], [281.0]]), ("b", [1.0, 2.0], [5.0], [[280.0]])]
    slabs = spark.createDataFrame(rows, "domain string, latitude array<double>, longitude array<double>, t2m array<array<float>>")
    slabs = slabs.selectExpr("domain", "timestamp_ntz'2020-01-01 00:00:00' AS valid_time", "'0001' AS expver",
                             "timestamp_ntz'2020-02-01 00:00:00' AS received_at", "latitude", "longitude", "t2m")
    slabs.write.parquet(str(tmp_path / "t2m_slabs.parquet"))
    cells = climate_jobs.grid_scan_slabs(spark, str(tmp_path), quarantine=str(tmp_path / "aside"))
    assert [r.domain for r in cells.collect()] == ["a", "a"]
    assert [r.domain for r in spark.read.parquet(str(tmp_path / "aside")).collect()] == ["b"]


def test_larger_grids_are_merged_in_more_partitions(spark, monkeypatch):
    grid = spark.sql("""SELECT string(id % 2) AS domain, make_timestamp_ntz(2020, int(id % 3) + 1, 1, 0, 0, 0) AS valid_time,
                        id * 0.5D AS latitude, id % 5 * 1D AS longitude, 280F AS t2m,
                        '0001' AS expver, TIMESTAMP_NTZ'2020-03-01' AS received_at FROM range(200)""")
    monkeypatch.setattr("gridrisk.operators.climate.CLUSTERED_ROWS", 10)
    merged = climate.merge_cells(grid, cluster_by_year=True)
    assert merged.rdd.getNumPartitions() == 20 and merged.count() == 200
