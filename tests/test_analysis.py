"""Report intake, revised labels, lagged correlations and heat events."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from gridrisk.operators import cases, climate, components, heat, intake
from gridrisk.plans import analysis
from gridrisk.plans import climate as climate_jobs
from tests.compare import duck_connection, duck_rows, rows_match, spark_rows

PAIRS = {
    "case_intake": (analysis.case_intake, analysis.REPORT_PROBLEMS_SQL),
    "revised_label_metrics": (analysis.revised_label_metrics, analysis.REVISED_METRICS_SQL),
    "climate_lag_correlation": (analysis.climate_lag_correlation, analysis.LAG_CORRELATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = PAIRS[name]
    df = job(spark, sf001)
    rows = spark_rows(df)
    assert rows
    ok, why = rows_match(rows, duck_rows(duck_connection(sf001), sql, df.columns))
    assert ok, why


def test_every_report_is_in_one_table_unchanged(spark, sf0001, tmp_path):
    analysis.case_intake(spark, sf0001, f"{tmp_path}/good", f"{tmp_path}/bad")
    good, bad = spark.read.parquet(f"{tmp_path}/good"), spark.read.parquet(f"{tmp_path}/bad")
    reports = climate_jobs.load_cases(spark, sf0001)
    both = good.unionByName(bad.drop("problems"))
    assert good.count() and bad.count() and both.count() == reports.count()
    assert both.exceptAll(reports).isEmpty() and bad.where("size(problems) = 0").isEmpty()


def test_names_are_compared_without_case_and_storage_of_accents(spark):
    centroids = spark.createDataFrame([(1, "Côte d'Ivoire"), (2, "Peru")], "m49 int, name string")
    names = [(1, " CÔTE D'IVOIRE "), (1, "Cote d'Ivoire"), (2, "Peru."), (2, None), (3, "Peru"), (None, "Peru")]
    reports = spark.createDataFrame(
        [(k, code, name, 2000, 1.0, 1.0, None) for k, (code, name) in enumerate(names)],
        "report_id long, DIM_GEO_CODE_M49 int, GEO_NAME_SHORT string, DIM_TIME int, RATE_PER_1000_NL double, RATE_PER_1000_N double, RATE_PER_1000_NU double")
    got = {r.report_id: r.problems for r in intake.with_problems(reports, centroids).collect()}
    assert got == {0: [], 1: ["name_differs"], 2: ["name_differs"], 3: [], 4: ["country_unknown"], 5: ["country_missing"]}
    with pytest.raises(cases.MissingColumnError):
        intake.with_problems(reports.drop("RATE_PER_1000_NL"), centroids)


def plain_events(rows: list, top: int) -> list[tuple]:
    """Heat events by walking from cell to cell; rows are (domain, month, latitude, longitude, t2m)."""
    years, axes = defaultdict(list), defaultdict(set)
    for d, t, a, o, v in rows:
        axes[d, 0].add(a)
        axes[d, 1].add(o)
        if v is not None:
            years[d, a, o, t.month].append(v)
    at = {(key, c): k for key, own in axes.items() for k, c in enumerate(sorted(own))}
    hot = {(d, t.year * 12 + t.month, at[(d, 0), a], at[(d, 1), o]): (t, a, o)
           for d, t, a, o, v in rows if v is not None and sum(w > v for w in years[d, a, o, t.month]) < top}
    found, left = [], set(hot)
    while left:
        event, edge = [], [left.pop()]
        while edge:
            d, *place = edge.pop()
            event.append(hot[(d, *place)])
            for k in range(3):
                for step in (-1, 1):
                    near = (d, *[p + step * (k == n) for n, p in enumerate(place)])
                    if near in left:
                        left.remove(near)
                        edge.append(near)
        found.append((d, *min(event), max(e[0] for e in event), len(event), len({e[1:] for e in event})))
    return sorted(found)


def test_heat_events_are_those_of_a_plain_walk(spark, sf0001):
    merged = climate.merge_cells(climate_jobs.load_grid(spark, sf0001)).select("domain", "valid_time", "latitude", "longitude", "t2m").collect()
    got = analysis.heat_events(spark, sf0001).collect()
    assert sorted(map(tuple, got)) == plain_events([tuple(r) for r in merged], 2)


def test_heat_events_with_ties_gaps_and_missing_cells(spark):
    month = lambda year, m: dt.datetime(year, m, 1)
    # Years of equal heat are all hot; a cell without values still keeps its neighbours apart.
    rows = [("a", month(y, m), 0.0, o, None if o == 1.0 else 280.0) for y in (2000, 2001) for m in (1, 12) for o in (0.0, 1.0, 2.0)]
    grid = spark.createDataFrame(rows, "domain string, valid_time timestamp_ntz, latitude double, longitude double, t2m float")
    got = sorted(map(tuple, heat.heat_events(grid, 1).collect()))
    assert got == plain_events(rows, 1) and len(got) == 6
    assert heat.heat_events(grid.limit(0), 1).isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 120)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 10 for k in range(10, 61)}, **{k: 100 for k in range(100, 120)}}
