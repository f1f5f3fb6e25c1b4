"""Refreshed features, drift, as-of lookups, report history, totals and summaries."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from gridrisk.operators import climate


def test_more_deliveries_of_newest_months_are_merged_in_more_partitions(spark, monkeypatch):
    grid = spark.sql("""SELECT concat('d', id % 4) AS domain, TIMESTAMP_NTZ'2020-01-01' AS valid_time, id * 0.5D AS latitude, id % 5 * 1D AS longitude,
                        CAST(280 + id % 4 AS FLOAT) AS t2m, '0001' AS expver, TIMESTAMP_NTZ'2020-03-01' AS received_at FROM range(200)""")
    plain = sorted(climate.newest_months(grid).collect())
    monkeypatch.setattr(climate, "CLUSTERED_ROWS", 10)
    newest = climate.newest_months(grid)
    assert re.search(r"RepartitionByExpression .*longitude#\d+\], 20", newest._jdf.queryExecution().optimizedPlan().toString())
    assert sorted(newest.collect()) == plain and len(plain) == 4
