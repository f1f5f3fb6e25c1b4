"""Exact duplicates against grouping texts in Python, and against SQL."""

from __future__ import annotations

import hashlib

import pytest

from gridrisk.llm import jobs
from gridrisk.llm.exact_dedup import exact_duplicates
from tests.compare import duck_connection, duck_rows, rows_match, spark_rows


def lower(text) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("runs, fan_in, largest", [(64, 8, True), (5, 2, True), (1, 2, False)])
def test_groups_of_equal_texts(documents, odd_texts, runs, fan_in, largest):
    texts = [*odd_texts, *["copy", "Copy", "COPY"] * 40]
    rows = exact_duplicates(documents(texts, 7), keep_largest=largest, runs=runs, fan_in=fan_in).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    groups: dict = {}
    for k, text in enumerate(texts):
        groups.setdefault(lower(text), []).append(k)
    for r in rows:
        same = groups[lower(texts[r.doc_id])]
        assert (r.group_size, r.keep_id) == (len(same), max(same) if largest else min(same))
        assert r.kept == (r.doc_id == r.keep_id)
        assert r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest()


def test_null_and_repeated_ids(documents):
    rows = exact_duplicates(documents([(None, "a"), (4, "a"), (4, "a"), (None, "b")])).collect()
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows), key=str)
    assert got == sorted([(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True), (None, None, 1, True)], key=str)


def test_an_empty_table(documents):
    assert exact_duplicates(documents(["a"]).limit(0)).count() == 0


def test_whole_table_matches_its_sql(spark, sf001):
    df = jobs.exact_duplicates(spark, sf001)
    tables = duck_connection(sf001)
    tables.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    ok, why = rows_match(spark_rows(df), duck_rows(tables, jobs.EXACT_DUPLICATES_SQL, df.columns))
    assert ok, why
