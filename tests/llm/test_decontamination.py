"""Leaked benchmark items against the plain comparison of every document with every item."""

from __future__ import annotations

import re

import pytest

from gridrisk.llm import jobs
from gridrisk.llm.decontamination import contaminated


def words(text) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


@pytest.fixture
def benchmark(spark, sf001):
    return spark.read.parquet(f"{sf001}/benchmark.parquet")


def test_whole_items_in_documents_are_found_and_others_are_not(spark, sf001, benchmark):
    items = {r.item_id: " ".join(words(r.text)) for r in benchmark.collect()}
    texts = {r.doc_id: " ".join(words(r.text)) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    want = {(d, i) for i, item in items.items() for d, text in texts.items() if item in text}
    got = {(r.doc_id, r.item_id) for r in jobs.leaked_benchmark_items(spark, sf001).collect()}
    assert want and want <= got
    assert len(got - want) <= 0.001 * len(texts)


def test_reworded_items_in_long_documents(spark, documents, benchmark, sf001, odd_texts):
    filler = [w for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(40).collect() for w in (r.text or "").split()]
    items = {r.item_id: r.text.split() for r in benchmark.collect() if len(r.text.split()) >= 20}
    texts = list(odd_texts)
    for k, item in enumerate(items.values()):
        # Made-up rewording: every eighth word is replaced and one is added.
        changed = ["changed" if n % 8 == 3 else w for n, w in enumerate(item)]
        texts.append(" ".join(filler[k * 50 : k * 50 + 300] + changed[:9] + ["added"] + changed[9:] + filler[k * 70 : k * 70 + 400]))
    rows = benchmark.union(spark.createDataFrame([(900, None), (901, ""), (902, "...")], "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in contaminated(documents(texts), rows).collect()}
    want = {(len(odd_texts) + k, i) for k, i in enumerate(items)}
    assert len(got & want) >= 0.9 * len(want)
    assert not any(d < len(odd_texts) for d, _ in got)


def test_long_items_are_found_whole_and_reworded(spark, documents, benchmark, sf001):
    filler = [w for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(40).collect() for w in (r.text or "").split()]
    short = [r.text.split() for r in benchmark.orderBy("item_id").collect()]
    # Made-up long items: four to eight neighbouring items joined.
    items = [[w for t in short[k : k + n] for w in t] for n in (4, 6, 8) for k in range(0, len(short) - n + 1, n)]
    assert min(map(len, items)) > 64
    texts, want = [], set()
    for k, item in enumerate(items):
        # Made-up rewording: every tenth word is replaced.
        for form in (item, ["changed" if n % 10 == 3 else w for n, w in enumerate(item)]):
            want.add((len(texts), k))
            texts.append(" ".join(filler[k * 50 : k * 50 + 217] + form + filler[k * 70 : k * 70 + 400]))
        # A made-up text with only the item's first half doesn't hold the item.
        texts.append(" ".join(filler[k * 50 : k * 50 + 217] + item[: len(item) // 2] + filler[k * 70 : k * 70 + 400]))
    rows = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(documents(texts), rows).collect()}
    assert want <= got
    assert not any(d % 3 == 2 and d // 3 == k for d, k in got)


def test_empty_tables(documents, benchmark):
    assert contaminated(documents(["a"]).limit(0), benchmark).count() == 0
    assert contaminated(documents(["a b c", None]), benchmark.limit(0)).count() == 0
