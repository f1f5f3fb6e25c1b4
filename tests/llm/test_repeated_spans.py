"""Removed repeats against counting every string of the length."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from gridrisk.llm import jobs
from gridrisk.llm.repeated_spans import repeated_starts, without_repeats


def plain(texts: list, length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(hash(d[k : k + length]) for d in data for k in range(len(d) - length + 1))
    found = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if seen[hash(d[k : k + length])] > 1:
                gone[k : k + length] = True
        gone = gone[:-1]
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        found.append((len(d), int(gone.sum()), spans, np.frombuffer(d, np.uint8)[~gone].tobytes()))
    return found


def test_starts_of_repeated_strings():
    rng = np.random.default_rng(8)
    strings = [rng.integers(97, 99, n, np.uint8).tobytes() for n in (40, 3, 0, 70, 25)]
    for length in (1, 4, 6):
        seen = Counter(s[k : k + length] for s in strings for k in range(len(s) - length + 1))
        want = [[k for k in range(len(s) - length + 1) if seen[s[k : k + length]] > 1] for s in strings]
        assert [p.tolist() for p in repeated_starts(strings, length)] == want


def test_repeats_in_and_across_documents(documents, odd_texts):
    passage = " ".join(f"é{k}" for k in range(60))
    texts = [*odd_texts, "left " + passage + " right", passage[7:] + " other", "own " + passage[:100] + " then " + passage[:100], "a" * 30 + passage[40:90]]
    for length in (50, 200):
        rows = {r.doc_id: tuple(r)[1:] for r in without_repeats(documents(texts), length).collect()}
        assert [rows[k] for k in range(len(texts))] == plain(texts, length)
    spread = {r.doc_id: tuple(r)[1:] for r in without_repeats(documents(texts), 50, most_together=1).collect()}
    assert [spread[k] for k in range(len(texts))] == plain(texts, 50)
    assert without_repeats(documents(["a"]).limit(0)).count() == 0


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    rows = {r.doc_id: r for r in jobs.documents_without_repeats(spark, sf0001).collect()}
    for r, want in zip(docs, plain([r.text for r in docs], 200)):
        got = rows[r.doc_id]
        assert (got.n_bytes, got.n_removed, got.n_spans, got.kept_sha256) == (*want[:3], hashlib.sha256(want[3]).hexdigest())
