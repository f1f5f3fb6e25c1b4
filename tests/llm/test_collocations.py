"""Collocations against counting all phrases in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridrisk.llm.collocations import collocations, words_in_order


def lower(text) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def pieces(text) -> list[list[str]]:
    return [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text))]


def counted(rows, min_count: int, max_words: int, top: int, share: int = 100) -> set[tuple]:
    found = set()
    for lang in {lang or "und" for _, lang in rows}:
        f: Counter = Counter()
        for text, of in rows:
            if (of or "und") == lang:
                f.update(tuple(w[i:i + k]) for w in pieces(text) for k in range(1, max_words + 1) for i in range(len(w) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


#: Made-up sentences with phrases of several lengths that repeat.
TEXTS = [
    "the cat sat on the mat, the cat sat on the mat. New York\tCity! new york city", "a a a a a a", None, "", " \t ", ".,;",
    "ÉTÉ été Été, in new york city\nnew york is old", "the cat sat on the mat " * 30, "x\u00a0y x\u00a0y x\u00a0y", "one two three four five six seven " * 9,
    "new\nyork\ncity", "the cat", "the cat",
]


@pytest.mark.parametrize("min_count, top, share, most_bits", [(3, 2000, 100, 1 << 26), (2, 5, 60, 64)])
def test_phrases_match_plain_counting(spark, min_count, top, share, most_bits):
    rows = [(t, lang) for k, t in enumerate(TEXTS) for lang in (["en"] if k % 3 else [None, "en", "fr"])]
    # An extra column with the name of one that is used inside.
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    got = collocations(docs, min_count, 5, top, share, most_bits=most_bits)
    assert {tuple(r) for r in got.collect()} == counted(rows, min_count, 5, top, share)


def test_an_empty_table(documents):
    assert collocations(documents(["a"]).limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aBé \t.,\n\r!\x00\u2028", max_size=12), min_size=1, max_size=4))
def test_words_and_places(texts):
    places, codes, words = words_in_order(texts)
    runs, before = [], None
    for place, word in zip(places.tolist(), [words[c].as_py() for c in codes.tolist()]):
        if before is None or place != before + 1:
            runs.append([])
        runs[-1].append(word)
        before = place
    assert runs == [p for t in texts for p in pieces(t) if p]
