"""Repeated lines against the plain edit distance of all pairs."""

from __future__ import annotations

import random

from gridrisk.llm.line_dedup import BucketLines, meeting_lines, segment_keys, within_edits, without_repeated_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(rng, line: str, edits: int) -> str:
    for _ in range(edits):
        k = rng.randrange(len(line))
        line = rng.choice([line[:k] + line[k + 1 :], line[:k] + "z" + line[k:], line[:k] + "y" + line[k + 1 :]])
    return line


def test_edit_distance_and_shared_keys():
    rng = random.Random(5)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(8, 16)))
        b = changed(rng, a, rng.randrange(5))
        for edits in (1, 2, 3):
            near = distance(a, b) <= edits
            assert within_edits(a, b, edits) == near
            # One of the two finds a segment of the other, or both have it in place.
            (own, sought), (other, wanted) = segment_keys(a, edits), segment_keys(b, edits)
            assert not near or {*own} & {*other, *wanted} or {*other} & {*own, *sought}


def test_lines_of_a_bucket_are_linked_like_all_pairs():
    rng = random.Random(9)
    base = ["".join(rng.choice("abcd") for _ in range(20)) for _ in range(6)]
    lines = [changed(rng, rng.choice(base), rng.randrange(5)) for _ in range(150)]
    bucket, roots, want = BucketLines(2), list(range(150)), list(range(150))
    for b, line in enumerate(lines):
        for own, near in ((roots, bucket.add(b, line)), (want, [a for a in range(b) if distance(lines[a], line) <= 2])):
            for a in near:
                assert distance(lines[a], line) <= 2
                low, high = sorted((own[a], own[b]))
                own[:] = [low if x == high else x for x in own]
    assert roots == want and len(set(want)) < 150


def test_the_first_line_of_each_class_stays(documents, odd_texts):
    rng = random.Random(6)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(20, 60))) for _ in range(12)]
    texts = [None, "", "short\nshort", *odd_texts]
    texts += ["\n".join([*(changed(rng, rng.choice(base), rng.randrange(3)) for _ in range(4)), "own"]) for _ in range(30)]
    lines = [(d, k, line) for d, t in enumerate(texts) if t is not None for k, line in enumerate(t.split("\n")) if len(line) >= 20 or line.strip()]
    first = {x[:2]: x[:2] for x in lines}
    moved = True
    near = [(a[:2], b[:2]) for a in lines for b in lines if a < b and abs(len(a[2]) - len(b[2])) <= 2 and (a[2] == b[2] or 20 <= min(len(a[2]), len(b[2])) < 99 and distance(a[2], b[2]) <= 2)]
    while moved:
        moved = False
        for a, b in near:
            low = min(first[a], first[b])
            moved |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    rows = {r.doc_id: r for r in without_repeated_lines(documents(texts)).collect()}
    for d, t in enumerate(texts):
        if t is None:
            assert rows[d].text is None and rows[d].n_lines == 0
            continue
        kept = [line for k, line in enumerate(t.split("\n")) if first.get((d, k), (d, k)) == (d, k)]
        assert rows[d].text == "\n".join(kept) and rows[d].n_removed == t.count("\n") + 1 - len(kept)
        assert len(rows[d].line_classes) == rows[d].n_lines
    assert without_repeated_lines(documents(["a"]).limit(0)).count() == 0


def test_short_lines_are_removed_only_if_they_are_equal(documents):
    rows = {r.doc_id: r for r in without_repeated_lines(documents(["Yes.\n\nNo.\n \nYes.", "Yes!\n\nNo.\n\u00a0\nyes."])).collect()}
    assert rows[0].text == "Yes.\n\nNo.\n " and rows[0].n_removed == 1
    assert rows[1].text == "Yes!\n\n\u00a0\nyes." and rows[1].n_removed == 1
    assert rows[0].line_classes[0] == rows[0].line_classes[4] and rows[0].line_classes[1] is None


def test_lines_of_a_frequent_opening_meet_in_small_buckets(spark):
    rng = random.Random(7)
    lines = [(k, "the same opening phrase " * 2 + "".join(rng.choice("abcdefgh") for _ in range(60))) for k in range(200)]
    buckets: dict = {}
    for r in meeting_lines(spark.createDataFrame(lines, "node long, line string"), 2, chunk=20).collect():
        buckets.setdefault(r.bucket, set()).add(r.node)
    assert max(map(len, buckets.values())) < 100
    assert {(a, b) for own in buckets.values() for a in own for b in own} == {(a, b) for a in range(200) for b in range(200)}
