"""SimHash groups against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from gridrisk.llm.simhash import bit_planes, fingerprint_links, majority_bits, near_at, near_duplicates, shingle_hashes
from gridrisk.operators.components import connected_components


def plain_fingerprint(text) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, radius: int) -> dict:
    """The smallest id that each id reaches."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def test_bits_of_the_majority():
    rng = np.random.default_rng(1)
    sizes = [0, 1, 2, 254, 255, 256, 1000, 0]
    runs = [rng.integers(0, 2**64, n, np.uint64) for n in sizes]
    runs[6][:] = runs[6][0]
    found = majority_bits(np.concatenate(runs), np.concatenate([[0], np.cumsum(sizes)]))
    assert found.tolist() == [sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in run) > len(run)) for run in runs]


@pytest.mark.parametrize("radius", [1, 3, 6])
def test_shifted_planes_find_pairs_within_the_radius(radius):
    rng = np.random.default_rng(2)
    prints = np.array([int(rng.integers(0, 2**63)) ^ 0 for _ in range(10)] * 20, np.uint64)
    for k in range(len(prints)):
        for bit in rng.integers(0, 64, rng.integers(0, 5)):
            prints[k] ^= np.uint64(1) << np.uint64(bit)
    planes = bit_planes(prints)
    for shift in (1, 10, 64, 70, 128, 190):
        near = near_at(planes, np.ones(len(prints) - shift, bool), shift, radius)
        assert near.tolist() == [i for i in range(len(prints) - shift) if int(prints[i] ^ prints[i + shift]).bit_count() <= radius]


def test_components(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(5, 90), (90, 5), (7, 7), (70, 80), (80, 75), (None, 3)] + [(100, k) for k in range(101, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 61)}, 5: 5, 90: 5, 70: 70, 75: 70, 80: 70, **{k: 100 for k in range(100, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_link_counts_however_large_the_bucket(spark):
    rng = np.random.default_rng(3)
    # Made-up fingerprints that share most blocks, so that a few buckets hold nearly all.
    base = [int(rng.integers(0, 2**38)) << 24 for _ in range(4)]
    values = {base[k % 4] ^ sum(1 << int(b) for b in rng.choice(24, rng.integers(0, 6), False)) for k in range(300)}
    prints = {i: v for i, v in enumerate(sorted(values, key=lambda v: v * 7919 % 10007))}
    rows = spark.createDataFrame([(i, v) for i, v in prints.items()], "node long, fingerprint long")
    for chunk in (20, 4096):
        groups = {r.node: r.component for r in connected_components(fingerprint_links(rows, 3, chunk)).collect()}
        assert {i: groups.get(i, i) for i in prints} == plain_groups(prints, 3)


def test_groups_of_documents(documents, odd_texts):
    long = [f"w{k % 977}" for k in range(2500)]
    near = [" ".join(long[:k] + ["Changed"] + long[k + 1 :]) for k in (5, 900, 2400)]
    texts = [*odd_texts, *near, " ".join(long).upper(), "a b", "A  b", "a b c d"]
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    rows = near_duplicates(documents([*texts, (None, "nobody's text"), (3, texts[3])])).collect()
    assert len(rows) == len(texts) + 2
    groups = plain_groups(prints, 3)
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", groups[r.doc_id])
    assert len({groups[k] for k in range(len(odd_texts), len(odd_texts) + 4)}) == 1
    assert groups[0] == groups[1] == groups[2] == 0
    assert shingle_hashes("a b", 3) == [xxhash.xxh64_intdigest(b"a b", 42)]
    assert near_duplicates(documents(["a"]).limit(0)).count() == 0
