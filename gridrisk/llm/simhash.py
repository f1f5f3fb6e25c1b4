"""Near duplicates by SimHash, compared in bit slices.

Each text gives a 64-bit fingerprint that changes little when the text does.  Two
fingerprints within the radius agree in at least two of the blocks that the 64
bits are cut into, so they meet in one of the buckets named by a pair of blocks.

Inside a bucket, fingerprints lie as bit planes: word ``w`` of plane ``b`` holds bit
``b`` of 64 fingerprints.  Shifting the planes against themselves compares every
fingerprint with the one ``d`` places on; the differing bits of 64 pairs at a time
run through carry-save counters, and words in which all pairs have passed the
radius are given up.

Equal fingerprints are one from the start.  A bucket reports a spanning forest
instead of all its pairs, and a very large bucket is cut into chunks that meet
each other in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.texts import slices
from gridrisk.operators.components import connected_components
from gridrisk.session import sized_broadcast
from gridrisk.sources.store import stored

#: Fingerprints that one task compares with each other at most, times two.
CHUNK = 4096

#: For each byte, its bits in eight lanes that can be summed 255 times.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def shingle_hashes(text: str | None, words_each: int, seed: int = 42) -> list[int]:
    """XXH64 of each run of words, repeats included; of the whole sequence if it is shorter."""
    words = (text or "").encode().lower().split()
    if len(words) <= words_each:
        return [xxhash.xxh64_intdigest(b" ".join(words), seed)] if words else []
    digest, join = xxhash.xxh64_intdigest, b" ".join
    return [digest(join(run), seed) for run in zip(*(words[k:] for k in range(words_each)))]


def majority_bits(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits that are set in over half of them."""
    found = np.zeros(len(edges) - 1, np.uint64)
    sizes = np.diff(edges)
    some = np.flatnonzero(sizes)
    if not len(some):
        return found
    parts = -(-sizes[some] // 255)
    first_part = np.cumsum(parts) - parts
    starts = np.repeat(edges[:-1][some], parts) + (np.arange(parts.sum()) - np.repeat(first_part, parts)) * 255
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    for k in range(8):
        sums = np.add.reduceat(LANES[octets[:, k]], starts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums, first_part, axis=0, dtype=np.int64)
        bits = np.packbits(2 * counts > sizes[some, None], axis=1, bitorder="little")[:, 0]
        found[some] |= bits.astype(np.uint64) << np.uint64(8 * k)
    return found


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows; bit ``i`` of a row is that row's bit of fingerprint ``i``."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(np.pad(bits, ((0, -len(bits) % 64 + 64), (0, 0))).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def near_at(planes: np.ndarray, same: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Places ``i`` where ``same[i]`` and fingerprints ``i`` and ``i + shift`` differ in ``radius`` bits at most."""
    packed = np.packbits(np.pad(same, (0, -len(same) % 64)), bitorder="little").view(np.uint64)
    words = np.flatnonzero(packed)
    alive, skip, turn = packed[words], shift // 64, np.uint64(shift % 64)
    # Counters start so that the one past the radius carries out of the last.
    width = radius.bit_length()
    begin = (1 << width) - 1 - radius
    counters = [np.full(len(words), ~np.uint64(0) if begin >> k & 1 else np.uint64(0)) for k in range(width)]
    for plane in range(64):
        row = planes[plane]
        ahead = row[words + skip] >> turn
        if turn:
            ahead |= row[words + skip + 1] << (np.uint64(64) - turn)
        carry = row[words] ^ ahead
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        alive &= ~carry
        if plane % 8 == 7:
            left = np.flatnonzero(alive)
            if len(left) < len(words):
                words, alive, counters = words[left], alive[left], [c[left] for c in counters]
            if not len(words):
                break
    row, bit = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return words[row] * 64 + bit


def spanning_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a bucket that are within the radius of each other, directly or in steps.

    Rows lie in order of their buckets.
    """
    planes, root = bit_planes(prints), list(range(len(prints)))
    begins = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
    longest = int(np.diff(begins, append=len(buckets)).max())

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links, label = [], np.arange(len(prints))
    for shift in range(1, longest):
        near = near_at(planes, buckets[shift:] == buckets[:-shift], shift, radius)
        near = near[label[near] != label[near + shift]]
        for i in near.tolist():
            a, b = find(i), find(i + shift)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, i + shift))
        if len(near):
            label = np.array([find(i) for i in range(len(root))]) if len(near) > 8 or shift % 16 == 0 else label
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def bucket_keys(fingerprint: Column, radius: int) -> Column:
    """The buckets of a fingerprint: its bits in each pair of blocks, with the pair's number above them."""
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    cut = [F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(edges, edges[1:])]
    width = max(b - a for a, b in zip(edges, edges[1:]))
    return F.array(*[
        F.shiftleft(F.lit(n).cast("long"), 2 * width).bitwiseOR(F.shiftleft(cut[i], width)).bitwiseOR(cut[j])
        for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ])


def fingerprints(docs: DataFrame, words_each: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` of whole texts; zero for texts without words."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes = [np.array(shingle_hashes(t, words_each), np.uint64) for t in batch["text"].to_pylist()]
            edges = np.concatenate([[0], np.cumsum([len(h) for h in hashes], dtype=np.int64)])
            found = majority_bits(np.concatenate(hashes), edges).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def fingerprint_links(prints: DataFrame, radius: int, chunk: int = CHUNK) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints (``node, fingerprint``) within the radius."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [batch[c].to_numpy() for c in ("bucket", "fingerprint", "node")]
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            # The last bucket may go on in the next batch.
            full = int(np.searchsorted(columns[0], columns[0][-1]))
            rest = [c[full:] for c in columns]
            yield from links(*(c[:full] for c in columns))
        if rest is not None:
            yield from links(*rest)

    def links(buckets: np.ndarray, values: np.ndarray, nodes: np.ndarray) -> Iterator[pa.RecordBatch]:
        begins = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1))
        sizes = np.diff(begins, append=len(buckets))
        # Small buckets are compared side by side, large ones on their own.
        small = np.repeat((sizes > 1) & (sizes <= 64), sizes)
        for rows in [small, *(slice(b, b + n) for b, n in zip(begins[sizes > 64].tolist(), sizes[sizes > 64].tolist()))]:
            if len(own := nodes[rows]):
                a, b = spanning_links(buckets[rows], values[rows].view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], names=["a", "b"])

    dealt = prints.select("node", "fingerprint", F.explode(bucket_keys(F.col("fingerprint"), radius)).alias("key"))
    large = dealt.groupBy("key").count().where(F.col("count") > 2 * chunk).select("key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks"))
    # Every chunk of a large bucket meets every other, itself included.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.xxhash64("key", F.least(own, k), F.greatest(own, k)))
    rows = dealt.join(sized_broadcast(large), "key", "left").select(
        "node", "fingerprint", F.explode(F.when(F.col("chunks").isNull(), F.array(F.xxhash64("key"))).otherwise(meets)).alias("bucket")
    )
    return rows.repartition("bucket").sortWithinPartitions("bucket", "fingerprint").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, words_each: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in ``radius`` bits at most; a
    component is named by the smallest document id that links reach.  Texts are
    lower-cased (A-Z) and cut into runs of ``words_each`` words.  Texts without words,
    null ones included, have fingerprint zero and are linked like any other.
    Repeated rows come back as often as they occur.  Null ids never name a
    component: it is null if no other id is reachable.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, words_each, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct_fingerprints")
    groups = connected_components(fingerprint_links(distinct.where("node is not null"), radius, chunk))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
