"""Passages that occur more than once, removed byte by byte.

Every string of ``length`` bytes is filed under an anchor: the least hash of its
k-grams.  Equal strings have equal anchors, so only anchors that occur again are
looked at further.  Neighbouring strings with one anchor form a stretch, which is
filed as its place and a hash.  Stretches that occur again are repeated as a whole,
and their text is never moved.  Text is fetched only where different stretches
share an anchor, as at both ends of a passage that several documents quote.

These stretches meet in one task, which builds the Burrows-Wheeler transform of
their text.  Starting from all suffixes, it extends common prefixes backwards by
one byte at a time, all intervals of the suffix array at once.  Boundaries between
intervals so appear in the order of their common prefix's length.  It stops at
``length``: suffixes that still share an interval begin a repeated string.  An
anchor with very many different stretches is spread over the cluster string by
string instead, and equal strings are found by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.texts import slices, spans
from gridrisk.sources.store import stored

GRAM = 96
#: Bytes of text whose transform a task builds at a time.
BLOCK_BYTES = 1 << 16
#: Different stretches of an anchor that one task compares.
MOST_TOGETHER = 200
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
RUNS = "array<struct<first: long, last: long>>"


class RunHashes:
    """64-bit hashes of any runs of bytes in a text, from sums over its beginnings."""

    def __init__(self, data: np.ndarray):
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        powers, self.back = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data), b)]), dtype=np.uint64) for b in (BASE, inverse))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        found = (found ^ found >> np.uint64(32)) * MIX
        return found ^ found >> np.uint64(29)

    def every(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` bytes."""
        return self.of(slice(0, len(self.sums) - size), slice(size, None))


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def stretches(data: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor.

    For each: document, first string's start in it, number of strings, anchor, hash
    of its text, and whether the anchor lies in it more than once.
    """
    gram = min(GRAM, length)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64, bool))
    runs = RunHashes(data)
    hashes = runs.every(gram)
    least = least_of_each(hashes, length - gram + 1)
    doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[: len(least)]
    start = np.flatnonzero(np.arange(len(least)) + length <= edges[1:][doc])
    doc, least = doc[start], least[start]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (least[1:] != least[:-1])])) if len(start) else start
    strings, anchor = np.diff(new, append=len(start)), least[new]
    grams = strings + length - gram
    same = hashes[spans(start[new], grams)] == np.repeat(anchor, grams)
    places = np.add.reduceat(same, np.cumsum(grams) - grams, dtype=np.int64) if len(new) else new
    digest = runs.of(start[new], start[new] + strings + length - 1)
    return doc[new], start[new] - edges[doc[new]], strings, anchor.view(np.int64), digest.view(np.int64), places > 1


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """The suffixes of a text in order of at least their first ``length`` symbols, by doubling what is sorted.

    A suffix's rank is the first place of its group; only groups of several are sorted further.
    """
    size, order, slots = len(text), np.arange(len(text)), np.arange(len(text))
    # The first sort takes as many symbols as fit in a number; zero stands behind the end.
    bits = int(text.max() + 1).bit_length()
    step = 62 // bits
    rank, key, padded = np.zeros(size, np.int64), np.zeros(size, np.int64), np.append(text + 1, np.zeros(step, np.int64))
    for k in range(step):
        key = key << bits | padded[k : k + size]
    while True:
        by_key = np.argsort(key)
        members, key = order[slots][by_key], key[by_key]
        order[slots] = members
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[members] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots) or step >= length:
            return order
        behind = order[slots] + step
        key = rank[order[slots]] * (size + 1) + np.where(behind < size, rank[np.minimum(behind, size - 1)] + 1, 0)
        step *= 2


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the places where ``length`` bytes begin that also begin elsewhere in the strings."""
    # Every string ends with a symbol of its own, so nothing runs across.
    text = np.concatenate([np.append(np.frombuffer(s, np.uint8).astype(np.int64), 256 + k) for k, s in enumerate(strings)])
    order = suffix_order(text, length)
    before = text[order - 1]
    # The q-th suffix is before[back[q]] followed by the suffix at back[q].
    back = np.argsort(before.astype(np.uint16) if len(strings) < 65_000 else before, kind="stable")
    bounds = np.diff(before[back]) != 0
    # A boundary appears one byte later than the first one between the two suffixes behind its own.
    within = np.flatnonzero(~bounds)
    for _ in range(length - 1):
        interval = np.concatenate([[0], np.cumsum(bounds)])
        apart = interval[back[within + 1]] != interval[back[within]]
        if not apart.any():
            break
        bounds[within[apart]] = True
        within = within[~apart]
    alone = np.concatenate([[True], bounds]) & np.concatenate([bounds, [True]])
    repeated = np.zeros(len(text), bool)
    repeated[order[~alone]] = True
    cuts = np.cumsum([len(s) + 1 for s in strings])[:-1]
    return [np.flatnonzero(part) for part in np.split(repeated, cuts)]


def runs_of(places: np.ndarray) -> list[dict[str, int]]:
    """Neighbouring places as first and last."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) != 1)
    return [{"first": int(a), "last": int(b)} for a, b in zip(places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)])]


def compared(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, digest, runs``: repeated strings within stretches (``anchor, digest, copies, stretch``), by transform."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > BLOCK_BYTES and row["anchor"] != waiting[-1]["anchor"]:
                    yield marked(waiting)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row["stretch"])
        if waiting:
            yield marked(waiting)

    def marked(rows: list[dict]) -> pa.RecordBatch:
        every = [runs_of(s) for s in repeated_starts([r["stretch"] for r in rows], length)]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        columns = [pa.array([r[c] for r in rows], pa.int64()) for c in ("anchor", "digest")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(every, kind)], names=["anchor", "digest", "runs"])

    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, f"anchor long, digest long, runs {RUNS}")


def spread(texts: DataFrame, length: int) -> DataFrame:
    """The same as ``compared``, for anchors with any number of different stretches, by a hash of every string."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "stretch", 1 << 17):
            found = [RunHashes(np.frombuffer(s, np.uint8)).every(length).view(np.int64) for s in batch["stretch"].to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            place = np.concatenate([np.arange(len(f)) for f in found])
            columns = [*(batch[c].take(rows) for c in ("anchor", "digest")), pa.array(place), pa.array(np.concatenate(found))]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "digest", "place", "string"])

    strings = stored(texts.mapInArrow(hashed, "anchor long, digest long, place long, string long"), "strings")
    again = stored(strings.groupBy("anchor", "string").count().where("count > 1").drop("count"), "strings_again")
    runs = F.collect_list(F.struct(F.col("place").alias("first"), F.col("place").alias("last")))
    return strings.join(again, ["anchor", "string"]).groupBy("anchor", "digest").agg(runs.alias("runs"))


def repeated_spans(docs: DataFrame, length: int, most_together: int = MOST_TOGETHER) -> DataFrame:
    """``row, spans`` of the texts (``row, content`` as binary) that hold repeated strings, as starts of strings."""

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content"):
            contents = batch["content"].to_pylist()
            edges = np.concatenate([[0], np.cumsum([len(c) for c in contents], dtype=np.int64)])
            doc, *found = stretches(np.frombuffer(b"".join(contents), np.uint8), edges, length)
            columns = [batch["row"].take(pa.array(doc)), *map(pa.array, found)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "start", "strings", "anchor", "digest", "inside"])

    filed = stored(docs.mapInArrow(file, "row long, start long, strings long, anchor long, digest long, inside boolean"), "anchors")
    # Text that repeats itself at once can hold equal strings within one stretch.
    again = filed.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("inside").alias("inside")).where("n > 1 or inside")
    shared = stored(filed.join(stored(again.select("anchor"), "anchors_again"), "anchor"), "shared_anchors")
    kinds = shared.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max("inside").alias("inside"), F.min(F.struct("row", "start", "strings")).alias("at")
    )
    kinds = stored(kinds, "stretches")
    unsure = kinds.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("different"), F.min("copies").alias("fewest"), F.max("inside").alias("inside")
    ).where("fewest = 1 and (different > 1 or inside)")
    wanted = kinds.drop("inside").join(stored(unsure.select("anchor", "different"), "unsure_anchors"), "anchor")
    of_row = wanted.groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("anchor", "digest", "different", "at.start", "at.strings")).alias("wanted")
    )
    texts = docs.join(stored(of_row, "wanted_stretches"), "row").select("content", F.explode("wanted").alias("w")).select(
        "w.anchor", "w.digest", "w.different", F.expr(f"substring(content, int(w.start) + 1, int(w.strings) + {length - 1})").alias("stretch")
    )
    texts = stored(texts, "stretch_texts")
    few = F.col("different") <= most_together
    parts = compared(texts.where(few), length).unionByName(spread(texts.where(~few), length)).where("size(runs) > 0")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("at.strings") - 1).alias("last")))
    runs = kinds.where("copies > 1").select("anchor", "digest", whole.alias("runs")).unionByName(
        parts.join(kinds.where("copies = 1").select("anchor", "digest"), ["anchor", "digest"])
    )
    hits = shared.join(stored(runs, "repeated_runs"), ["anchor", "digest"])
    span = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("first"), (F.col("start") + r["last"]).alias("last")))
    return stored(hits.groupBy("row").agg(F.flatten(F.collect_list(span)).alias("spans")), "repeated_spans")


def without_repeats(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text", most_together: int = MOST_TOGETHER
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` after removing all repeated strings of ``length`` bytes.

    Texts are taken as UTF-8; ``kept`` is binary, since a cut may fall inside a
    character.  A byte goes if a string that covers it also begins anywhere else, in
    the same document too; all strings are judged on the input.  Null counts as
    empty, texts shorter than ``length`` stay whole, and repeated rows are copies of
    each other like any documents, null ids included.  An anchor with more than
    ``most_together`` different stretches is compared on many machines, with the
    same result.
    """
    numbered = docs.select(F.col(id_col).alias("doc_id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("content"))
    texts = stored(numbered.withColumn("row", F.monotonically_increasing_id()), "texts")
    found = repeated_spans(texts.select("row", "content"), length, most_together)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content"):
            rows = []
            for content, repeats in zip(batch["content"].to_pylist(), batch["spans"].to_pylist()):
                steps = np.zeros(len(content) + 1, np.int64)
                for span in repeats or []:
                    steps[span["first"]] += 1
                    steps[span["last"] + length] -= 1
                gone = np.cumsum(steps[:-1]) > 0
                begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(content), int(gone.sum()), begins, np.frombuffer(content, np.uint8)[~gone].tobytes()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [batch["doc_id"], *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = dict(texts.dtypes)["doc_id"]
    marked = texts.join(found, "row", "left").select("doc_id", "content", "spans")
    return marked.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
