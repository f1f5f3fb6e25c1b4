"""Near-identical lines, found by an edit-distance join on segments.

Two lines that are at most ``max_edits`` edits apart agree in one of the
``max_edits + 1`` segments that the shorter one is cut into, at nearly the same
place.  So every line files its own segments, and looks up those substrings that
could be a segment of a line of its length or slightly less.  Lines that meet are
verified by a bit-parallel edit distance that follows a narrow band around the
diagonal.  Linked lines form classes, and the first line of each class stays.
Short lines are classed by equality alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.operators.components import connected_components
from gridrisk.sources.store import discard, stored


#: Lines that one task compares with each other at most, about, times two.
CHUNK = 1000


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` by at most ``edits`` insertions, deletions and replacements.

    Bit ``k`` of ``reached[e]``: after ``i`` characters of ``b``, the first ``i - edits + k``
    of ``a`` are matched with ``e`` edits.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    band, places = (1 << 2 * edits + 1) - 1, {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k + edits
    reached = [((1 << e + 1) - 1) << edits & band for e in range(edits + 1)]
    for i, c in enumerate(b):
        equal = places.get(c, 0) >> i & band
        ahead = [reached[0] & equal]
        for e in range(1, edits + 1):
            ahead.append((reached[e] & equal | reached[e - 1] | reached[e - 1] >> 1 | ahead[e - 1] << 1) & band)
        reached = ahead
        if not reached[edits]:
            return False
    return bool(reached[edits] >> len(a) - len(b) + edits & 1)


class BucketLines:
    """Lines that met, in classes.  An edit changes at most two counts of characters, which rules out most pairs."""

    KINDS = 32

    def __init__(self, edits: int):
        self.edits, self.rows = edits, []
        self.counts, self.own = np.zeros((16, self.KINDS), np.int16), np.zeros(16, np.int64)

    def add(self, node: int, line: str) -> list[int]:
        """Take a line in, and return one line within the distance for each class that it joins."""
        n, found = len(self.rows), []
        if n == len(self.own):
            self.counts, self.own = np.concatenate([self.counts, self.counts]), np.concatenate([self.own, self.own])
        # Counts of very long lines may wrap around; differences of near lines stay right.
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32) % self.KINDS
        self.counts[n] = np.bincount(codes, minlength=self.KINDS).astype(np.int16)
        self.own[n] = n
        near = np.flatnonzero(np.abs(self.counts[:n] - self.counts[n]).sum(axis=1) <= 2 * self.edits)
        while len(near):
            other, text = self.rows[near[0]]
            if within_edits(text, line, self.edits):
                found.append(other)
                joined = self.own[near[0]]
                near = near[self.own[near] != joined]
                self.own[: n + 1][self.own[: n + 1] == joined] = n
            else:
                near = near[1:]
        self.rows.append((node, line))
        return found


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and size of each segment of a line of this length."""
    cuts = [length * k // (edits + 1) for k in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def segment_keys(line: str, edits: int) -> tuple[list[int], set[int]]:
    """Keys of the line's own segments, and of the substrings to look up among segments of lines not longer than it.

    Of two lines within the distance, the first segment that the edits leave whole has
    fewer edits before it than its number, and no more edits behind it than segments.
    Both bound how far it can have moved, so few places are looked up.
    """
    text, digest, n = line.encode("utf-32-le"), xxhash.xxh64_intdigest, len(line)
    key = lambda at, size, length, number: digest(text[4 * at : 4 * (at + size)], length * 16 + number) - (1 << 63)
    own = [key(at, size, n, number) for number, (at, size) in enumerate(segments(n, edits))]
    sought = set()
    for longer in range(min(edits, n - edits - 1) + 1):
        for number, (start, size) in enumerate(segments(n - longer, edits)):
            behind = edits - number
            for at in range(max(0, start - number, start + longer - behind), min(n - size, start + number, start + longer + behind) + 1):
                sought.add(key(at, size, n - longer, number))
    return own, sought.difference(own)


def meeting_lines(lines: DataFrame, edits: int, chunk: int = CHUNK) -> DataFrame:
    """``bucket, node, line``: lines (``node, line``) of which one holds a segment of another meet in a bucket.

    Keys that the same lines share make one bucket.  The lines of a frequent key are
    dealt into chunks, and each two chunks meet in a bucket of their own, so that no
    pair is lost and no bucket grows with the table.  Text is added at the end, to
    those lines that meet.
    """

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                keys = [[*own, *sought] for own, sought in (segment_keys(line, edits) for line in part["line"].to_pylist())]
                yield pa.RecordBatch.from_arrays([part["node"], pa.array(keys, pa.list_(pa.int64()))], names=["node", "keys"])

    filed = stored(lines.mapInArrow(file, "node long, keys array<long>"), "segments")
    # A line's own segments come first among its keys.
    every = filed.select("node", F.posexplode("keys").alias("at", "key"))
    found = every.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("at")).where((F.col("n") > 1) & (F.col("at") <= edits))
    found = stored(found.select("key"), "shared_keys")
    shared = stored(every.select("node", "key").join(found, "key"), "shared_segments")
    discard(filed)
    members = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("least")]
    groups = shared.groupBy("key").agg(*members).groupBy("n", "members", "least").agg(F.min("key").alias("key"))
    chunks = F.when(F.col("n") > 2 * chunk, F.ceil(F.col("n") / chunk)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.xxhash64("key", F.least(own, k), F.greatest(own, k)))
    buckets = stored(shared.join(groups.select("key", chunks.alias("chunks")), "key").select("node", F.explode(meets).alias("bucket")), "line_buckets")
    return buckets.join(lines, "node").select("bucket", "node", "line")


def line_links(lines: DataFrame, edits: int) -> DataFrame:
    """Links ``a, b`` that join all different lines (``node, line``) within the edit distance, directly or in steps."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, known = None, BucketLines(edits)
        for batch in batches:
            links = []
            for row_bucket, node, line in zip(*(batch[c].to_pylist() for c in ("bucket", "node", "line"))):
                if row_bucket != bucket:
                    bucket, known = row_bucket, BucketLines(edits)
                links += [(near, node) for near in known.add(node, line)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    met = meeting_lines(lines, edits).repartition("bucket").sortWithinPartitions("bucket", "node")
    return met.mapInArrow(verify, "a long, b long")


def without_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_lines, n_removed, line_classes, text``: documents without lines that occur before.

    Of each class of lines the first stays, by document id and place.  ``line_classes``
    names the class of each line.  A line of fewer than ``min_chars`` characters is
    in one class with its exact copies only, since a few edits turn any short line
    into any other; a short line of white space lays out the text, belongs to no
    class (null) and always stays.  A null text has no lines and stays null.
    Documents that share an id and rows without id are told apart by an order that
    Spark chooses.
    """
    texts = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("row", F.monotonically_increasing_id()), "line_texts")
    every = texts.select("doc_id", "row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    long = F.length("line") >= min_chars
    told = every.where(long | F.col("line").rlike(r"(?U)\S"))
    digest = F.unhex(F.sha2("line", 256))
    different = told.groupBy(digest.alias("digest")).agg(F.first("line").alias("line"))
    different = stored(different.withColumn("node", F.monotonically_increasing_id()), "different_lines")
    linked = connected_components(line_links(different.where(long).select("node", "line"), max_edits))
    classes = different.join(linked, "node", "left").select("digest", F.coalesce("component", "node").alias("class"))
    placed = stored(told.select("doc_id", "row", "place", digest.alias("digest")).join(classes, "digest").drop("digest"), "placed_lines")
    discard(different)
    first = placed.groupBy("class").agg(F.min(F.struct("doc_id", "row", "place")).alias("first"))
    decided = placed.join(first, "class").select(
        "row", F.struct("place", "class", (F.struct("doc_id", "row", "place") != F.col("first")).alias("repeated")).alias("at")
    )
    of_row = decided.groupBy("row").agg(F.collect_list("at").alias("at"))
    lines = F.split("text", "\n")
    known = F.map_from_entries(F.transform("at", lambda x: F.struct(x["place"], x["class"])))
    gone = F.transform(F.filter("at", lambda x: x["repeated"]), lambda x: x["place"])
    return texts.join(of_row, "row", "left").withColumn("at", F.coalesce("at", F.array().cast(of_row.schema["at"].dataType))).select(
        "doc_id",
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.size(gone).alias("n_removed"),
        F.transform(lines, lambda line, k: F.try_element_at(known, k)).alias("line_classes"),
        F.array_join(F.filter(lines, lambda line, k: ~F.array_contains(gone, k)), "\n").alias("text"),
    )
