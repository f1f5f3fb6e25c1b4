"""Phrases whose words occur together more often than chance, by growing frequent phrases.

An occurrence relation lists where phrases begin, in order, with a gap between
pieces of text.  Two occurrences at neighbouring places overlap in all but their
outer words, so a merge-join of the relation with itself by adjacent places gives
the occurrences of phrases that are a word longer.  These are grouped and counted
over all texts.  The frequent groups then pass a semi-join filter, and the shorter
relation that is left is stored for the next length.

The filter is a bitmap of fixed size at most, which every task gets.  It keeps all
occurrences of frequent phrases and, by chance, a few others.  Those are counted as
well and never reported, so the filter changes the work and not the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.storage import small_partitions
from gridrisk.llm.texts import slices
from gridrisk.sources.store import discard, stored

#: What each byte is: 0 part of a word, 1 blank, 2 the end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: The largest bitmap of frequent phrases, in bits.
MOST_BITS = 1 << 26
OCCURRENCES = "places array<int>, phrases array<long>"
#: Rows of occurrences in a file; each holds those of a slice of texts.
ROWS_A_FILE = 12


def words_in_order(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of the texts: places in order, with a gap between pieces, codes, and the different words coded."""
    data = LOWER[np.frombuffer("\n".join(t or "" for t in texts).encode(), np.uint8)]
    kinds = KINDS[data]
    inside = np.concatenate([[False], kinds == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    places = np.arange(len(starts), dtype=np.int32) + np.cumsum(np.diff(piece, prepend=piece[:1]) > 0, dtype=np.int32)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = pa.py_buffer(data[kinds == 0].tobytes())
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
    return places, np.asarray(words.indices), words.dictionary


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of the phrase that begins with the phrase ``left`` and ends with ``right``, a word further."""
    found = (left.view(np.uint64) * MIX[0] ^ right.view(np.uint64)) * MIX[1]
    found = (found ^ found >> np.uint64(32)) * MIX[0]
    return (found ^ found >> np.uint64(29)).view(np.int64)


def neighbours(places: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge-join of occurrences by adjacent places: place, first phrase and second phrase."""
    next_to = np.flatnonzero(np.diff(places) == 1)
    return places[next_to], phrases[next_to], phrases[next_to + 1]


def by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, pa.Array]]:
    """The words of each slice of texts, one language at a time."""
    for batch in slices(batches):
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            yield lang, *words_in_order(batch["text"].filter(pc.equal(langs.indices, code)).to_pylist())


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each word occurs in each language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, codes, words in by_language(batches):
            n = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), words.cast(pa.string()), pa.array(n)], names=["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def phrase_filter(frequent: DataFrame, most_bits: int) -> Callable[[np.ndarray], np.ndarray]:
    """Tells which phrases may be frequent: all that are and, by chance, a few others."""
    bits = min(most_bits, 1 << max(10, (16 * frequent.count()).bit_length()))
    slot = F.col("phrase").bitwiseAND(bits - 1)
    masks = frequent.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(phrase & 63))")).alias("mask")).toArrow()
    bitmap = np.zeros(max(1, bits // 64), np.uint64)
    bitmap[masks["at"].to_numpy()] = masks["mask"].to_numpy().view(np.uint64)

    def may_be_frequent(phrases: np.ndarray) -> np.ndarray:
        at = phrases & (bits - 1)
        return (bitmap[at >> 6] >> (at & 63).view(np.uint64) & np.uint64(1)).astype(bool)

    return may_be_frequent


def occurrence_row(places: np.ndarray, phrases: np.ndarray) -> pa.RecordBatch:
    ends = pa.array([0, len(places)], pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (places.astype(np.int32), phrases)]
    return pa.RecordBatch.from_arrays(lists, names=["places", "phrases"])


def word_occurrences(docs: DataFrame, frequent: Callable) -> DataFrame:
    """Where frequent words occur."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, places, codes, words in by_language(batches):
            # The same numbers as Spark's xxhash64 of language and word.
            seed = xxhash.xxh64_intdigest(lang, 42)
            numbers = np.array([xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()], np.uint64).view(np.int64)
            keep = frequent(numbers)[codes] if len(codes) else np.zeros(0, bool)
            yield occurrence_row(places[keep], numbers[codes[keep]])

    return docs.mapInArrow(find, OCCURRENCES)


def relations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for places, phrases in zip(batch["places"], batch["phrases"]):
            yield np.asarray(places.values), np.asarray(phrases.values)


def longer_occurrences(occurrences: DataFrame, frequent: Callable) -> DataFrame:
    """Where frequent phrases of one more word occur, and the phrases that each ``kind`` of them begins and ends with."""

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relation in relations(batches):
            places, left, right = neighbours(*relation)
            phrases = joined(left, right)
            keep = np.flatnonzero(frequent(phrases))
            kinds, at = np.unique(phrases[keep], return_index=True)
            parts = pa.StructArray.from_arrays([pa.array(x) for x in (kinds, left[keep][at], right[keep][at])], ["phrase", "first", "last"])
            row = occurrence_row(places[keep], phrases[keep])
            yield row.append_column("kinds", pa.ListArray.from_arrays(pa.array([0, len(kinds)], pa.int32()), parts))

    return occurrences.mapInArrow(extend, f"{OCCURRENCES}, kinds array<struct<phrase: long, first: long, last: long>>")


def longer_counts(occurrences: DataFrame, min_count: int) -> DataFrame:
    """``phrase, a``: frequent phrases of one more word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relation in relations(batches):
            _, left, right = neighbours(*relation)
            phrases, n = np.unique(joined(left, right), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(phrases), pa.array(n.astype(np.int64))], names=["phrase", "n"])

    counted = occurrences.mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("a"))
    return counted.where(F.col("a") >= min_count)


def with_parts(counted: DataFrame, longer: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add to frequent phrases their text and how often each of their beginnings and ends occurs, from the shorter ones."""
    kinds = longer.select(F.explode("kinds").alias("kind")).select("kind.*").distinct()
    first = shorter.select("lang", F.col("phrase").alias("first"), F.col("text").alias("start"), "begins")
    last = shorter.select(F.col("phrase").alias("last"), F.substring_index("text", " ", -1).alias("word"), "ends")
    return counted.join(kinds, "phrase").join(first, "first").join(last, "last").select(
        "lang", "first", "last", "phrase", F.concat_ws(" ", "start", "word").alias("text"), "a",
        F.concat("begins", F.array("a")).alias("begins"), F.concat("ends", F.array("a")).alias("ends"))


def weakest_cut(words: int) -> F.Column:
    """The cut of a phrase that scores lowest, then the earliest: score, k, l and r."""
    cuts = []
    for k in range(1, words):
        left, right = F.col("begins")[k - 1], F.col("ends")[words - k - 1]
        # Decimals of 38 digits hold the products exactly.
        share = F.expr(f"CAST(1000 AS DECIMAL(38,0)) * a * n DIV (CAST(begins[{k - 1}] AS DECIMAL(38,0)) * ends[{words - k - 1}])")
        cuts.append(F.struct(share.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, absorbed_share: int = 100,
    text_col: str = "text", lang_col: str = "lang", most_bits: int = MOST_BITS,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to ``max_words`` words.

    Texts are lower-cased in A-Z, cut into pieces at ``.,;:!?`` and line ends, and
    into words at blanks.  A phrase lies within a piece; ``a`` counts its occurrences,
    overlapping ones too, and phrases with fewer than ``min_count`` are left out.  ``n``
    counts all words of the language.  Of all cuts into two parts, which occur ``l``
    and ``r`` times, the one with the lowest ``1000 a n / (l r)``, rounded down, gives
    the score.  A phrase is dropped if a longer frequent one that holds it occurs at
    least ``absorbed_share`` per cent as often.  Ties in score go to the more frequent
    phrase, then by bytes.

    Null texts count as empty, and a null language as ``und``.  Repeated rows count
    each time.  Phrases are told apart by 64-bit numbers while they grow.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    vocabulary = stored(word_counts(docs), "words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    words = vocabulary.where(F.col("n") >= min_count).select("lang", F.xxhash64("lang", "word").alias("phrase"), F.col("word").alias("text"), F.col("n").alias("a"))
    levels = [words.withColumn("begins", F.array("a")).withColumn("ends", F.array("a"))]
    occurrences = stored(word_occurrences(docs, phrase_filter(words, most_bits)), "occurrences", ROWS_A_FILE)
    for _ in range(2, max_words + 1):
        with small_partitions(docs.sparkSession, "12m"):
            counted = stored(longer_counts(occurrences, min_count), "phrase_counts")
            longer = stored(longer_occurrences(occurrences, phrase_filter(counted, most_bits)), "occurrences", ROWS_A_FILE)
        discard(occurrences)
        levels.append(stored(with_parts(counted, longer, levels[-1]), "phrases"))
        occurrences = longer
    discard(occurrences)

    scored = []
    for size, level in enumerate(levels[1:], 2):
        # A longer phrase can't be more frequent than those of one more word in between.
        if size < max_words:
            holders = levels[size].select(F.explode(F.array("first", "last")).alias("phrase"), F.col("a").alias("held"))
            level = level.join(holders.groupBy("phrase").agg(F.max("held").alias("held")), "phrase", "left")
            level = level.where(F.col("held").isNull() | (100 * F.col("held") < absorbed_share * F.col("a")))
        scored.append(level.join(totals, "lang").select("lang", "text", "a", "n", weakest_cut(size).alias("cut")))
    every = scored[0]
    for more in scored[1:]:
        every = every.unionByName(more)
    every = every.select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part come first, so no task ranks a whole language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = every.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
