"""Benchmark items that leaked into documents, found by latent semantic retrieval.

Documents are read as passages of 64 words that overlap by half.  Passages and
items are TF-IDF vectors over the benchmark's words.  A randomised singular value
decomposition of all passages, computed in one pass over the cluster, gives a
space of few dimensions in which they are compared: a passage is a candidate for
an item if their cosine is high enough and it carries enough of the item's weight.
No passage carries enough of a long item, so such items are searched for in parts
of a passage's size.  Candidates are then checked word by word against the whole
item: the longest common subsequence must hold most of the item's weight, and also
most of its answer's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.texts import binary_rows, slices, spans, word_codes
from gridrisk.sources.store import stored

#: Words in half a passage.
HALF = 32

#: A benchmark is sent to every task, so its size is checked.
MAX_BENCHMARK_CHARS = 50_000_000


@dataclass
class Items:
    """Benchmark items as numbers of words."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: pa.Array


def coded_words(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words by number in the vocabulary (-1: not in it), end to end, and each text's first position."""
    edges, codes, words = word_codes(texts)
    numbers = np.asarray(pc.fill_null(pc.index_in(words, value_set=vocabulary), -1), np.int32)
    real = np.asarray(pc.not_equal(words, "")).astype(bool)[codes]
    return numbers[codes[real]], np.concatenate([[0], np.cumsum(real)])[edges]


def read_items(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> Items:
    size = benchmark.agg(F.sum(F.length(text_col))).first()[0] or 0
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; search for at most {MAX_BENCHMARK_CHARS} at a time")
    answer = F.col(answer_col) if answer_col else F.regexp_extract(F.rtrim(F.col(text_col)), r"([^.!?\n]+)[.!?]*$", 1)
    rows = benchmark.select(F.col(id_col), F.col(text_col), answer).distinct().collect()
    texts, answers = (pa.array([r[k] for r in rows], pa.string()) for k in (1, 2))
    words = pc.unique(pa.concat_arrays([word_codes(t)[2] for t in (texts, answers)]))
    vocabulary = words.filter(pc.not_equal(words, ""))
    cut = [np.split(ids, edges[1:-1]) if len(rows) else [] for ids, edges in (coded_words(t, vocabulary) for t in (texts, answers))]
    kept = [k for k in range(len(rows)) if len(cut[0][k])]
    return Items([rows[k][0] for k in kept], [cut[0][k] for k in kept], [cut[1][k] for k in kept], vocabulary)


def parts_of(item: np.ndarray) -> list[np.ndarray]:
    """An item's words in runs of a passage's size that overlap by half; a short item is one run."""
    return [item[k : k + 2 * HALF] for k in range(0, max(1, len(item) - HALF), HALF)]


def passages(ids: np.ndarray, edges: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Telling words of documents by half passage: words, their halves, each half's document, and its first word."""
    halves = np.maximum(1, -(-np.diff(edges) // HALF))
    first = np.cumsum(halves) - halves
    doc = np.repeat(np.arange(len(halves)), halves)
    start = (np.arange(len(doc)) - first[doc]) * HALF
    place = np.arange(len(ids)) - np.repeat(edges[:-1], np.diff(edges))
    half = np.repeat(first, np.diff(edges)) + place // HALF
    known = telling[ids]  # the last entry is for words that aren't the benchmark's
    return ids[known], half[known], doc, start


def sums(vectors: np.ndarray, words: np.ndarray, half: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The summed vectors of each passage: a half and the next one of the same document."""
    total = np.zeros((len(doc) + 1, vectors.shape[1]), np.float32)
    if len(words):
        begins = np.flatnonzero(np.diff(half, prepend=-1))
        total[half[begins]] = np.add.reduceat(vectors[words], begins, axis=0)
    follows = np.append(doc[1:] == doc[:-1], False)
    total[:-1][follows] += total[1:][follows]
    return total[:-1]


def batches_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in slices(batches, "words", 2 << 20):
        edges = np.asarray(pc.fill_null(pc.binary_length(batch["words"]), 0), np.int64).cumsum() // 4
        yield batch, np.frombuffer(b"".join(batch["words"].to_pylist()), np.int32), np.concatenate([[0], edges])


def latent_space(
    words: DataFrame, size: int, items: list[np.ndarray], dimensions: int, max_share: float, seed: int = 3
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's IDF over all passages, whether it is telling, and its place along their leading singular vectors.

    Words in more than ``max_share`` of the passages tell nothing and have no place,
    unless they are among the eight rarest of an item.

    With A the TF-IDF matrix of all passages and R random columns, one pass sums
    A'AR; the vectors follow from it by the Nyström formula.
    """

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, every = np.zeros(size + 1, np.int64), np.append(np.ones(size, bool), False)
        for _, ids, edges in batches_of(batches):
            known, half, doc, _ = passages(ids, edges, every)
            found[:size] += np.bincount(np.unique(half * size + known) % size, minlength=size)
            found[size] += len(doc)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(found)], names=["word", "n"])

    counted = np.zeros(size + 1)
    for r in words.mapInArrow(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counted[r.word] = r.n
    idf = np.log((1 + counted[size]) / (1 + counted[:size])).astype(np.float32)
    telling = np.append(counted[:size] <= max_share * counted[size], False)
    for item in items:
        own = np.unique(item)
        telling[own[np.argsort(counted[own], kind="stable")[:8]]] = True
    dimensions = min(dimensions, size)
    random = np.random.default_rng(seed).standard_normal((size, dimensions)) * telling[:size, None]
    columns = [f"y{k}" for k in range(dimensions)]

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted, found = (idf[:, None] * random).astype(np.float32), np.zeros((size, dimensions))
        for _, ids, edges in batches_of(batches):
            known, half, doc, _ = passages(ids, edges, telling)
            if not len(known):
                continue
            places = sums(weighted, known, half, doc)
            # A half belongs to the passage that begins with it and to the one before.
            places[1:][doc[1:] == doc[:-1]] += places[:-1].copy()[doc[1:] == doc[:-1]]
            order = np.argsort(known, kind="stable")
            begins = np.flatnonzero(np.diff(known[order], prepend=-1))
            found[known[order][begins]] += np.add.reduceat(places[half[order]], begins, axis=0)
        found *= idf[:, None]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *(pa.array(c) for c in found.T)], names=["word", *columns])

    product = np.zeros((size, dimensions))
    schema = "word long, " + ", ".join(f"{c} double" for c in columns)
    for r in words.mapInArrow(sketch, schema).groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).collect():
        product[r.word] = r[1:]
    core = random.T @ product
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max(initial=0) * 1e-9
    basis = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)[0]
    return idf, telling, basis.astype(np.float32)


def common_weight(item: np.ndarray, words: np.ndarray, weight: np.ndarray) -> float:
    """The share of an item's weight in its heaviest common subsequence with ``words``."""
    best = np.zeros(len(words) + 1)
    for word, w in zip(item.tolist(), weight[item].tolist()):
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + w * (words == word)))
    return float(best[-1] / max(weight[item].sum(), 1e-9))


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    dimensions: int = 256,
    max_share: float = 0.002,
    min_cosine: float = 0.3,
    min_carried: float = 0.5,
    min_common: float = 0.7,
    min_answer: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
) -> DataFrame:
    """Pairs ``doc_id, item_id, cosine, common, answer`` of documents and items they hold, reworded or not.

    ``common`` and ``answer`` are the shares of the item's and its answer's weight
    found in order in the document.  Without ``answer_col``, an item's last sentence
    is its answer.  Null and empty texts match nothing, on either side; a pair is
    reported once, with its best match, for every time its document's row occurs.
    """
    items = read_items(benchmark, item_id_col, item_text_col, answer_col)
    vocabulary, size = items.vocabulary, len(items.vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, edges = coded_words(batch["text"], vocabulary)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], binary_rows(ids, edges)], names=["doc_id", "words"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    words = stored(texts.mapInArrow(encode, "doc_id long, words binary"), "benchmark_words")
    cut = [parts_of(w) for w in items.words]
    parts, item_of = [p for own in cut for p in own], np.repeat(np.arange(len(cut)), [len(own) for own in cut])
    idf, telling, basis = latent_space(words, size, parts, dimensions, max_share) if size else (np.empty(0), np.zeros(1, bool), np.empty((0, 0)))
    places = idf[:, None] * basis
    targets = np.array([places[w].sum(axis=0) for w in parts]).reshape(len(parts), basis.shape[1])
    lengths = np.sqrt((targets**2).sum(axis=1)) + 1e-9
    weight = idf.astype(float) + 1e-3
    needed = max(1, min((-(-2 * int(telling[np.unique(w)].sum()) // 5) for w in parts), default=1))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, edges in batches_of(batches):
            if not len(ids) or not len(items.ids):
                continue
            known, half, doc, start = passages(ids, edges, telling)
            # Passages with fewer telling words than any part needs are left out early.
            begin, end = np.searchsorted(half, np.arange(len(doc))), np.searchsorted(half, np.arange(len(doc)) + 1)
            end[:-1] = np.where(doc[1:] == doc[:-1], end[1:], end[:-1])
            rich = np.flatnonzero(end - begin >= needed)
            if not len(rich):
                continue
            held = (end - begin)[rich]
            vectors = np.add.reduceat(places[known[spans(begin[rich], held)]], np.cumsum(held) - held, axis=0)
            doc, start = doc[rich], start[rich]
            products = vectors @ (targets / lengths[:, None]).T
            norms = np.sqrt((vectors**2).sum(axis=1)) + 1e-9
            at, part = np.nonzero((products > min_carried * lengths) & (products > min_cosine * norms[:, None]))
            found: dict = {}
            reached: dict = {}
            for p, j in zip(at.tolist(), part.tolist()):
                k = int(item_of[j])
                first, last, margin = edges[doc[p]], edges[doc[p] + 1], len(items.words[k])
                begin = first + start[p]
                # The parts of one copy are found side by side; one look takes in all that begin within an item's length.
                if begin <= reached.get((doc[p], k), -1):
                    continue
                ahead = margin if margin > 2 * HALF else 0
                reached[doc[p], k] = begin + ahead
                near = ids[max(first, begin - margin) : min(last, begin + ahead + 2 * HALF + margin)]
                common = common_weight(items.words[k], near, weight)
                if common >= min_common and common > found.get((doc[p], k), (0, 0))[1]:
                    answer = common_weight(items.answers[k], near, weight) if len(items.answers[k]) else 1.0
                    if answer >= min_answer:
                        found[doc[p], k] = (float(products[p, j] / norms[p]), common, answer)
            rows = [batch["doc_id"].take(pa.array([d for d, _ in found], pa.int64())), pa.array([items.ids[k] for _, k in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([*rows, *(pa.array([f[j] for f in found.values()], pa.float64()) for j in range(3))],
                                             names=["doc_id", "item_id", "cosine", "common", "answer"])

    return words.mapInArrow(search, "doc_id long, item_id long, cosine double, common double, answer double")
