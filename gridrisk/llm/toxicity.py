"""Toxicity of a text, voted by the labelled examples that are nearest to it.

Documents are TF-IDF vectors over the word stems that tell toxic from other
examples.  Examples lie in an inverted index
whose postings are cut into blocks; each block knows its largest weight for every
term.  That bounds the cosine of all its examples, so a search visits blocks from
the highest bound down and stops when no other block can hold a nearer example.
The nearest examples are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.sampling import labelled_sample
from gridrisk.llm.texts import slices, word_codes
from gridrisk.sources.store import stored

STEM = 5
BLOCK = 64


def stems(words: pa.Array) -> pa.Array:
    """The terms of words: their first letters, which serve as a stem in any language."""
    return pc.utf8_slice_codeunits(words, 0, STEM)


def term_lists(texts: pa.Array, terms: pa.Array) -> Iterator[dict[int, int]]:
    """How often each of ``terms`` (by number) occurs in each text.

    The number after the last term counts the words that hold none, rounded down to
    a power of two.  A text without any term gives an empty list.
    """
    edges, codes, words = word_codes(texts)
    found = np.asarray(pc.fill_null(pc.index_in(stems(words), value_set=terms), -1))[codes]
    hits = np.flatnonzero(found >= 0)
    bounds = np.searchsorted(hits, edges)
    for first, last, size in zip(bounds[:-1], bounds[1:], np.diff(edges).tolist()):
        counts = Counter(found[hits[first:last]].tolist())
        if counts and size > last - first:
            counts[len(terms)] = 1 << (size - int(last - first)).bit_length() - 1
        yield counts


@dataclass
class Examples:
    """Labelled examples in an inverted index with the largest weights of each block."""

    terms: pa.Array
    idf: np.ndarray
    doc_ids: list
    toxic: np.ndarray
    stands: np.ndarray  # labelled documents that each example stands for
    starts: np.ndarray  # of each (term, block) in the postings
    example: np.ndarray
    weight: np.ndarray
    block_max: np.ndarray  # by term and block
    prior: float  # toxic share of all examples
    bare_rate: float  # toxic share of the examples that have no term

    def nearest(self, ids: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples and their cosines, nearest first; ties go to the first found."""
        blocks = self.block_max.shape[1]
        bounds = weights @ self.block_max[ids]
        best, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == k and bounds[block] <= cosines[-1] + 1e-12:
                break
            sums = np.zeros(BLOCK)
            for cell, weight in zip((ids * blocks + block).tolist(), weights.tolist()):
                first, last = self.starts[cell], self.starts[cell + 1]
                if first < last:
                    sums[self.example[first:last] - block * BLOCK] += weight * self.weight[first:last]
            hits = np.flatnonzero(sums)
            best, cosines = np.concatenate([best, hits + block * BLOCK]), np.concatenate([cosines, sums[hits]])
            order = np.lexsort((best, -cosines.round(9)))[:k]
            best, cosines = best[order], cosines[order]
        return best, cosines


def tf_idf(counts: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's terms and their weights, scaled to length one."""
    ids = np.array(sorted(counts), np.int64)
    weights = (1 + np.log([counts[t] for t in ids.tolist()])) * idf[ids]
    return ids, weights / np.sqrt((weights**2).sum())


def index_examples(terms: pa.Array, idf: np.ndarray, rows: list[tuple], shares: dict[bool, int]) -> Examples:
    """Index (doc_id, toxic, term counts) rows; ``shares`` tells how many labelled documents each label has."""
    drawn = Counter(toxic for _, toxic, _ in rows)
    stands = {toxic: shares[toxic] / n for toxic, n in drawn.items()}

    def rate(of: list[tuple]) -> float:
        total = sum(stands[r[1]] for r in of)
        return sum(stands[True] for r in of if r[1]) / total if total else 0.0

    # Examples with the same terms share blocks, which keeps the blocks' bounds low.
    held = sorted((r for r in rows if r[2]), key=lambda r: (sorted(r[2]), sorted(r[2].items()), str(r[0])))
    toxic = np.array([r[1] for r in held], bool)
    vectors = [tf_idf(r[2], idf) for r in held]
    blocks = max(1, -(-len(held) // BLOCK))
    term = np.concatenate([np.empty(0, np.int64), *[v[0] for v in vectors]])
    weight = np.concatenate([np.empty(0), *[v[1] for v in vectors]])
    example = np.repeat(np.arange(len(held)), [len(v[0]) for v in vectors])
    order = np.argsort(term * blocks + example // BLOCK, kind="stable")
    term, weight, example = term[order], weight[order], example[order]
    cell, cells = term * blocks + example // BLOCK, len(idf) * blocks
    block_max = np.zeros(cells)
    np.maximum.at(block_max, cell, weight)
    return Examples(
        terms, idf, [r[0] for r in held], toxic, np.array([stands[r[1]] for r in held]), np.searchsorted(cell, np.arange(cells + 1)),
        example, weight, block_max.reshape(len(idf), blocks), rate(rows), rate([r for r in rows if not r[2]]),
    )


def vote(examples: Examples, counts: dict[int, int], neighbours: int) -> tuple[float, list[dict]]:
    """The score of a text with these terms, and the nearest examples."""
    if not counts:
        return examples.bare_rate, []
    best, cosines = examples.nearest(*tf_idf(counts, examples.idf), neighbours)
    toxic = examples.toxic[best]
    votes = examples.stands[best] / (1.05 - np.minimum(cosines, 1))
    score = (votes[toxic].sum() + examples.prior) / (votes.sum() + 1)
    return float(score), [
        {"doc_id": examples.doc_ids[b], "cosine": float(c), "toxic": bool(x)} for b, c, x in zip(best[:5].tolist(), cosines, toxic)
    ]


def learn_examples(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 4000,
    max_terms: int = 2000,
    min_docs: int = 5,
    min_chi2: float = 20.0,
    min_ratio: float = 5.0,
    other_weight: float = 1.0,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Examples:
    """Index up to about ``examples_per_label`` labelled documents of each label.

    Terms are the ``max_terms`` that differ most between the labels by the
    chi-squared statistic, among those in at least ``min_docs`` examples and at least
    ``min_ratio`` times as common under one label as under the other.  All other
    words of a text count as one more term of weight ``other_weight``, so that a
    telling word weighs less in a long text.  Rows
    without label, and labels without document, teach nothing; a document with
    several labels counts as toxic if one of them says so.
    """
    known = labels.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).alias("toxic"))
    drawn, shares = labelled_sample(known.where("doc_id is not null"), "toxic", "doc_id", examples_per_label)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # The sample is bounded by its settings, so it can be sent to every task.
    sample = stored(texts.join(F.broadcast(drawn), "doc_id"), "toxicity_examples")

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            edges, codes, words = word_codes(batch["text"])
            toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False) == 1, np.diff(edges))
            doc = np.repeat(np.arange(len(batch)), np.diff(edges))
            coded = stems(words).dictionary_encode()
            once = np.unique(np.stack([np.asarray(coded.indices)[codes], doc, toxic]), axis=1)
            size = len(coded.dictionary)
            with_term, in_toxic = np.bincount(once[0], minlength=size), np.bincount(once[0], once[2], size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(with_term), pa.array(in_toxic)], names=["term", "n", "t"])

    size = sample.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0)).alias("toxic")).first()
    n, t = F.col("n"), F.col("t")
    every, toxic = F.lit(float(size["all"])), F.lit(float(size["toxic"]))
    chi2 = every * F.pow(t * every - n * toxic, F.lit(2)) / (n * (every - n) * toxic * (every - toxic))
    ratio = (t + 0.5) / (toxic + 1) / ((n - t + 0.5) / (every - toxic + 1))
    chosen = (
        sample.mapInArrow(count_terms, "term string, n long, t long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
        .where((n >= min_docs) & (n < every) & F.lit(0 < size["toxic"] < size["all"]) & (F.length("term") > 1))
        .where((ratio >= min_ratio) | (ratio <= 1 / min_ratio)).withColumn("chi2", chi2).where(F.col("chi2") >= min_chi2)
        .orderBy(F.desc("chi2"), "term").limit(max_terms).collect()
    )
    terms = pa.array([r.term for r in chosen], pa.string())

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            held = list(term_lists(batch["text"], terms))
            columns = [batch["doc_id"], batch["toxic"].cast(pa.int32()), *(pa.array(x, pa.list_(pa.int32())) for x in ([list(h) for h in held], [list(h.values()) for h in held]))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxic", "terms", "counts"])

    kind = dict(sample.dtypes)["doc_id"]
    rows = sample.mapInArrow(vectors, f"doc_id {kind}, toxic int, terms array<int>, counts array<int>").collect()
    idf = np.append(np.log((1 + size["all"]) / np.array([r.n for r in chosen])), other_weight)
    return index_examples(terms, idf, [(r.doc_id, r.toxic == 1, dict(zip(r.terms, r.counts))) for r in rows], {k == 1: n for k, n in shares.items()})


def score_toxicity(docs: DataFrame, examples: Examples, neighbours: int = 11, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, evidence``: the chance that a text is toxic, and the examples that say so.

    Each of the nearest examples votes with the inverse of its distance, weighted
    by how many labelled documents it stands for; one vote at the overall rate
    steadies texts with few or far neighbours.  Texts without any telling term, null
    and empty ones included, get the rate of such examples and no evidence.
    Repeated rows are scored alike.  Evidence holds the nearest five examples.
    """
    kind = dict(docs.select(F.col(id_col).alias("doc_id")).dtypes)["doc_id"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}  # texts with the same terms get the same votes
        for batch in slices(batches):
            found = []
            for counts in term_lists(batch["text"], examples.terms):
                key = frozenset(counts.items())
                if key not in known:
                    known[key] = vote(examples, counts, neighbours)
                found.append(known[key])
            evidence = pa.struct([("doc_id", batch.schema.field("doc_id").type), ("cosine", pa.float64()), ("toxic", pa.bool_())])
            columns = [batch["doc_id"], pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(evidence))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "evidence"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, f"doc_id {kind}, score double, evidence array<struct<doc_id: {kind}, cosine: double, toxic: boolean>>")
