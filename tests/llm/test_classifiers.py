"""Language and toxicity: exact parts against brute force, the whole by held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridrisk.llm import jobs
from gridrisk.llm.language_id import identify_languages, learn_dictionaries
from gridrisk.llm.toxicity import index_examples, learn_examples, score_toxicity, tf_idf


def test_languages_of_held_out_documents(spark, sf001):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = jobs.document_languages(spark, sf001).collect()
    assert len(rows) == len(lang) and all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held_out) >= 0.98 * len(held_out)
    assert sum(r.rejected for r in rows) <= 0.01 * len(rows)


def test_languages_of_odd_texts(spark, documents, odd_texts):
    english, german = "the house and the garden of the king ", "das Haus und der Garten des Königs "
    taught = spark.createDataFrame([(k, english * 5, "en") for k in range(9)] + [(k, german * 5, "de") for k in range(5)] + [(99, None, "fr"), (98, "x", None)],
                                   "doc_id long, text string, lang string")
    dictionaries = learn_dictionaries(taught)
    assert list(dictionaries) == ["en", "de"]
    docs = documents([*odd_texts, german, english * 9, (english * 30 + german * 30)[100:-100]]).withColumnRenamed("keep_id", "lang_score")
    found = {r.doc_id: r for r in identify_languages(docs, dictionaries).collect()}
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 15}
    assert all(found[k].lang_rejected for k in (0, 1, 2, 15))
    n = len(odd_texts)
    assert (found[n].lang_pred, found[n + 1].lang_pred) == ("de", "en") and not found[n + 1].lang_rejected
    assert found[n].source == "made-up"
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}
    assert identify_languages(docs.limit(0), dictionaries).count() == 0


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(4)
    idf = rng.uniform(0.5, 5, 30)
    rows = [(k, bool(rng.random() < 0.3), {int(t): int(rng.integers(1, 5)) for t in rng.choice(30, rng.integers(0, 6), False)}) for k in range(900)]
    index = index_examples(pa.array([f"t{k}" for k in range(29)]), idf, rows, {True: 300, False: 600})
    place = {d: k for k, d in enumerate(index.doc_ids)}
    dense = np.zeros((len(index.doc_ids), 30))
    for doc_id, _, counts in rows:
        if counts:
            ids, weights = tf_idf(counts, idf)
            dense[place[doc_id], ids] = weights
    for _, _, counts in rows[:200]:
        if counts:
            ids, weights = tf_idf(counts, idf)
            query = np.zeros(30)
            query[ids] = weights
            cosines = dense @ query
            best, found = index.nearest(ids, weights, 7)
            assert np.allclose(found, np.sort(cosines)[::-1][:7]) and np.allclose(cosines[best], found)


def test_toxicity_of_held_out_documents(spark, sf001):
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = jobs.document_toxicity(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    held_out = [(r.predicted, toxic[r.doc_id]) for r in rows if r.held_out and toxic.get(r.doc_id) is not None]
    hits = held_out.count((1, 1))
    assert hits >= 0.7 * sum(t for _, t in held_out) and hits >= 0.9 * sum(p for p, _ in held_out)


def test_toxicity_of_odd_texts_and_without_examples(spark, documents, odd_texts):
    texts = [*odd_texts, *["you idiot"] * 12, *["good morning to you"] * 30]
    docs, n = documents(texts), len(odd_texts)
    labels = spark.createDataFrame([(k, int(k < n + 12), "x") for k in range(n, len(texts))] + [(n, 0, "x"), (None, 1, "x"), (3, None, "x"), (9999, 1, "x")],
                                   "doc_id long, toxic int, text string")
    examples = learn_examples(docs, labels)
    found = {r.doc_id: r for r in score_toxicity(docs, examples).collect()}
    assert found[n].score > 0.7 > 0.3 > found[n + 12].score and found[n].evidence[0].toxic
    assert all(0 <= found[k].score <= 1 for k in range(n)) and found[0].evidence == []
    nothing = learn_examples(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, nothing).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), examples).count() == 0
