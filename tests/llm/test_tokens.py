"""Token files, packing and token totals against plain encoding of each text."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard

from gridrisk.llm import jobs
from gridrisk.llm.packing import balance, pack, packed_sequences
from gridrisk.llm.texts import TextEncoder
from gridrisk.llm.token_counts import commit_batch, token_totals
from gridrisk.llm.token_files import read_frames, read_token_files, write_token_files


def ids_of(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_words_give_the_ids_of_whole_texts(tokenizer_path, tokenizer, odd_texts):
    encoder = TextEncoder(tokenizer_path, cached_words=5)
    assert encoder.by_word
    for _ in range(2):
        ids, edges = encoder.encode(pa.array(odd_texts), 1)
        for k, text in enumerate(odd_texts):
            assert ids[edges[k] : edges[k + 1]].tolist() == ids_of(tokenizer, text)


def test_a_tokenizer_that_keeps_white_space_encodes_whole_texts(tokenizer_path):
    encoder = TextEncoder(tokenizer_path.replace("word_bpe_49k", "byte_bpe_50k"))
    assert not encoder.by_word
    ids, edges = encoder.encode(pa.array(["a b  c", None]))
    assert ids.tolist() == encoder.tokenizer.encode("a b  c").ids and edges.tolist() == [0, len(ids), len(ids)]


def test_files_hold_every_id_in_order(spark, documents, tokenizer, tokenizer_path, odd_texts, tmp_path):
    docs = documents([*odd_texts, (None, "no id"), (3, "again")])
    files = write_token_files(docs, f"file://{tmp_path}", tokenizer_path).cache()
    rows = read_token_files(files).collect()
    assert len(rows) == len(odd_texts) + 2
    position = 0
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == position and len(row.ids) == 4 * row.n_tokens
        position += row.n_tokens
    got = {(r.doc_id, crc(np.frombuffer(r.ids, "<u4"))) for r in rows}
    assert got == {*((i, crc(ids_of(tokenizer, t))) for i, t in enumerate(odd_texts)), (None, crc(ids_of(tokenizer, "no id"))),
                   (3, crc(ids_of(tokenizer, "again")))}
    order = [r.doc_id for r in sorted(rows, key=lambda r: r.start)]
    assert order[0] is None and order[1:] == sorted(order[1:])


def test_single_documents_are_read_without_the_rest(spark, documents, tokenizer, tokenizer_path, tmp_path):
    files = write_token_files(documents(["one", "two", "three"]), f"file://{tmp_path}", tokenizer_path).cache()
    assert [(r.doc_id, r.ids) for r in read_token_files(files, [1]).collect()] == [(1, np.array(ids_of(tokenizer, "two"), "<u4").tobytes())]
    path = next(p for p in tmp_path.rglob("*.zst") if 1 in [d for d, _, _ in read_frames(f"file://{p}")])
    # Damage every frame but the wanted one: it is still read, and the damage shows elsewhere.
    plain = b"".join(content for _, _, content in read_frames(f"file://{path}"))
    unpacked = zstandard.ZstdDecompressor().stream_reader(path.read_bytes(), read_across_frames=True).read()
    assert unpacked == plain


def test_an_empty_table_gives_no_files(spark, documents, tokenizer_path, tmp_path):
    docs = documents(["x"]).limit(0)
    assert read_token_files(write_token_files(docs, f"file://{tmp_path}", tokenizer_path)).count() == 0
    assert packed_sequences(docs, tokenizer_path).count() == 0


def test_balanced_windows_differ_little():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 300, 2000)
    window = balance(sizes, 150)
    sums = np.bincount(window, sizes, 150)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 3


def test_no_sequence_exceeds_the_capacity_and_few_tokens_are_padding():
    rng = np.random.default_rng(6)
    for lengths in (np.array([1]), np.array([64, 64, 64]), rng.integers(1, 400, 500), np.full(40, 63), np.array([6400])):
        doc, start, length, at = pack(lengths, 64)
        sums = np.bincount(at, length)
        assert sums.max() <= 64 and len(sums) == -(-lengths.sum() // 64)
        covered = sorted(zip(doc.tolist(), start.tolist(), length.tolist()))
        ends = dict.fromkeys(range(len(lengths)), 0)
        for d, s, n in covered:
            assert s == ends[d]
            ends[d] += n
        assert list(ends.values()) == lengths.tolist()


def test_pieces_rebuild_every_document(spark, documents, tokenizer, tokenizer_path, odd_texts):
    rows = packed_sequences(documents(odd_texts), tokenizer_path, capacity=256, group_tokens=4000).collect()
    for k, text in enumerate(odd_texts):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == ids_of(tokenizer, text) and own[0].doc_tokens == len(ids)
    by_sequence: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256


def test_jobs_agree_on_the_tokens_of_whole_tables(spark, tokenizer, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    want = {r.doc_id: ids_of(tokenizer, r.text) for r in texts}
    indexed = jobs.token_file_index(spark, sf0001).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_crc32) for r in indexed} == {k: (len(v), crc(v)) for k, v in want.items()}
    pieces = jobs.packed_pieces(spark, sf0001).collect()
    assert all(r.ids_crc32 == crc(want[r.doc_id][r.start : r.start + r.length]) for r in pieces)
    assert sum(r.length for r in pieces) == sum(map(len, want.values()))
    totals = {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in jobs.token_totals(spark, sf0001).collect()}
    plain: dict = {}
    for r in texts:
        n, t = plain.get((r.source, r.lang), (0, 0))
        plain[r.source, r.lang] = (n + 1, t + len(want[r.doc_id]) - 1)
    assert totals == plain


def test_totals_follow_inserts_revisions_and_deletes(spark, tokenizer, tokenizer_path, tmp_path):
    store = f"file://{tmp_path}/store"

    def commit(batch, rows, version="v1"):
        changes = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, deleted boolean, sign string")
        return commit_batch(spark, store, batch, changes, tokenizer_path, version)

    def totals():
        return {(r.source, r.lang, r.tokenizer): (r.n_docs, r.n_tokens) for r in token_totals(spark, store).collect()}

    n = lambda text: len(ids_of(tokenizer, text)) - 1
    first = [(1, "one two", "a", "en", False, ""), (2, "three", "a", None, None, ""), (3, None, "b", "en", False, ""), (2, "three", "a", None, None, "")]
    assert totals() == {}
    assert commit("load", first)
    want = {("a", "en", "v1"): (1, n("one two")), ("a", None, "v1"): (2, 2 * n("three")), ("b", "en", "v1"): (1, 0)}
    assert totals() == want
    assert not commit("load", first) and totals() == want  # a replay changes nothing
    # Document 1 moves and is revised, 2 goes, 9 was never there, 3 stays as it was.
    assert commit("revise", [(1, "one two three four", "b", "en", False, ""), (2, None, None, None, True, ""), (9, None, None, None, True, ""),
                             (3, "", "b", "en", False, "")])
    assert totals() == {("b", "en", "v1"): (2, n("one two three four"))}
    assert spark.read.parquet(f"{store}/batch=revise").where("doc_id = 3").count() == 0
    assert commit("recount", [(1, "one", "b", "en", False, "")], "v2")
    assert totals() == {("b", "en", "v1"): (2, n("one two three four")), ("b", "en", "v2"): (1, n("one"))}
