"""Helpers for whole texts in Arrow batches: bounded slices and token ids by word."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Text bytes that a task works on at a time; a longer text is worked on alone.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each part hold at most ``max_bytes`` (or are a single text)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            stop = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(first, stop - first)
            first = stop


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs ``start, start + 1, ...`` of the given lengths, end to end."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class Known(dict):
    """A dictionary that works out missing values with ``find``."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, key):
        value = self[key] = self.find(key)
        return value


class TextEncoder:
    """Token ids of whole texts, with every distinct word encoded once.

    Tokenizers that drop white space, keep a run of letters whole and never merge
    it with punctuation give a text the ids of its words, end to end.  That holds
    or not for a tokenizer as a whole, so it is tried on loading; other tokenizers
    encode each text in one piece.
    """

    PROBES = ("ab cd", " ab\n\ncd ", "it's 12,5 (ab)\tü.", "Äb, <|x|> !! cd", "ab!! É... aé;")
    MARKS = ".,!?;:|)*$%&"

    def __init__(self, path: str, cached_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.cached_words = cached_words
        # Strings of special tokens are found before a text is split into pieces.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters, self.marks = Known(self._letter), Known(self._word)
        self.lower = self.tokenizer.pre_tokenizer is not None and all(self.letters[ord(c)] == c.lower() for c in string.ascii_letters)
        self.slots: dict[str, int] = {}
        self.pieces: dict[str, bytes] = {}
        self._forget_words()
        self.by_word = self.tokenizer.pre_tokenizer is not None and all(
            self._whole(p) == [i for w in p.split() for i in np.frombuffer(self._word(w), np.uint32)] for p in self.PROBES
        )

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _split(self, text: str) -> list[str]:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _letter(self, code: int) -> str | None:
        """How the tokenizer writes a letter inside a word; None if it doesn't keep the letter as one."""
        found = self._split(chr(code)) if chr(code).isalpha() else []
        return found[0] if len(found) == 1 else None

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        """A word's ids: of its letters and the marks behind them, or else by the library's own steps."""
        core = word.rstrip(self.MARKS)
        # Letters beyond the Latin ones may combine with each other.
        if core.isalpha() and max(core) < "\u0250":
            try:
                ids = self._piece(core.lower() if core.isascii() and self.lower else "".join([self.letters[x] for x in map(ord, core)]))
                return ids + self.marks[word[len(core):]] if len(core) < len(word) else ids
            except TypeError:  # a letter that isn't kept as one
                pass
        if any(s in word for s in self.special):
            return array("I", self._whole(word)).tobytes()
        return b"".join(map(self._piece, self._split(word)))

    def _forget_words(self) -> None:
        self.model = self.tokenizer.model
        self.slots.clear()
        self.marks.clear()
        if len(self.pieces) > self.cached_words:
            self.pieces.clear()
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = list(map(self._word, words))
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) // 4 for x in found])])

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end (uint32), and where each text begins, with the total last.

        Null counts as empty.  ``end_id`` follows every text's ids.
        """
        texts = pc.fill_null(texts, "")
        if self.by_word:
            if len(self.slots) > self.cached_words:
                self._forget_words()
            words = pc.ascii_split_whitespace(texts)
            edges = np.asarray(words.offsets, dtype=np.int64)
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if new := [w for w in distinct if w not in self.slots]:
                self._learn(new)
            slot = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))[np.asarray(coded.indices)]
            lengths = self.ends[slot + 1] - self.ends[slot]
            ids = self.ids[spans(self.ends[slot], lengths)]
            ends = np.concatenate([[0], np.cumsum(lengths)])[edges - edges[0]]
        else:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
            ids = np.fromiter((i for x in found for i in x), np.uint32, int(ends[-1]))
        if end_id is None:
            return ids, ends
        rows = np.arange(len(texts))
        closed = np.full(len(ids) + len(texts), end_id, dtype=np.uint32)
        closed[np.arange(len(ids)) + np.repeat(rows, np.diff(ends))] = ids
        return closed, ends + np.arange(len(texts) + 1)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each Python worker."""
    return TextEncoder(path)


def binary_rows(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each run ``values[edges[i]:edges[i + 1]]``."""
    width = values.dtype.itemsize
    offsets = pa.py_buffer(np.ascontiguousarray(edges * width, dtype=np.int32))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts into words: each text's first position, a code for each word, and the words coded.

    Words are lower-cased runs between white space, without punctuation at their
    ends; what is nothing but punctuation is an empty word.  Null counts as empty.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    edges = np.asarray(split.offsets, dtype=np.int64)
    coded = split.flatten().dictionary_encode()
    words = pc.utf8_trim(pc.utf8_lower(coded.dictionary), string.punctuation + "«»“”„’…¿¡")
    return edges - edges[0], np.asarray(coded.indices), words
