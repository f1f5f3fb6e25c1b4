"""Small made-up document tables and the tokenizer used by the tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, run int, keep_id string"


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture
def documents(spark):
    """Build a document table from texts, or (id, text) pairs; two columns clash with operators' own names."""

    def build(texts, partitions: int = 3):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", "made-up", None if t is None else len(t), 7, "x") for i, t in rows]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(partitions)

    return build


#: Made-up odd texts: null, empty, blank, repeated, very long, special tokens, combining marks, other scripts.
ODD_TEXTS = [
    None, "", "   \n\t", "a", "A", "É", "é", "same text, twice", "same text, twice", "word " * 30_000, "x" * 50_000,
    "it's <|endoftext|>12.5% of A B", "éa ́b \x1c  c", "日本語 テスト", "ΣΑΣ İstanbul ʼn", "!!! ??? ...",
]


@pytest.fixture
def odd_texts() -> list:
    return ODD_TEXTS
