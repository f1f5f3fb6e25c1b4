"""Language of a text, told by how well each language's own words compress it.

For each language, text of sampled documents becomes a raw-content dictionary for
Zstandard.  A document is compressed once with each dictionary: the language
whose dictionary gives the smallest result wins.  A document whose two best
results are nearly equal is in none of the languages, or in several, and is
rejected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.sampling import labelled_sample
from gridrisk.llm.texts import slices

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def words_of(text: str | None) -> bytes:
    """The lower-cased letters of a text, with single spaces for all else; empty if it has no letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower())
    return words.encode() if any(map(str.isalpha, words)) else b""


def learn_dictionaries(
    docs: DataFrame, docs_per_language: int = 125, chars_per_doc: int = 400, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> dict[str, bytes]:
    """A dictionary for each language, the most frequent language first.

    It holds ``chars_per_doc`` characters of about ``docs_per_language`` documents:
    the model's size depends on these two settings and not on the table.  Rows
    without language or text teach nothing.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.substring(text_col, 1, chars_per_doc).alias("text")
    ).where("text is not null")
    taught: dict[str, list[bytes]] = {}
    sample, sizes = labelled_sample(rows, "lang", "doc_id", docs_per_language)
    for row in sorted(sample.collect(), key=lambda r: (r.lang, str(r.doc_id), r.text)):
        taught.setdefault(row.lang, []).append(words_of(row.text))
    return {lang: b" ".join(taught[lang]) for lang in sorted(taught, key=lambda x: (-sizes[x], x))}


class Compressors:
    """Sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes], level: int, chunk_bytes: int):
        self.langs, self.chunk, self.compress = list(dictionaries), chunk_bytes, []
        for content in dictionaries.values():
            shared = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=level)
            self.compress.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False).compress)

    def sizes(self, words: bytes) -> list[int]:
        # A long text would soon serve as its own dictionary, so it is compressed in short chunks.
        chunks = [words[k : k + self.chunk] for k in range(0, len(words), self.chunk)]
        return [sum(len(compress(chunk)) for chunk in chunks) for compress in self.compress]


def identify_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text_col: str = "text",
    min_margin: float = 0.01,
    sure_bytes: int = 200,
    level: int = 6,
    chunk_bytes: int = 1024,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to the documents.

    ``lang_pred`` is ``und`` for texts that are null or have no letter.  The score,
    from 0 to 1, falls as other languages come close.  Rejected are ``und`` texts,
    and texts of at least ``sure_bytes`` whose best result is less than
    ``min_margin`` smaller than the next; shorter texts can't show a margin and keep
    the best guess.  Ties go to the language with more documents to learn from.  With a
    single language there is nothing to compare, and all texts with letters get it;
    with none, all are ``und``.  Columns of these three names are replaced.
    """
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_rejected": pa.bool_()}
    docs = docs.drop(*added)

    def classify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = Compressors(dictionaries, level, chunk_bytes)
        for batch in slices(batches, text_col):
            found = [one(tools, text) for text in batch[text_col].to_pylist()]
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    def one(tools: Compressors, text: str | None) -> tuple[str, float, bool]:
        words = words_of(text)
        if not words or not tools.langs:
            return UNDETERMINED, 0.0, True
        sizes = tools.sizes(words)
        best = min(range(len(sizes)), key=sizes.__getitem__)
        margins = [(size - sizes[best]) / size for k, size in enumerate(sizes) if k != best]
        score = 1 / (1 + sum(math.exp(-60 * m) for m in margins))
        return tools.langs[best], score, bool(margins) and len(words) >= sure_bytes and min(margins) < min_margin

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(classify, f"{fields}, lang_pred string, lang_score double, lang_rejected boolean")
