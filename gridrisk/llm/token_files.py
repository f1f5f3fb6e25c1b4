"""Token ids in compressed files from which single documents can be read.

A file is a series of independent Zstandard frames, one for each document, in
ascending order of document id.  Two skippable frames close it: the documents'
ids, and a seek table in the public "seekable format" with each frame's
compressed size, size and checksum.  Any Zstandard tool unpacks such a file to
the ids end to end, as little-endian unsigned 32-bit integers.

    frame ... frame | 0x184D2A50 size ids (int64 each) | 0x184D2A5E size
    (compressed size, size, checksum: uint32 each) ... | frames, 0x80, 0x8F92EAB1

A checksum is the low half of a frame's XXH64.  A reader takes the tail of a
file, and then only the frames it wants.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.llm.texts import slices, text_encoder
from gridrisk.sources.store import stored

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_ID = np.iinfo(np.int64).min

FILES = "path string, part int, first_id long, last_id long, n_docs long, n_tokens long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


class FrameWriter:
    """Writes one file, frame by frame."""

    def __init__(self, path: str, level: int = 3):
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out = store.open_output_stream(inner, compression=None)
        self.pack = zstandard.ZstdCompressor(level=level).compress
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, content: bytes) -> None:
        frame = self.pack(content)
        self.out.write(frame)
        self.ids.append(NO_ID if doc_id is None else doc_id)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = np.array(self.ids, "<i8").tobytes()
        self.out.write(struct.pack("<II", IDS_MAGIC, len(ids)) + ids)
        nothing = xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF
        table = np.array([*self.entries, (8 + len(ids), 0, nothing)], ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries) + 1, WITH_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()


def read_frames(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """Yield (document id, bytes before it in the file's content, content) for the wanted documents, or all."""
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as file:
        size = file.size()
        frames, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError(f"{path} doesn't end with a seek table")
        table = np.frombuffer(file.read_at(frames * ENTRY.itemsize, size - 9 - frames * ENTRY.itemsize), ENTRY)
        ends = np.cumsum(table["packed"], dtype=np.int64)
        ids = np.frombuffer(file.read_at(int(table["packed"][-1]) - 8, int(ends[-2]) + 8 if frames > 1 else 8), "<i8")
        before = np.cumsum(table["size"], dtype=np.int64) - table["size"]
        unpack = zstandard.ZstdDecompressor().decompress
        for k, doc_id in enumerate(ids.tolist()):
            if wanted is None or doc_id in wanted:
                packed = int(table["packed"][k])
                content = unpack(file.read_at(packed, int(ends[k]) - packed))
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != table["checksum"][k]:
                    raise ValueError(f"{path}: document {doc_id} is damaged")
                yield None if doc_id == NO_ID else doc_id, int(before[k]), content


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode whole texts and write their ids to files under ``folder``; return the list of files.

    The list has ``path, part, first_id, last_id, n_docs, n_tokens, start``: ``part``
    numbers the files in the order of document ids and ``start`` counts the ids in
    all files before.  A null text counts as empty and holds ``end_id`` alone; null
    ids come first; repeated rows are written as often as they occur.  An empty
    table gives no files.  A task that is run again writes a new file, and only
    files of the runs that counted are listed.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, file = text_encoder(tokenizer), TaskContext.get().partitionId(), None
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.ids.zst"
        total = 0
        for batch in slices(batches):
            ids, edges = encoder.encode(batch["text"], end_id)
            content, total = memoryview(ids.astype("<u4").tobytes()), total + len(ids)
            file = file or FrameWriter(path)
            for k, doc_id in enumerate(batch["doc_id"].to_pylist()):
                file.add(doc_id, content[4 * edges[k] : 4 * edges[k + 1]])
        if file:
            file.close()
            known = [i for i in file.ids if i != NO_ID]
            row = [path, part, min(known, default=None), max(known, default=None), len(file.ids), total]
            schema = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema)], names=[c.split()[0] for c in FILES.split(", ")])

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = stored(ordered.mapInArrow(write, FILES), "token_files")
    # One row per file: few enough to be numbered in one place.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` back, of all documents or of a few named ones.

    ``start`` counts the ids of all documents before.  With ``doc_ids``, only files
    that can hold them are opened and only their frames are unpacked.
    """
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        hit = F.lit(False)
        for doc_id in wanted:
            hit |= F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))
        files = files.where(hit)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, size = [], 0
                for doc_id, before, content in read_frames(path, wanted):
                    rows.append((doc_id, start + before // 4, len(content) // 4, content))
                    size += len(content)
                    if size > 8 << 20:
                        yield documents(rows)
                        rows, size = [], 0
                yield documents(rows)

    def documents(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], names=list(kinds))

    spread = max(1, files.count())
    return files.select("path", "start").repartition(spread).mapInArrow(read, DOCUMENTS)


