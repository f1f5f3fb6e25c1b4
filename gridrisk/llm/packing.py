"""Packing of documents into training sequences of a fixed capacity.

Documents longer than a sequence fill whole ones first.  What is left of each is
packed by Karmarkar-Karp differencing over many windows at once: the two partial
partitions whose windows differ most are merged again and again, fullest window
onto emptiest, so that their imbalances cancel out and all windows end up nearly
equal.  As many windows are used as the tokens need; what a window holds beyond
the capacity is cut off and moved to windows with room, and a further window is
opened when none has any.

A task packs the documents it reads, a bounded number of tokens at a time, so
nothing is shuffled and memory doesn't depend on the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.texts import binary_rows, slices, spans, text_encoder

#: Tokens that are packed together.
GROUP_TOKENS = 1 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Deal items out to ``windows`` windows with nearly equal sums; return each item's window.

    Multiway Karmarkar-Karp.  A partial partition is a row of window sums in
    descending order and, beside each sum, the bundle of items that gives it.
    Only differences matter, so the smallest sum is taken off all.
    """
    order = np.argsort(-sizes, kind="stable")
    # Items are bundles 0..n-1; a merge adds bundles that hold two others each (-1: nothing).
    heap = []
    for rank, item in enumerate(order.tolist()):
        heap.append((-int(sizes[item]), rank, np.array([sizes[item]]), np.array([item])))
    heapq.heapify(heap)
    merges, bundles, turn = [], len(sizes), len(sizes)
    while len(heap) > 1:
        (_, _, sums, held), (_, _, more, added) = heapq.heappop(heap), heapq.heappop(heap)
        if len(sums) + len(more) <= windows:  # both fit side by side
            sums, held = np.concatenate([sums, more]), np.concatenate([held, added])
        else:
            sums, more = np.pad(sums, (0, windows - len(sums))), np.pad(more, (0, windows - len(more)))
            held, added = (np.pad(x, (0, windows - len(x)), constant_values=-1) for x in (held, added))
            merges.append((bundles, held, added[::-1]))
            sums, held = sums + more[::-1], np.arange(bundles, bundles + windows)
            bundles += windows
        by_size = np.argsort(-sums, kind="stable")
        sums, held = sums[by_size], held[by_size]
        if len(sums) == windows:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), turn, sums, held))
        turn += 1
    window = np.zeros(bundles + 1, np.int64)  # the last place takes what belongs to nothing
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    for first, held, added in reversed(merges):
        own = window[first : first + windows].copy()
        window[held], window[added] = own, own
    return window[: len(sizes)]


def level(sizes: np.ndarray, window: np.ndarray, capacity: int, windows: int) -> list[tuple[int, int, int, int]]:
    """Cut what exceeds the capacity off full windows and move it to windows with room.

    Returns (item, start in it, length, window) for each piece.
    """
    pieces, over, room = [], [], np.full(windows, capacity)
    for item in np.argsort(window, kind="stable").tolist():
        size, at = int(sizes[item]), int(window[item])
        fits = min(size, int(room[at]))
        room[at] -= fits
        if fits:
            pieces.append((item, 0, fits, at))
        if fits < size:
            over.append((item, fits, size - fits))
    free = [(at, int(room[at])) for at in np.flatnonzero(room)[np.argsort(-room[room > 0], kind="stable")]][::-1]
    for item, start, size in over:
        while size:
            at, space = free.pop() if free else (windows, capacity)
            windows += at == windows
            fits = min(size, space)
            pieces.append((item, start, fits, at))
            start, size = start + fits, size - fits
            if fits < space:
                free.append((at, space - fits))
    return pieces


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack documents of the given lengths: each piece's document, start, length and sequence, by sequence."""
    whole, rest = lengths // capacity, lengths % capacity
    docs = np.repeat(np.arange(len(lengths)), whole)
    starts = spans(np.zeros(len(lengths), np.int64), whole) * capacity
    left = np.flatnonzero(rest)
    windows = -(-int(rest.sum()) // capacity)
    pieces = level(rest[left], balance(rest[left], windows), capacity, windows) if len(left) else []
    item, start, length, at = np.array(pieces, np.int64).reshape(-1, 4).T
    found = (
        np.concatenate([docs, left[item]]),
        np.concatenate([starts, whole[left[item]] * capacity + start]),
        np.concatenate([np.full(len(docs), capacity), length]),
        np.concatenate([np.arange(len(docs)), len(docs) + at]),
    )
    order = np.argsort(found[3], kind="stable")
    return tuple(x[order] for x in found)


def packed_sequences(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` token ids.

    One row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.
    ``start`` is the piece's place in its document, ``offset`` its place in the
    sequence, and ``ids`` holds little-endian unsigned 32-bit integers.  Each id of
    a document lies in exactly one piece.  A null or empty text is ``end_id`` alone;
    repeated rows and null ids are packed like any other; an empty table gives no
    rows.  Other columns are ignored.
    """

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = text_encoder(tokenizer), TaskContext.get().partitionId() << 36
        names, ids, lengths, waiting = [], [], [], 0
        for batch in slices(batches):
            found, edges = encoder.encode(batch["text"], end_id)
            names, ids, lengths = [*names, batch["doc_id"]], [*ids, found], [*lengths, np.diff(edges)]
            waiting += len(found)
            if waiting >= group_tokens:
                rows, sequence = group(names, ids, lengths, sequence)
                yield rows
                names, ids, lengths, waiting = [], [], [], 0
        if waiting:
            yield group(names, ids, lengths, sequence)[0]

    def group(names: list, ids: list, lengths: list, sequence: int) -> tuple[pa.RecordBatch, int]:
        ids, lengths = np.concatenate(ids), np.concatenate(lengths)
        doc, start, length, at = pack(lengths, capacity)
        first = (np.cumsum(lengths) - lengths)[doc] + start
        before = np.cumsum(length) - length
        offset = before - before[np.searchsorted(at, at)]
        columns = [pa.concat_arrays(names).take(pa.array(doc)), start, length, lengths[doc], sequence + at, offset]
        content = binary_rows(ids[spans(first, length)].astype("<u4"), np.concatenate([[0], np.cumsum(length)]))
        rows = pa.RecordBatch.from_arrays([*map(pa.array, columns), content], names=[c.split()[0] for c in PIECES.split(", ")])
        return rows, sequence + int(at[-1]) + 1

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(pieces, PIECES)
