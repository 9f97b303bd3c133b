"""Packing documents into training sequences of near-equal length.

A document's whole windows become sequences of their own.  What is left of each is
packed by multiway differencing (Karmarkar and Karp): every remainder starts as a
partition of itself and empty windows; the two partitions with the largest spread are
merged, largest windows onto smallest, until one is left.  If one of its windows
exceeds the capacity, the same remainders are dealt to one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.llm.tokens import arrow_schema, load, text_runs

TOGETHER = 512  # remainders differenced at once; more cost time and save little padding

_PIECES = """doc_id long, start long, length long, doc_tokens long, sequence_id long,
offset long, ids binary"""


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to ``windows`` windows of near-equal sums; returns their indexes."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, i, sums, [()] * (windows - 1) + [(i,)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, sums, items = heapq.heappop(heap)
        _, _, other_sums, other_items = heapq.heappop(heap)
        sums = sums + other_sums[::-1]
        order = np.argsort(sums, kind="stable")
        items = [items[i] + other_items[windows - 1 - i] for i in order.tolist()]
        sums = sums[order]
        sums -= sums[0]
        heapq.heappush(heap, (-int(sums[-1]), first, sums, items))
    return [list(x) for x in heap[0][3]] if heap else []


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Windows of at most ``capacity``, as few as differencing finds from the least count up."""
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = difference(sizes, windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in dealt):
            return [window for window in dealt if window]
        windows += 1


def pack(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 2048,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack whole texts, ``end_id`` appended to each, into sequences of up to ``capacity`` ids.

    One row per piece of a document: where the piece starts in its document, its length,
    the document's length, the sequence and the offset there, and the ids (little-endian
    unsigned 32-bit).  Sequences have no gaps; what they lack to the capacity is padding.
    Each task packs what it reads, so nothing is shuffled.  Null texts count as empty and
    yield the end id alone; repeated rows and ids are packed as often as they occur; other
    columns are left out."""

    schema = arrow_schema(_PIECES)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        rest: list[tuple] = []  # remainders: document, start, length, document's length, ids

        def close() -> None:
            nonlocal sequence
            for window in fill([piece[2] for piece in rest], capacity):
                offset = 0
                for i in window:
                    rows.append((*rest[i][:4], sequence, offset, rest[i][4]))
                    offset += rest[i][2]
                sequence += 1
            rest.clear()

        def out() -> pa.RecordBatch:
            arrays = [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in batches:
            for keys, texts in text_runs(batch):
                for key, ids in zip(keys, tokens.encode(texts)):
                    ids += end
                    n = len(ids) // 4
                    whole = n - n % capacity
                    for at in range(0, whole, capacity):
                        piece = ids[4 * at : 4 * (at + capacity)]
                        rows.append((key, at, capacity, n, sequence, 0, piece))
                        sequence += 1
                    if n > whole:
                        rest.append((key, whole, n - whole, n, ids[4 * whole :]))
                    if len(rest) == TOGETHER:
                        close()
                if rows:
                    yield out()
        close()
        if rows:
            yield out()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        lambda batches: load(vocabulary).until_done(packed(batches)), _PIECES
    )
