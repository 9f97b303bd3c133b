"""Token files: the ids of a corpus in document order, entropy-coded, as Parquet.

Documents are sorted by id over the cluster.  Each task writes one shard as a run of
segments, one row each:

``shard``, ``segment``   place in the corpus
``start``                ids of the shard before this segment
``n_tokens``             ids in it
``doc_ids``, ``lengths`` its documents and their ids each, end id included
``table``                slots per token id, zlib-compressed unsigned 32-bit, shared by ...
``blocks``               ... these independently coded blocks (see ``rans``)

Documents never cross segments; any row, block or checkpoint can be decoded alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dagpress.llm import rans
from dagpress.llm.tokens import arrow_schema, load, return_memory, text_runs

SEGMENT_TOKENS = 1 << 21

_SEGMENTS = """shard int, segment int, start long, n_tokens long, doc_ids array<long>,
lengths array<long>, table binary, blocks array<struct<n_tokens:long, crc32:long,
states:binary, stream:binary, checkpoints:array<struct<token:long, word:long, states:binary>>>>"""

_DOCUMENTS = "shard int, start long, doc_id long, n_tokens long, ids binary"


def encode_segment(ids: np.ndarray) -> dict:
    """Table and blocks of a run of ids."""
    symbols, slots = rans.frequency_table(ids)
    coder = rans.Coder(symbols, slots)
    by_id = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 0, "<u4")
    by_id[symbols] = slots
    blocks = [coder.encode(ids[at : at + rans.BLOCK]) for at in range(0, len(ids), rans.BLOCK)]
    return {"table": zlib.compress(by_id.tobytes(), 1), "blocks": blocks}


def decode_segment(row: dict) -> np.ndarray:
    """The ids of a segment; ValueError where a checksum doesn't match."""
    by_id = np.frombuffer(zlib.decompress(row["table"]), "<u4")
    symbols = np.flatnonzero(by_id).astype("<u4")
    coder = rans.Coder(symbols, by_id[symbols])
    return np.concatenate([np.zeros(0, "<u4"), *map(coder.decode, row["blocks"])])


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write them in ``doc_id`` order.

    Null texts count as empty; null ids come first and repeated ids follow each other,
    ordered by text.  Other columns are left out.  An empty table gives no rows."""
    schema = arrow_schema(_SEGMENTS)
    end = np.array([end_id], "<u4").tobytes()

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, number = load(vocabulary), TaskContext.get().partitionId()
        doc_ids, data, size, segment, start = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(data), "<u4")
            row = {"shard": number, "segment": segment, "start": start, "n_tokens": len(ids)}
            row |= {"doc_ids": doc_ids, "lengths": [len(x) // 4 for x in data]}
            return pa.RecordBatch.from_pylist([row | encode_segment(ids)], schema)

        for batch in batches:
            for keys, texts in text_runs(batch):
                for key, ids in zip(keys, tokens.encode(texts)):
                    doc_ids.append(key)
                    data.append(ids + end)
                    size += len(data[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield flush()
                        start += size
                        segment += 1
                        doc_ids, data, size = [], [], 0
        if data:
            yield flush()

    (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(lambda batches: load(vocabulary).until_done(shard(batches)), _SEGMENTS)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: shard, start (ids of the shard before it), doc_id, n_tokens
    and ids (little-endian unsigned 32-bit)."""
    schema = arrow_schema(_DOCUMENTS)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data = decode_segment(row)
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                columns = [
                    [row["shard"]] * len(ends),
                    starts + row["start"],
                    row["doc_ids"],
                    row["lengths"],
                ]
                arrays = [pa.array(c, f.type) for c, f in zip(columns, schema)]
                # Arrow would keep a segment for good if it were given views of its bytes.
                offsets = np.append(0, 4 * ends).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*arrays, ids], schema=schema)

    def until_done(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from documents(batches)
        return_memory()  # decoded segments are large, and the worker waits for other tasks

    return spark.read.schema(_SEGMENTS).parquet(path).mapInArrow(until_done, _DOCUMENTS)


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Ids of the corpus before each shard; one row per writing task."""
    sizes = spark.read.schema(_SEGMENTS).parquet(path).groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
