"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds blocks of documents of similar size.  A block has a matrix of bits: a
column per document, its Bloom signature, and a row (slice) per bit of the signatures.  A
document's signature holds each of its terms, and again for each power of two that the
term's count reaches.  Joining a term's slices by AND gives the documents that may have it
that often, so weighted sums over slices bound each document's score from above.  Only
documents whose bound could still reach a query's best ones are scored exactly, from the
counts stored beside the signatures.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagpress.llm.phrase_index import words_of
from dagpress.llm.tokens import arrow_schema, by_bytes, return_memory
from dagpress.operators.joins import bounded_broadcast

BLOCK_DOCS = 512
BLOCK_BYTES = 1 << 25  # of a block's matrix while it is built, a byte per bit
BITS_PER_KEY = 8  # at least; with three slices per key, one in 30 to 200 absent keys seems present
LEVELS = 20  # counts of 2 ** LEVELS and more share a level
QUERIES_AT_ONCE = 256

_INDEX = (
    "doc_ids array<long>, sizes array<long>, ends array<int>, terms array<long>, counts array<int>, "
    "levels int, slices binary"
)
_terms = re.compile(rb"[0-9a-z\x80-\xff]+").findall
_LAST = np.iinfo(np.int64).max  # stands for a null id


def term_hash(term: bytes) -> int:
    import xxhash

    value = xxhash.xxh3_64_intdigest(term)
    return value - (1 << 64) if value >> 63 else value


def bits_of(terms: np.ndarray, level: np.ndarray | int, width: int) -> np.ndarray:
    """Three slices, in rows, for each term at a level; ``width`` is a power of two."""
    x = terms.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return np.stack([(x >> np.uint64(shift)) & np.uint64(width - 1) for shift in (0, 20, 40)]).astype(np.int64)


def _block(ids: np.ndarray, sizes: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]) -> dict:
    ends = np.cumsum([len(t) for t in terms])
    docs = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    terms, counts = np.concatenate(terms), np.concatenate(counts)
    level_of = np.minimum(np.log2(counts).astype(int), LEVELS)
    keys = np.bincount(docs, level_of + 1, len(ids)).max(initial=1)
    width = 1 << min(20, max(6, int(np.ceil(np.log2(BITS_PER_KEY * keys)))))
    bits = np.zeros((width, -(-len(ids) // 8) * 8), np.uint8)
    for level in range(level_of.max(initial=0) + 1):
        reached = level_of >= level
        for rows in bits_of(terms[reached], level, width):
            bits[rows, docs[reached]] = 1
    return {
        "doc_ids": ids,
        "sizes": sizes,
        "ends": ends,
        "terms": terms,
        "counts": counts,
        "levels": int(level_of.max(initial=0)),
        "slices": np.packbits(bits, axis=1).tobytes(),
    }


def write_signatures(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Index every document with a term at ``path``, which must not exist."""
    schema = arrow_schema(_INDEX)

    def blocks(ids: list, texts: list[str | None]) -> Iterator[pa.RecordBatch]:
        found = []
        for i, text in zip(ids, texts):
            count = Counter(_terms(text.encode().lower())) if text else None
            if count:
                numbers = np.fromiter(count.values(), np.int32, len(count))
                found.append((_LAST if i is None else i, numbers, np.fromiter(map(term_hash, count), np.int64, len(count))))
        found.sort(key=lambda doc: len(doc[1]))
        while found:
            # The last document is the largest; its signature sets the width for its block, so
            # documents of less than a quarter of its terms go to another, once eight fill a byte.
            largest = len(found[-1][1])
            width = 2 * BITS_PER_KEY * (largest + LEVELS)
            alike = min(bisect_left(found, largest / 4, key=lambda doc: len(doc[1])), len(found) - 8)
            first = max(0, alike, len(found) - min(BLOCK_DOCS, max(8, BLOCK_BYTES // width)))
            part, found = found[first:], found[:first]
            sizes = np.array([n.sum() for _, n, _ in part], np.int64)
            block = _block(np.array([i for i, _, _ in part]), sizes, [t for _, _, t in part], [n for _, n, _ in part])
            yield pa.RecordBatch.from_pylist([block], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            new_ids, new_texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, end in by_bytes(new_texts, 4_000_000):
                ids += new_ids[start:end]
                texts += new_texts[start:end]
                size += sum(len(text or "") for text in new_texts[start:end])
                if size > 4_000_000:
                    yield from blocks(ids, texts)
                    ids, texts, size = [], [], 0
        yield from blocks(ids, texts)
        del ids, texts
        return_memory()

    docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, _INDEX).write.parquet(path)


def weighted_terms(queries: DataFrame, index: DataFrame, item_id: str, text: str) -> tuple[DataFrame, int, int]:
    """``(item, item_id, term, weight)`` for each distinct term of each query that a document
    has, then the number of documents and of their terms."""
    hashed = F.udf(lambda term: term_hash(term.encode()), "long")
    terms = (
        queries.select(F.xxhash64(item_id, text).alias("item"), F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("words"))
        .dropDuplicates(["item"])
        .select("item", "item_id", F.explode(F.array_distinct("words")).alias("word"))
    )
    vocabulary = terms.select("word").distinct().withColumn("term", hashed("word"))
    totals = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n_docs, n_terms = (int(x or 0) for x in totals)
    holding = (
        index.select(F.explode("terms").alias("term"))
        .join(bounded_broadcast(vocabulary.select("term")), "term")
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = terms.join(vocabulary.join(holding, "term"), "word").select("item", "item_id", "term", weight.alias("weight"))
    return weighted, n_docs, n_terms


DOCS_AT_ONCE = 128  # whose scores are summed together


def term_scores(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The part of a score that a term's count gives, before its weight; 0 for none."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * m)


class _Best:
    """The highest-scoring documents seen so far for each query of a pack."""

    def __init__(self, items: list[int], weights: np.ndarray, k: int):
        self.items, self.weights, self.k = items, weights, k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        self.floors = np.zeros(len(items), np.int64)  # lowest score kept, once there are k
        self.last = np.full(len(items), _LAST)  # and its document

    def scores(self, counts: np.ndarray, m: np.ndarray) -> np.ndarray:
        """Weighted sums per query and document; doubles hold them exactly."""
        return (self.weights @ term_scores(counts.astype(np.int64), m).astype(np.float64)).astype(np.int64)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(pair) for pair in zip(self.found[query], (ids[scores > 0], scores[scores > 0])))
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[query] = ids[best], scores[best]
        if len(best) == self.k:
            self.last[query], self.floors[query] = ids[best[-1]], scores[best[-1]]

    def open(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which documents could still be among the best, per query."""
        floors = self.floors[:, None]
        return (bounds > floors) | ((bounds == floors) & (bounds > 0) & (ids < self.last[:, None]))


def _search_block(block: dict, terms: np.ndarray, best: _Best, n_docs: int, n_terms: int) -> None:
    ids, sizes = np.array(block["doc_ids"]), np.array(block["sizes"])
    m = 50 + 50 * sizes * n_docs // n_terms
    row_bytes = -(-len(ids) // 8)
    slices = np.frombuffer(block["slices"], np.uint8).reshape(-1, row_bytes)
    # The largest count that the signatures allow for each term and document.
    most = np.zeros((len(terms), len(ids)), np.int32)
    alive, present = np.arange(len(terms)), None
    for level in range(block["levels"] + 1):
        a, b, c = bits_of(terms[alive], level, len(slices))
        maybe = slices[a] & slices[b] & slices[c]
        present = maybe if present is None else present[some] & maybe
        some = present.any(axis=1)
        alive = alive[some]
        if not len(alive):
            break
        at = np.unpackbits(present[some], axis=1, count=len(ids)).astype(bool)
        top = (2 << level) - 1 if level < LEVELS else np.iinfo(np.int32).max
        most[alive] = np.where(at, top, most[alive])
    parts = [slice(i, i + DOCS_AT_ONCE) for i in range(0, len(ids), DOCS_AT_ONCE)]
    bounds = np.concatenate([best.scores(most[:, part], m[part]) for part in parts], axis=1)
    del most, present, maybe

    ends = np.array(block["ends"])
    starts = np.concatenate([[0], ends[:-1]])
    all_terms, all_counts = np.array(block["terms"]), np.array(block["counts"])

    def score(wanted: np.ndarray) -> None:
        """Score the documents of each query (rows of ``wanted``) exactly."""
        docs = np.flatnonzero(wanted.any(axis=0))
        for some in np.array_split(docs, -(-len(docs) // DOCS_AT_ONCE)) if len(docs) else []:
            counts = np.zeros((len(terms), len(some)), np.int32)
            for i, doc in enumerate(some):
                own = all_terms[starts[doc] : ends[doc]]
                at = np.minimum(np.searchsorted(terms, own), len(terms) - 1)
                same = terms[at] == own
                counts[at[same], i] = all_counts[starts[doc] : ends[doc]][same]
            scores = best.scores(counts, m[some])
            for query in np.flatnonzero(wanted[:, some].any(axis=1)):
                mine = wanted[query, some]
                best.add(query, ids[some[mine]], scores[query, mine])

    # The documents with the highest bounds first: their scores shut out most others.
    open_ = best.open(bounds, ids)
    if len(ids) > best.k:
        high = np.partition(bounds, -best.k, axis=1)[:, -best.k, None]
        first = open_ & (bounds > high)
        score(first)
        open_ = best.open(bounds, ids) & ~first
    score(open_)


def search(
    docs: DataFrame,
    queries: DataFrame,
    index_path: str,
    k: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query:
    ``(item_id, rank, doc_id, score)``.

    A term weighs more the fewer documents have it; its count in a document saturates, the
    later the longer the document.  ``doc_id`` is an integer column; equal scores rank by
    ascending id, null ids last.  Each row of ``docs`` is a document of its own, repeats
    included; equal rows of ``queries`` count once.  Null and empty texts have no terms and
    neither find nor are found.  The index is written to ``index_path``, which must not exist."""
    spark = docs.sparkSession
    write_signatures(docs, index_path, doc_id, text)
    index = spark.read.schema(_INDEX).parquet(index_path)
    terms_path = f"{index_path.rstrip('/')}-queries"
    weighted, n_docs, n_terms = weighted_terms(queries, index, item_id, item_text)
    weighted.write.parquet(terms_path)
    weighted = spark.read.parquet(terms_path)

    packs = max(1, -(-weighted.select("item").distinct().count() // QUERIES_AT_ONCE))
    packed = weighted.groupBy(F.pmod("item", F.lit(packs)).cast("int").alias("pack")).agg(
        F.collect_list(F.struct("item", "term", "weight")).alias("queries")
    )
    each_pack = F.explode(F.sequence(F.lit(0), F.lit(packs - 1))).alias("pack")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[np.ndarray, _Best]] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = {name: batch.column(name)[i] for name in batch.schema.names}
                pack = block.pop("pack").as_py()
                wanted = block.pop("queries")
                if pack not in known:
                    item, term, weight = (np.array(wanted.values.field(n)) for n in ("item", "term", "weight"))
                    terms, column = np.unique(term, return_inverse=True)
                    items, row = np.unique(item, return_inverse=True)
                    weights = np.zeros((len(items), len(terms)))
                    weights[row, column] = weight
                    known[pack] = terms, _Best(items.tolist(), weights, k)
                arrays = {n: v.as_py() if n in ("levels", "slices") else v.values for n, v in block.items()}
                terms, best = known[pack]
                _search_block(arrays, terms, best, n_docs, n_terms)
        for _, best in known.values():
            for item, (ids, scores) in zip(best.items, best.found):
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                        names=["item", "doc_id", "score"],
                    )
        known.clear()
        return_memory()

    found = (
        index.select("*", each_pack)
        .join(bounded_broadcast(packed), "pack")
        .mapInArrow(run, "item long, doc_id long, score long")
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = weighted.select("item", "item_id").distinct()
    return ranked.join(names, "item").select(
        "item_id", "rank", F.when(F.col("doc_id") != int(_LAST), F.col("doc_id")).alias("doc_id"), "score"
    )
