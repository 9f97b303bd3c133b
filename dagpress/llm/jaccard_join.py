"""Similarity self-join of texts by the Jaccard index of their word n-grams.

MinHash signatures are cut into bands.  Texts that share a band are candidates and form
groups; within a group all full n-gram sets are compared.  The result has one row per
document instead of one per pair: its class and its number of links, so a group of many
copies costs rows in proportion to its size.

Spark hashes the words; numpy turns the hashes of a whole batch into n-grams at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.llm.quality_rules import let, words_of
from dagpress.operators.traversal import connected_components
from dagpress.session import durable

WORDS = 5
THRESHOLD = 0.8
BLOCK = 1024  # texts of a group compared in one task; larger groups are dealt to pairs of blocks
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float, recall: float = 0.999, hashes: int = 96) -> tuple[int, int]:
    """(bands, rows): the longest bands with which ``hashes`` values still find a pair at
    ``threshold`` with probability ``recall``."""
    for rows in range(hashes, 1, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= hashes:
            return bands, rows
    return hashes, 1


def ngrams(words: np.ndarray, lengths: np.ndarray, n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of consecutive texts, each of at least ``n`` words, and each
    text's number of them."""
    words = words.astype(np.uint64)
    hashed = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n):
        hashed = (hashed ^ words[i : len(words) - n + 1 + i]) * _MULTIPLIER
        hashed ^= hashed >> np.uint64(29)
    counts = lengths - n + 1
    ends = np.cumsum(lengths)
    inside = np.ones(len(words) + 1, np.int8)
    for i in range(1, n):
        inside[ends - i] = 0  # windows that would reach into the next text
    return hashed[inside[: len(hashed)] == 1], counts


def signatures(hashed: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit hash for each text and band."""
    factors = np.random.default_rng(7).integers(1, 1 << 62, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    starts = np.cumsum(counts) - counts
    out = np.zeros((len(counts), bands), np.uint64)
    for i, factor in enumerate(factors):
        band = i // rows
        least = np.minimum.reduceat(hashed * factor, starts)
        out[:, band] = (out[:, band] ^ least ^ np.uint64(band)) * _MULTIPLIER
        out[:, band] ^= out[:, band] >> np.uint64(31)
    return out


def links(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of whether each set of ``first`` and each of ``second`` reach the threshold."""
    sizes = np.array([len(s) for s in sets])
    grams, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(place, minlength=len(grams)) > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owner, place = owner[keep], column[place[keep]]
    common = np.zeros((len(first), len(second)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(place, (low, low + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        common += has[first] @ has[second].T
    union = sizes[first][:, None] + sizes[second][None, :] - common
    return common >= threshold * union - 1e-6


def word_hashes(text, n: int = WORDS):
    """Hashes of a text's words; a text of fewer than ``n`` words, but not none, is filled up."""
    return let(
        F.transform(words_of(F.coalesce(text, F.lit(""))), lambda word: F.xxhash64(word)),
        lambda h: F.when((F.size(h) > 0) & (F.size(h) < n), F.concat(h, F.array_repeat(F.lit(0).cast("long"), n - F.size(h)))).otherwise(h),
    )


def _batches(column: pa.Array, limit: int = 200_000):
    """(rows, words, lengths) of runs of texts with about ``limit`` words."""
    offsets = column.offsets.to_numpy()
    words = column.values.to_numpy(zero_copy_only=False)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit)))
        end = min(end, len(column))
        yield slice(start, end), words[offsets[start] : offsets[end]], np.diff(offsets[start : end + 1])
        start = end


def similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = 0.999,
    n: int = WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``class_id``, ``n_links`` and ``class_text``.

    Two documents are linked if their sets of ``n`` consecutive words have a Jaccard index of
    ``threshold`` or more; a pair at the threshold is found with probability ``recall``.
    ``n_links`` counts a document's links, copies included, and ``class_id`` is the smallest
    id among all that links connect, and ``class_text`` the xxhash64 of the text with that id,
    which tells apart classes whose ids are null or repeated.  Null and empty texts, or those
    of white space only, have no links and are classes of their own.  Repeated rows are copies
    of each other.  Null ids are the largest; a class without another id has a null one.

    Texts are told apart by 64-bit hashes.  Comparing a group takes time with the square of
    its different texts, spread over tasks of two blocks each."""
    bands, rows = choose_bands(threshold, recall)
    rows_of = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for run, words, lengths in _batches(batch.column(1)):
                found = signatures(*ngrams(words, lengths, n), bands, rows).astype(np.int64)
                flat = pa.ListArray.from_arrays(np.arange(0, found.size + 1, bands, dtype=np.int32), found.ravel())
                yield pa.RecordBatch.from_arrays([keys[run.start : run.stop], flat], ["node", "bands"])

    signed = (
        rows_of.where(has_words)
        .select(F.xxhash64("text").alias("node"), word_hashes(F.col("text"), n).alias("h"))
        .mapInArrow(sign, "node long, bands array<long>")
        .select("node", F.explode("bands").alias("band"))
        .distinct()
        .transform(durable)
    )
    buckets = signed.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    stars = signed.join(buckets, "band").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    groups = connected_components(stars, stars.select(F.col("a").alias("node")).limit(0)).transform(durable)

    copies = rows_of.where(has_words).groupBy(F.xxhash64("text").alias("node")).agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    ).transform(durable)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = groups.join(sizes, "component").join(copies, "node")
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    wanted = members.withColumn("block", block)

    def compare(table: pa.Table) -> pa.Table:
        _, place = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(place)
        node, weight, own = (table[c].to_numpy() for c in ("node", "copies", "block"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        hashed = table["h"].combine_chunks()
        offsets, words = hashed.offsets.to_numpy(), hashed.values.to_numpy(zero_copy_only=False)
        sets = [
            np.unique(ngrams(words[a:b], np.array([b - a]), n)[0]) for a, b in zip(offsets[:-1], offsets[1:])
        ]
        first, second = np.flatnonzero(own == low), np.flatnonzero(own == high)
        counts = np.zeros(len(node), np.int64)
        least = np.arange(len(node))
        if len(first) and len(second):
            linked = links(sets, first, second, threshold)
            if low == high:
                np.fill_diagonal(linked, False)
            else:
                counts[second] = weight[first] @ linked
            counts[first] += linked @ weight[second]
            while True:  # spread the smallest place along the links
                before = least.copy()
                np.minimum.at(least, first, np.where(linked, least[second][None, :], len(node)).min(1))
                np.minimum.at(least, second, np.where(linked, least[first][:, None], len(node)).min(0))
                if (before == least).all():
                    break
        return pa.table({"node": node, "n": counts, "peer": node[least]})

    # Each text's row of the smallest id; texts without any id have copies settled first.
    texts_of = rows_of.where(has_words).select(F.xxhash64("text").alias("node"), "doc_id", "text")
    unnamed = texts_of.where("doc_id is null").dropDuplicates(["node"])
    one_each = texts_of.where("doc_id is not null").unionByName(unnamed).withColumnRenamed("node", "own")
    compared = (
        one_each
        .join(wanted, (F.col("own") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("node", "component", "copies", "block", word_hashes(F.col("text"), n).alias("h"), F.explode(pairs).alias("p"))
        .select("node", "component", "copies", "block", "h", "p.low", "p.high")
        .groupBy("component", "low", "high")
        .applyInArrow(compare, "node long, n long, peer long")
        .transform(durable)
    )
    edges = compared.where("node <> peer").select(F.col("node").alias("a"), F.col("peer").alias("b"))
    classes = connected_components(edges, edges.select(F.col("a").alias("node")).limit(0))
    counted = compared.groupBy("node").agg(F.sum("n").alias("others"))
    texts = (
        copies.join(counted, "node", "left")
        .join(classes, "node", "left")
        .withColumn("class", F.coalesce("component", "node"))
        .select("node", "copies", "first_id", "class", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    by_id = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "node")
    smallest = texts.groupBy("class").agg(F.min(by_id).alias("least"))
    known = texts.join(smallest, "class").select(
        "node", F.col("least.first_id").alias("class_id"), "n_links", F.col("least.node").alias("class_text")
    )
    return (
        rows_of.select("doc_id", F.xxhash64("text").alias("own"), F.when(has_words, F.xxhash64("text")).alias("node"))
        .join(known, "node", "left")
        .select(
            "doc_id",
            F.when(F.col("class_text").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("class_text", "own").alias("class_text"),
        )
    )
