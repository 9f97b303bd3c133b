"""Removal of byte strings that an earlier document has already, by sorted suffixes.

Of every LENGTH bytes, the GRAM bytes with the smallest hash are the anchor; equal
strings have equal anchors.  That makes the search a job of two shuffles:

1. Anchors are dealt out by hash; those that two different texts share come back.
2. Around these only, the strings themselves are dealt out and sorted.  Sorting is
   deep-shallow: multikey quicksort on eight-byte characters to a shallow depth, then
   blind tries for the groups that still share their prefix.  In sorted order equal
   strings stand together, and all but those of the smallest document id are repeats.

Records travel packed, many to a row.  What repeats within a batch is settled there, so a
passage that a third of all documents share reaches its task once per batch.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from dagpress.llm.columns import unused
from dagpress.llm.tokens import arrow_schema, by_bytes, spread
from dagpress.session import durable

LENGTH = 50
GRAM = 16
SHALLOW = 16  # bytes sorted by multikey quicksort before tries take over
SORTED_AT_ONCE = 1_000_000  # strings
BUCKET_BYTES = 32_000_000  # of text, whose strings meet in one bucket
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 32) - 1)


def starts_of(mask: np.ndarray) -> np.ndarray:
    """Whether each value of a sorted or grouped array differs from the one before."""
    return np.concatenate([[True], mask[1:] != mask[:-1]]) if len(mask) else np.zeros(0, bool)


def _hashes(data: np.ndarray, gram: int) -> np.ndarray:
    hashed, size, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x100000001B3
    while size < gram:  # join neighbours, which may overlap
        step = min(size, gram - size)
        hashed = hashed[:-step] * np.uint64(factor) + hashed[step:]
        factor = factor * factor % (1 << 64)
        size += step
    hashed *= _FACTOR
    hashed ^= hashed >> np.uint64(32)
    return hashed * _FACTOR


def anchors(data: np.ndarray, lengths: np.ndarray, length: int = LENGTH, gram: int = GRAM):
    """(hash, place, first, last) of each anchor in texts that stand end to end; ``first`` and
    ``last`` are the starts of the strings of ``length`` bytes that it is the anchor of."""
    if len(data) < length:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    hashed = _hashes(data, gram)
    least = (hashed & ~_PLACE) | np.arange(len(hashed), dtype=np.uint64)
    size = 1
    while size < length - gram + 1:
        step = min(size, length - gram + 1 - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    ends = np.repeat(np.cumsum(lengths), lengths)[: len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + length <= ends)
    own = least[whole]
    new = np.flatnonzero(starts_of(own))
    place = (own[new] & _PLACE).astype(np.int64)
    last = whole[np.append(new[1:], len(whole)) - 1] if len(whole) else whole
    return hashed[place], place, whole[new], last


def sort_strings(data: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """(order, group): the strings of ``length`` bytes at ``starts`` in sorted order, and for
    each of them a number that equal strings share."""
    wide = data.astype(np.uint64)
    for shift in (1, 2, 4):  # eight bytes from every place, as one number
        wide = (wide[:-shift] << np.uint64(8 * shift)) | wide[shift:]
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))

    def split(at: np.ndarray, *keys: np.ndarray) -> None:
        """Sort the strings at ``at`` within their groups by ``keys``, and number anew."""
        sorting = np.lexsort((*reversed(keys), group[at]))
        changed = starts_of(group[at][sorting])
        for key in keys:
            changed |= starts_of(key[sorting])
        order[at] = order[at[sorting]]
        group[at] = at[np.maximum.accumulate(np.where(changed, np.arange(len(at)), 0))]

    def tied(at: np.ndarray) -> np.ndarray:
        first = starts_of(group[at])
        return at[~(first & np.append(first[1:], True))]

    for depth in range(0, SHALLOW, 8):
        split(active, wide[starts[order[active]] + depth])
        active = tied(active)
    depths = [*range(SHALLOW, length - 8, 8), length - 8]
    while len(active):
        # Walk the path of each group's first string through the group's trie: the others
        # leave it to either side where they first differ.  Groups of equal strings are done.
        keys = np.stack([wide[starts[order[active]] + depth] for depth in depths])
        leaf = np.maximum.accumulate(np.where(starts_of(group[active]), np.arange(len(active)), 0))
        differs = keys != keys[:, leaf]
        apart = differs.any(0)
        mixed = np.bincount(leaf, apart, len(active))[leaf] > 0
        level = np.where(apart, differs.argmax(0), len(depths) - 1)
        key = np.take_along_axis(keys, level[None], 0)[0]
        below = key < keys[level, leaf]
        side = np.where(apart, np.where(below, level, 2 * len(depths) - level), len(depths))
        active = active[mixed]
        split(active, side[mixed], np.where(apart, key, 0)[mixed])
        active = tied(active)
    return order, group


def repeated(data: np.ndarray, sizes: np.ndarray, ids: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For stretches of text that stand end to end: whether each string of ``length`` bytes in
    them also lies in a stretch with a smaller id, in order."""
    counts = sizes - length + 1
    starts = spread(np.cumsum(sizes) - sizes, counts)
    order, group = sort_strings(data, starts, length)
    owner = np.repeat(ids, counts)
    least = np.minimum.reduceat(owner[order], np.flatnonzero(starts_of(group)))
    out = np.empty(len(starts), bool)
    out[order] = owner[order] > least[np.cumsum(starts_of(group)) - 1]
    return out


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(values))


def _short(hashed: np.ndarray) -> np.ndarray:
    """Half of each hash, to travel with.  Buckets go by the other half.  Where two anchors of a
    bucket agree by chance, more strings are compared and none is lost."""
    return (hashed >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, size) of each run of equal keys."""
    starts = np.flatnonzero(starts_of(keys))
    return starts, np.diff(np.append(starts, len(keys)))


_ANCHORS = "bucket int, node array<long>, place array<int>, hash array<int>, shared boolean"
_PLACES = "part int, node array<long>, count array<int>, places array<int>"
_STRETCHES = "bucket int, node array<long>, id array<long>, start array<int>, size array<int>, hash array<int>, length int, data binary"
_SPANS = "part int, node array<long>, count array<int>, starts array<int>, ends array<int>"


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _pack(parts: int, node: np.ndarray, **values: np.ndarray) -> pa.Table:
    """What a bucket found in its texts, as one row for each of the ``parts`` that all texts are
    dealt to.  Most texts meet most buckets, so a row for each text would multiply the rows."""
    hashed = node.view(np.uint64)
    order = np.argsort(hashed, kind="stable")
    starts, counts = _runs(hashed[order])
    part = (hashed[order][starts] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    first, texts = _runs(part)
    sizes = np.add.reduceat(counts, first) if len(first) else texts
    return pa.table(
        {
            "part": part[first].astype(np.int32),
            "node": _lists(node[order][starts], texts),
            "count": _lists(counts.astype(np.int32), texts),
            **{name: _lists(value[order].astype(np.int32), sizes) for name, value in values.items()},
        }
    )


def _by_text(packed: DataFrame) -> DataFrame:
    """One row per text, with lists of what all buckets found in it."""
    names = packed.columns[3:]

    def collect(table: pa.Table) -> pa.Table:
        node = np.repeat(_flat(table, "node"), _flat(table, "count"))
        order = np.argsort(node, kind="stable")
        starts, counts = _runs(node[order])
        return pa.table({"node": node[order][starts], **{name: _lists(_flat(table, name)[order], counts) for name in names}})

    return packed.groupBy("part").applyInArrow(collect, ", ".join(["node long", *(f"{name} array<int>" for name in names)]))


def _texts(batch: pa.RecordBatch, column: str):
    """Runs of rows with their texts' bytes end to end and each text's size and start."""
    texts = batch[column].to_pylist()
    for first, last in by_bytes(texts):
        encoded = [text.encode() for text in texts[first:last]]
        sizes = np.array([len(x) for x in encoded])
        yield slice(first, last), np.frombuffer(b"".join(encoded), np.uint8), sizes, np.cumsum(sizes) - sizes


def _shared_anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Places of anchors that two different texts (rows node, text) have in common."""
    schema = arrow_schema(_ANCHORS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, distinct = np.unique(batch["node"].to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort(distinct)))
            nodes = batch["node"].to_numpy()
            for run, data, sizes, begins in _texts(batch, "text"):
                hashed, place, _, _ = anchors(data, sizes, length)
                owner = np.searchsorted(begins + sizes, place, "right")
                order = np.argsort(hashed, kind="stable")
                hashed, place, owner = hashed[order], place[order], owner[order]
                starts, counts = _runs(hashed)
                several = np.repeat(owner[starts] != owner[starts + counts - 1], counts)
                once = np.zeros(len(hashed), bool)
                once[starts] = True
                for part, known in ((several, True), (~several | once, False)):
                    bucket = (hashed[part] % np.uint64(buckets)).astype(np.int32)
                    own = owner[part]
                    sort = np.lexsort((own, bucket))
                    starts, counts = _runs(bucket[sort])
                    at = (place[part] - begins[own])[sort].astype(np.int32)
                    hashes = _short(hashed[part][sort]) if not known else np.zeros(0, np.int32)
                    columns = [
                        pa.array(bucket[sort][starts]),
                        _lists(nodes[run][own][sort], counts),
                        _lists(at, counts),
                        _lists(hashes, np.zeros_like(counts) if known else counts),
                        pa.array(np.full(len(starts), known)),
                    ]
                    yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    def gather(table: pa.Table) -> pa.Table:
        known = table["shared"].to_numpy()
        sent, told = table.filter(pa.array(~known)), table.filter(pa.array(known))
        node, place, hashed = (_flat(sent, c) for c in ("node", "place", "hash"))
        order = np.lexsort((node, hashed))
        node, place = node[order], place[order]
        starts, counts = _runs(hashed[order])
        several = np.repeat(node[starts] != node[starts + counts - 1], counts)
        node = np.concatenate([node[several], _flat(told, "node")])
        return _pack(buckets, node, places=np.concatenate([place[several], _flat(told, "place")]))

    return _by_text(texts.mapInArrow(deal, _ANCHORS).groupBy("bucket").applyInArrow(gather, _PLACES))


def _repeated_spans(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Spans of repeated bytes of ``texts`` (rows node, id, text, places of shared anchors)."""
    schema = arrow_schema(_STRETCHES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packing = pa.Codec("zstd", 1)
        for batch in batches:
            nodes, ids = batch["node"].to_numpy(), batch["id"].to_numpy()
            for run, data, sizes, begins in _texts(batch, "text"):
                places = batch["places"][run.start : run.stop]
                shared = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.diff(places.offsets.to_numpy())
                hashed, place, first, last = anchors(data, sizes, length)
                keep = np.isin(place, shared + np.repeat(begins, counts))
                hashed, place, first, last = (x[keep] for x in (hashed, place, first, last))
                owner = np.searchsorted(begins + sizes, place, "right")
                size = last - first + length
                # Equal stretches of a batch: those of larger ids are repeats as a whole.
                # They travel without their text, as the one of the smallest id stands for them.
                bytes_of = data[spread(first, size)]
                ends = np.cumsum(size)
                weights = np.random.default_rng(5).integers(1, 1 << 62, 256, np.uint64)
                powers = np.cumprod(np.full(int(size.max(initial=1)), _FACTOR | np.uint64(1)))
                mixed = weights[bytes_of] * powers[spread(np.zeros_like(size), size)]
                text_hash = np.add.reduceat(mixed, ends - size) if len(size) else np.zeros(0, np.uint64)
                text_hash ^= size.astype(np.uint64) * weights[0]
                own_id = ids[run][owner]
                order = np.lexsort((own_id, text_hash))
                starts, counts = _runs(text_hash[order])
                whole = np.empty(len(order), bool)
                whole[order] = own_id[order] > np.repeat(own_id[order][starts], counts)
                sent_size = np.where(whole, 0, size)
                bucket = (hashed % np.uint64(buckets)).astype(np.int32)
                sort = np.argsort(bucket, kind="stable")
                starts, counts = _runs(bucket[sort])
                text = data[spread(first[sort], sent_size[sort])].tobytes()
                cuts = np.append(0, np.cumsum(sent_size[sort]))[np.append(starts, len(sort))]
                columns = [
                    pa.array(bucket[sort][starts]),
                    _lists(nodes[run][owner][sort], counts),
                    _lists(own_id[sort], counts),
                    _lists((first - begins[owner])[sort].astype(np.int32), counts),
                    _lists(np.where(whole, -size, size)[sort].astype(np.int32), counts),
                    _lists(_short(hashed[sort]), counts),
                    pa.array(np.diff(cuts)),
                    pa.array([packing.compress(text[a:b], asbytes=True) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    def gather(table: pa.Table) -> pa.Table:
        node, ids, start, size, hashed = (_flat(table, c) for c in ("node", "id", "start", "size", "hash"))
        unpack = lambda packed, length: pa.decompress(packed, length, "zstd", asbytes=True)
        data = np.frombuffer(b"".join(map(unpack, table["data"].to_pylist(), table["length"].to_pylist())), np.uint8)
        whole = size < 0
        found = [(node[whole], start[whole], start[whole] - size[whole])]
        node, ids, start, size, hashed = (x[~whole] for x in (node, ids, start, size, hashed))
        begins = np.cumsum(size, dtype=np.int64) - size
        order = np.argsort(hashed, kind="stable")
        runs, _ = _runs(hashed[order])
        strings = np.cumsum((size[order] - length + 1))
        cuts = np.unique(np.searchsorted(strings, np.arange(0, strings[-1] if len(strings) else 0, SORTED_AT_ONCE)))
        cuts = np.unique(np.append(runs[np.searchsorted(runs, cuts, "right") - 1], len(order))) if len(order) else []
        for low, high in zip(cuts[:-1], cuts[1:]):  # strings of one anchor stay together
            at = order[low:high]
            again = repeated(data[spread(begins[at], size[at])], size[at], ids[at], length)
            counts = size[at] - length + 1
            inside = spread(np.zeros_like(counts), counts)
            owner = np.repeat(at, counts)
            edge = np.flatnonzero(again & ~(np.append(False, again[:-1]) & (inside > 0)))
            stop = np.flatnonzero(again & ~(np.append(again[1:], False) & np.append(inside[1:] > 0, False)))
            mine = owner[edge]
            found.append((node[mine], start[mine] + inside[edge], start[mine] + inside[stop] + length))
        node, starts, ends = (np.concatenate(x) for x in zip(*found))
        return _pack(buckets, node, starts=starts, ends=ends)

    return _by_text(texts.mapInArrow(deal, _STRETCHES).groupBy("bucket").applyInArrow(gather, _SPANS))


def _release(spark) -> None:
    """Let Spark delete the exchange files of results that nothing names any more.

    Each phase moves the corpus once.  Spark deletes an exchange's files when the driver
    collects its garbage, which may not happen for long; asked for between phases, the disks
    hold one phase at a time."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _merge(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans made one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def remove_repeats(
    docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", buckets: int | None = None
) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes that stay of each text, and ``n_spans``, the
    number of stretches removed.

    A byte goes if it lies in ``length`` bytes that also start somewhere in a document with a
    smaller id; this is judged on the texts as given, and strings never cross documents.  Of
    equal texts all but those with the smallest id go as a whole.  Null texts count as empty,
    null ids as the largest.  Every row stays, repeats included; columns of these two names
    are replaced.  ``buckets`` parts of the strings are sorted one by one; by default their
    number follows the size of the texts."""
    spark = docs.sparkSession
    if buckets is None:
        size = docs.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0] or 0
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    node, rank = F.xxhash64(F.col(text)), F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    rows = docs.where(F.octet_length(F.col(text)) >= length).select(
        node.alias("node"), rank.alias("id"), F.col(text).alias("text")
    )
    first = rows.groupBy("node").agg(F.min("id").alias("id"))
    shared = (
        _shared_anchors(rows.select("node", "text"), length, buckets)
        .join(first, "node")
        .transform(durable, rows_per_partition=10_000)
    )
    _release(spark)
    spans = _repeated_spans(
        rows.join(shared, ["node", "id"]).select("node", "id", "text", "places"), length, buckets
    ).transform(durable, rows_per_partition=10_000)
    _release(spark)
    key, found, parts = (unused(docs, name) for name in ("_node", "_found", "_cut"))
    known = first.join(spans, "node", "left").select(F.col("node").alias(key), F.struct("id", "starts", "ends").alias(found))
    names = [c for c in docs.columns if c not in ("kept", "n_spans")]
    kind = "kept binary, n_spans long"
    result = arrow_schema(kind)

    @arrow_udf(kind)
    def cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        kept, spans = [], []
        for text, own, stop in zip(texts, starts, ends):
            data = (text.as_py() or "").encode()
            if own.is_valid and len(own):
                own, stop = _merge(own.values.to_numpy(), stop.values.to_numpy())
                edges = [0, *np.stack([own, stop], 1).ravel().tolist(), len(data)]
                data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                spans.append(len(own))
            else:
                spans.append(0)
            kept.append(data)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], fields=list(result))

    again = rank > F.col(found)["id"]
    everything = lambda value: F.array(value.cast("int"))
    return (
        docs.withColumn(key, node)
        .join(known, key, "left")
        .withColumn(
            parts,
            cut(
                F.col(text),
                F.when(again, everything(F.lit(0))).otherwise(F.col(found)["starts"]),
                F.when(again, everything(F.octet_length(F.col(text)))).otherwise(F.col(found)["ends"]),
            ),
        )
        .select(*(docs[c] for c in names), f"{parts}.kept", f"{parts}.n_spans")
    )
