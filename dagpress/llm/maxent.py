"""A maximum-entropy language model over hashed features of words and their classes.

Spelling puts every word, known or not, into one of CLASSES classes by a hash of its last
letters.  The probability of a token is that of its class, a softmax over features of the
classes before it (an n-gram feature of the last two, and skip features of each of the
last REACH), times that of the word within its class.  One more class stands for tokens
that training hasn't seen; its mass comes from an absolute discount.

Within a class, a binary tree halves the words by their training counts until each is
alone, and a softmax of two at every node picks a side.  It starts from the counts and adds
weights of the words before: n-gram features of the last one and two, and skip features of
the second and third last.  These are hashed with the node into a table that has a slot for
every 16 to 32 training tokens.

Tokens are numbered once, in chunks of some millions, with a list of each chunk's distinct
words.  Corpus counts are sums over these lists; all later passes read numbers only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.llm.suffix_dedup import _release
from dagpress.llm.tokens import arrow_schema

CLASSES = 48
REACH = 6  # words back
STEPS = 6  # gradient updates; each learns from its own share of the training texts
CHUNK_TOKENS = 2_000_000
AT_ONCE = 4096  # tokens scored together; their class scores fit a processor's cache
WORDS_AT_ONCE = 65_536  # the same for the words within their classes
BLOCK = 65_536  # weights whose gradients are summed as one row
_END = b"\n"  # the end of a text; no word can be this

_CHUNKS = """chunk long, doc_ids array<long>, train array<boolean>, lengths array<int>,
tokens array<int>, words array<binary>, counts array<long>, classes array<int>"""
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def class_of(word: bytes) -> int:
    return zlib.crc32(word.rstrip(b".,!?;:")[-3:]) % CLASSES


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hashes of unsigned 32-bit ``keys``."""
    keys = (keys + np.uint32(salt)) * np.uint32(0x9E3779B1)
    keys ^= keys >> np.uint32(15)
    return keys * np.uint32(0x85EBCA6B)


def split_classes(words: DataFrame, discount: float) -> DataFrame:
    """``words`` (word, corpus, class) with the ``path`` to each in the tree of its class.

    A path has one byte per node: the lowest bit tells the side, the others the log odds of
    the second side in eighths, plus 64."""

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by([("corpus", "descending"), ("word", "ascending")])
        size = len(table)
        mass = np.append(0, np.cumsum(table["corpus"].to_numpy() - discount))
        at = np.arange(size if size > 1 else 0)
        low, high = np.zeros(len(at), np.int64), np.full(len(at), size)
        levels, depth = [], np.zeros(size, np.int64)
        while len(at):
            middle = np.clip(np.searchsorted(mass, (mass[low] + mass[high]) / 2), low + 1, high - 1)
            odds = np.log((mass[high] - mass[middle]) / (mass[middle] - mass[low]))
            second = at >= middle
            levels.append((at, (np.clip(np.rint(8 * odds), -64, 63) + 64) * 2 + second))
            depth[at] += 1
            low, high = np.where(second, middle, low), np.where(second, high, middle)
            more = high - low > 1
            at, low, high = at[more], low[more], high[more]
        starts = np.append(0, np.cumsum(depth))
        steps = np.zeros(starts[-1], np.uint8)
        for level, (at, step) in enumerate(levels):
            steps[starts[at] + level] = step
        path = pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(steps)])
        return pa.table({"word": table["word"], "corpus": table["corpus"], "path": path})

    return words.groupBy("class").applyInArrow(split, "word long, corpus long, path binary")


class Trees:
    """The paths of a chunk's distinct words, by level."""

    def __init__(self, classes: np.ndarray, starts: np.ndarray, steps: np.ndarray):
        self.depth = np.diff(starts)
        self.levels = []  # per word: the node's key, the side as -1 or 1, and log odds of the second
        keys = _mix(classes.astype(np.uint32), 1)
        for level in range(self.depth.max(initial=0)):
            on = np.flatnonzero(self.depth > level)
            step = np.zeros(len(keys), np.uint8)
            step[on] = steps[starts[on] + level]
            side = step & 1
            self.levels.append((keys, side * np.float32(2) - 1, (step >> 1) / np.float32(8) - 8))
            keys = keys.copy()
            keys[on] = _mix(keys[on], 2 + side[on])
        self.words = keys  # tells known words apart; a word that training hasn't seen has its class's key

    def contexts(self, tokens: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
        """For each token the hashed words before it: the last three, and the last two together."""
        back = []
        for step in (1, 2, 3):
            shifted = np.zeros(len(tokens), np.uint32)
            shifted[step:] = self.words[tokens[:-step]]
            shifted[place < step] = 0
            back.append(_mix(shifted, 10 + step))
        return [*back, _mix(back[0] ^ (back[1] >> np.uint32(1)), 20)]


def write_chunks(docs: DataFrame, path: str) -> None:
    """Number the tokens of ``docs`` (doc_id, text, train): lower-cased words and an end."""
    schema = arrow_schema(_CHUNKS)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        doc_ids, train, lengths, words = [], [], [], []

        def flush() -> pa.RecordBatch:
            nonlocal chunk
            distinct = list(set(words))
            place = dict(zip(distinct, range(len(distinct))))
            tokens = np.fromiter(map(place.__getitem__, words), np.int32, len(words))
            learned = tokens[np.repeat(np.array(train, bool), lengths)]
            row = {
                "chunk": chunk, "doc_ids": doc_ids, "train": train, "lengths": lengths, "tokens": tokens,
                "words": distinct, "counts": np.bincount(learned, minlength=len(distinct)),
                "classes": list(map(class_of, distinct)),
            }
            chunk += 1
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            for doc_id, text, learn in zip(*(column.to_pylist() for column in batch.columns)):
                own = (text or "").encode().lower().split()  # bytes: ASCII letters and spaces only
                doc_ids.append(doc_id)
                train.append(learn)
                lengths.append(len(own) + 1)
                words += own
                words.append(_END)
                if len(words) >= CHUNK_TOKENS:
                    yield flush()
                    doc_ids, train, lengths, words = [], [], [], []
        if doc_ids:
            yield flush()

    docs.select("doc_id", "text", "train").mapInArrow(number, _CHUNKS).write.option("compression", "zstd").parquet(path)


@dataclass
class Model:
    """Weights are laid out as (feature value, class); class CLASSES is for unseen tokens."""

    skips: np.ndarray  # REACH x (CLASSES + 1) x (CLASSES + 1)
    pairs: np.ndarray  # (CLASSES + 1)^2 x (CLASSES + 1)
    bias: np.ndarray
    hashed: np.ndarray  # of words before a node; the size is a power of two
    discount: float
    n: int
    v: int

    def features(self, classes: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
        """For each token the classes before it, CLASSES where the text hasn't begun, and last
        the pair of the two before."""
        back = []
        for step in range(1, REACH + 1):
            shifted = np.full(len(classes), CLASSES)
            shifted[step:] = classes[:-step]
            shifted[place < step] = CLASSES
            back.append(shifted)
        return [*back, back[0] * (CLASSES + 1) + back[1]]

    def tables(self) -> list[np.ndarray]:
        return [*self.skips, self.pairs]

    def log_classes(self, features: list[np.ndarray]) -> np.ndarray:
        logits = np.repeat(self.bias[None], len(features[0]), 0)
        for table, feature in zip(self.tables(), features):
            logits += table.take(feature, 0)
        logits -= logits.max(1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(1, keepdims=True))
        return logits

    def log_words(self, trees: Trees, tokens: np.ndarray, contexts: list[np.ndarray], learn=None) -> np.ndarray:
        """The log probability of each token within its class.

        ``learn`` has the tokens' weights, and the arrays that gradient and curvature of
        ``hashed`` are added to."""
        depth = trees.depth[tokens]
        order = np.argsort(-depth, kind="stable")  # the tokens that reach a level come first
        tokens, contexts = tokens[order], [c[order] for c in contexts]
        reach = len(tokens) - np.cumsum(np.bincount(depth, minlength=1))
        shift = np.uint32(33 - len(self.hashed).bit_length())
        found = np.zeros(len(tokens), np.float32)
        for n, (keys, sides, odds) in zip(reach[:-1], trees.levels):
            at = tokens[:n]
            key, side, score = keys[at], sides[at], odds[at]
            slots = [((c[:n] ^ key) * np.uint32(0xC2B2AE35)) >> shift for c in contexts]
            for slot in slots:
                score += self.hashed.take(slot)
            other = np.exp(-side * score)
            found[:n] -= np.log1p(other)
            if learn:
                weight, gradient, curvature = learn
                missed = other / (1 + other)
                up = (missed * side * weight[order[:n]]).astype(np.float64)
                bend = (missed * (1 - missed) * weight[order[:n]]).astype(np.float64)
                for slot in slots:
                    np.add.at(gradient, slot, up)
                    np.add.at(curvature, slot, bend)
        scores = np.empty(len(tokens))
        scores[order] = found
        return scores


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token's class, corpus count and place in its text, and the texts' lengths."""
    lengths, tokens = row["lengths"], row["tokens"]
    ends = np.cumsum(lengths)
    place = np.arange(len(tokens)) - np.repeat(ends - lengths, lengths)
    return row["classes"][tokens], row["corpus"][tokens], place, lengths


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            lists = {name: batch[name][i].values for name in batch.schema.names if name != "chunk"}
            paths = lists.pop("paths")
            row = {k: v if k == "doc_ids" else v.to_numpy(zero_copy_only=False) for k, v in lists.items()}
            _, starts, steps = paths.buffers()
            starts = np.frombuffer(starts, np.int32)[paths.offset : paths.offset + len(paths) + 1]
            yield row | {"trees": Trees(row["classes"], starts, np.frombuffer(steps or b"", np.uint8))}


def _update(chunks: DataFrame, model: Model, step: int) -> None:
    """One step up the gradient of a share of each chunk's training texts, scaled by its
    curvature."""
    weights = [*model.tables(), model.bias, model.hashed]
    ends = np.cumsum([w.size for w in weights])
    shapes = [w.shape for w in weights]
    rate = 2 / len(model.tables() + [model.bias])
    parts = lambda flat: [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)]
    sums = arrow_schema("block int, gradient array<float>, curvature array<float>")

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, bend = np.zeros(ends[-1]), np.zeros(ends[-1])
        seen, expected = parts(up), parts(bend)  # views
        width, unseen = CLASSES + 1, np.float32(model.discount)
        single = np.eye(width, dtype=np.float32)
        for row in _rows(batches):
            classes, counts, place, lengths = _tokens(row)
            low, high = (len(lengths) * (step + i) // STEPS for i in (0, 1))
            part = slice(lengths[:low].sum(), lengths[:high].sum())
            classes, counts, place, tokens = classes[part], counts[part], place[part], row["tokens"][part]
            features = model.features(classes, place)
            contexts = row["trees"].contexts(tokens, place)
            learn = np.flatnonzero(np.repeat(row["train"][low:high].astype(bool), lengths[low:high]))
            for start in range(0, len(learn), WORDS_AT_ONCE):
                at = learn[start : start + WORDS_AT_ONCE]
                model.log_words(row["trees"], tokens[at], [c[at] for c in contexts], (1 - unseen / counts[at], seen[-1], expected[-1]))
            for start in range(0, len(learn), AT_ONCE):
                at = learn[start : start + AT_ONCE]
                own = [f[at] for f in features]
                p = np.exp(model.log_classes(own))
                new = unseen / counts[at]
                for i, feature in enumerate(own):
                    size = len(seen[i])
                    own_class = np.bincount(feature * width + classes[at], 1 - new, size * width)
                    seen[i] += own_class.reshape(size, width)
                    seen[i][:, CLASSES] += np.bincount(feature, new, size)
                    if size == width:
                        expected[i] += single[feature].T @ p
                    else:
                        order = np.argsort(feature, kind="stable")
                        values, first = np.unique(feature[order], return_index=True)
                        expected[i][values] += np.add.reduceat(p[order], first)
                seen[-2][:CLASSES] += np.bincount(classes[at], 1 - new, CLASSES)
                seen[-2][CLASSES] += new.sum()
                expected[-2] += p.sum(0)
        up[: ends[-2]] -= bend[: ends[-2]]
        for block, start in enumerate(range(0, len(up), BLOCK)):
            if bend[start : start + BLOCK].any():
                row = (block, *(x[start : start + BLOCK].astype(np.float32) for x in (up, bend)))
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, sums)], schema=sums)

    def add(table: pa.Table) -> pa.Table:
        up, bend = (
            table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1).sum(0, dtype=np.float64)
            for c in ("gradient", "curvature")
        )
        move = (np.clip(up / (bend + 5), -2, 2) * rate).astype(np.float32)
        return pa.table({"block": table["block"][:1], "move": pa.array([move], pa.list_(pa.float32()))})

    moves = chunks.mapInArrow(gradient, "block int, gradient array<float>, curvature array<float>")
    moves = moves.groupBy("block").applyInArrow(add, "block int, move array<float>").toArrow()
    move = np.zeros(ends[-1], np.float32)
    for block, values in zip(moves["block"].to_pylist(), moves["move"]):
        move[block * BLOCK : (block + 1) * BLOCK] = values.values.to_numpy()
    for own, part in zip(weights, parts(move)):
        own += part


def untrained(words: DataFrame) -> Model:
    """The model that ``words`` (corpus counts and classes) give without any context."""
    total = words.groupBy("class").agg(
        F.sum("corpus").alias("n"), F.count("*").alias("v"),
        F.sum((F.col("corpus") == 1).cast("long")).alias("once"), F.sum((F.col("corpus") == 2).cast("long")).alias("twice"),
    ).toPandas()
    n, v, once, twice = (int(total[c].sum()) for c in ("n", "v", "once", "twice"))
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
    mass = np.full(CLASSES, 1e-9)
    mass[total["class"]] = total["n"] - discount * total["v"]
    share = np.append(mass, max(discount * v, 0.5)) / (mass.sum() + max(discount * v, 0.5))
    size = CLASSES + 1
    return Model(
        np.zeros((REACH, size, size), np.float32), np.zeros((size * size, size), np.float32),
        np.log(np.maximum(share, 1e-9)).astype(np.float32), np.zeros(1 << max(n.bit_length() - 5, 12), np.float32), discount, n, v,
    )


def train(chunks: DataFrame, model: Model) -> None:
    """Learn from the training texts of ``chunks``."""
    for step in range(STEPS if model.n else 0):
        _update(chunks, model, step)
        _release(chunks.sparkSession)


def score_chunks(chunks: DataFrame, model: Model) -> DataFrame:
    """log10 probabilities of each text under the model and under smoothed word counts."""
    schema = arrow_schema(_SCORES)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            classes, counts, place, lengths = _tokens(row)
            features = model.features(classes, place)
            known = counts > 0
            scores = np.empty(len(counts))
            for at in range(0, len(counts), AT_ONCE):
                part = slice(at, at + AT_ONCE)
                column = np.where(known[part], classes[part], CLASSES)
                log_class = model.log_classes([f[part] for f in features])
                scores[part] = log_class[np.arange(len(column)), column] / np.log(10)
            contexts = row["trees"].contexts(row["tokens"], place)
            for at in range(0, len(counts), WORDS_AT_ONCE):
                part = slice(at, at + WORDS_AT_ONCE)
                scores[part] += model.log_words(row["trees"], row["tokens"][part], [c[part] for c in contexts]) / np.log(10)
            base = np.log10((counts + 0.1) / (model.n + 0.1 * (model.v + 1)))
            starts = np.cumsum(lengths) - lengths
            columns = [
                row["doc_ids"], ~row["train"].astype(bool), lengths,
                *(np.add.reduceat(x, starts) for x in (known.astype(np.int64), base, scores)),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, schema)], schema=schema)

    return chunks.mapInArrow(score, _SCORES)


def language_scores(docs: DataFrame, scratch: str, doc_id: str = "doc_id", text: str = "text", train_on: str = "train") -> DataFrame:
    """Score every whole text by a model of those where ``train_on`` is true.

    Per row of ``docs``: doc_id, held_out, n_tokens, n_known (tokens that training has seen),
    train_tokens, base_score (smoothed word counts) and score (the model), both log10.  Null
    texts count as empty and have the end token only.  Repeated rows count as often as they
    occur.  Chunks are written below ``scratch``, which must not exist."""
    spark = docs.sparkSession
    write_chunks(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(train_on, F.lit(False)).alias("train")),
        f"{scratch}/numbered",
    )
    numbered = spark.read.schema(_CHUNKS).parquet(f"{scratch}/numbered")
    listed = numbered.select("chunk", F.posexplode(F.arrays_zip("words", "counts", "classes")).alias("place", "w")).select(
        "chunk", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("count"), F.col("w.classes").alias("class")
    )
    # A word's key: 64 bits keep the exchanged rows short.
    listed = listed.withColumn("word", F.xxhash64("word"))
    words = listed.where("count > 0").groupBy("word").agg(F.sum("count").alias("corpus"), F.first("class").alias("class"))
    words.write.parquet(f"{scratch}/words")
    words = spark.read.schema("word long, corpus long, class int").parquet(f"{scratch}/words")
    model = untrained(words)
    corpus = (
        listed.select("chunk", "place", "word")
        .join(split_classes(words, model.discount), "word", "left")
        .select("chunk", F.struct("place", F.coalesce("corpus", F.lit(0)).alias("corpus"), F.coalesce("path", F.lit(b"")).alias("path")).alias("found"))
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list("found")).alias("found"))
        .select("chunk", F.col("found.corpus").alias("corpus"), F.col("found.path").alias("paths"))
    )
    numbered.drop("words", "counts").join(corpus, "chunk").write.option("compression", "zstd").parquet(f"{scratch}/counted")
    kept = "chunk long, doc_ids array<long>, train array<boolean>, lengths array<int>, tokens array<int>, classes array<int>, corpus array<long>, paths array<binary>"
    chunks = spark.read.schema(kept).parquet(f"{scratch}/counted")
    train(chunks, model)
    return score_chunks(chunks, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score"
    )
