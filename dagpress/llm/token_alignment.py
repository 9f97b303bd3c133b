"""Which tokens of two tokenizers cover the same bytes of a text.

Each tokenizer gives a token-by-byte incidence matrix A and B in compressed rows.  The row
product A·Bᵀ holds a link for each pair of tokens with a common byte.  Bytes where tokens
of both end cut the text into groups; the product of the two token-by-group matrices links
all tokens of a group.

Neither vocabulary has tokens that reach over a single space between other characters, so
texts are cut there, and each worker aligns a word once and then looks it up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.llm.columns import unused
from dagpress.llm.tokens import arrow_schema, by_bytes
from dagpress.operators.joins import bounded_broadcast

MEMO_WORDS = 200_000  # in each of two generations, about 150 MB per worker
LOOKUP_ROWS = 2_000_000  # linked id pairs that are broadcast; more are joined by a shuffle
B_BITS = 24  # of a link: its first token id stands above these bits, its second within them
RESULT = "n_a long, n_b long, n_groups long, groups binary, links array<struct<link:long,n:int>>"

# How byte-level vocabularies split texts before merging bytes.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE = "▁"
_single_spaces = re.compile(r"(?<=\S) (?=\S)").split
_other_space = re.compile(r" (?:\s|(?<=\s ))").search
_UNKEPT = 1 << 120  # above the counts of a word

Rows = tuple[np.ndarray, np.ndarray]  # compressed rows: where each starts (and the last ends), columns


def product(a: Rows, b: Rows, at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The non-zero entries (row, column, value) of A·B for 0/1 matrices in compressed rows.

    Gustavson's method: a row of the result is the sum of the rows of B that the row of A
    names.  About ``at_once`` terms are summed at a time, whole rows each."""
    (a_starts, a_columns), (b_starts, b_columns) = a, b
    sizes = np.diff(b_starts)[a_columns]
    terms = np.concatenate([[0], np.cumsum(sizes)])
    row_terms = terms[a_starts]
    found = []
    first = 0
    while first < len(a_starts) - 1:
        last = max(first + 1, int(np.searchsorted(row_terms, row_terms[first] + at_once, "right")) - 1)
        inside = slice(a_starts[first], a_starts[last])
        n = sizes[inside]
        skipped = np.repeat(b_starts[a_columns[inside]] - (terms[inside] - row_terms[first]), n)
        columns = b_columns[skipped + np.arange(len(skipped))]
        rows = np.repeat(np.arange(first, last), np.diff(row_terms[first : last + 1]))
        keys = rows.astype(np.int64) << 32 | columns
        if np.any(keys[1:] < keys[:-1]):
            keys.sort()
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
        found.append((keys[new], np.diff(np.append(new, len(keys)))))
        first = last
    keys = np.concatenate([k for k, _ in found]) if found else np.zeros(0, np.int64)
    values = np.concatenate([v for _, v in found]) if found else keys
    return keys >> 32, keys & 0xFFFFFFFF, values


def transposed(sizes: np.ndarray) -> Rows:
    """The transpose of a matrix whose rows hold ``sizes`` consecutive columns each."""
    return np.arange(sizes.sum() + 1), np.repeat(np.arange(len(sizes)), sizes)


def consecutive(sizes: np.ndarray) -> Rows:
    """The matrix whose rows hold ``sizes`` consecutive columns each."""
    return np.concatenate([[0], np.cumsum(sizes)]), np.arange(sizes.sum())


def group_sizes(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and of B in each group, from their sizes in bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    count = lambda ends: np.diff(np.searchsorted(ends, common, "right"), prepend=0)
    return count(a_ends), count(b_ends)


def shared_group_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (of A, of B) of all token pairs that lie in the same group."""
    a_groups, b_groups = group_sizes(a_sizes, b_sizes)
    rows, columns, _ = product(
        (np.arange(a_groups.sum() + 1), np.repeat(np.arange(len(a_groups)), a_groups)), consecutive(b_groups)
    )
    return rows, columns


class Aligner:
    """Aligns texts under a byte-level ``.json`` vocabulary (A) and a sentencepiece ``.model`` (B)."""

    def __init__(self, vocabulary_a: str, vocabulary_b: str):
        import sentencepiece
        import tiktoken

        self.b = sentencepiece.SentencePieceProcessor(model_file=vocabulary_b)
        # A byte-level vocabulary writes printable Latin-1 bytes as themselves, and the
        # others, in order, as the characters from U+0100 on.
        letters = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
        rest = [b for b in range(256) if b not in letters]
        byte_of = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(rest)}
        with open(vocabulary_a, encoding="utf-8") as file:
            model = json.load(file)
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {
            bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special
        }
        # Ids in the order of merges let the faster library give the same tokens.
        merged = [ranks[bytes(byte_of[c] for c in "".join(pair) if c != " ")] for pair in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{vocabulary_a}: token ids don't follow the order of merges")
        self.a = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.a_bytes[i] = piece
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_size = np.array([len(x) for x in self.a_bytes])
        self.b_size = np.array([len(x) for x in self.b_bytes])
        most = max(len(self.a_bytes), len(self.b_bytes))
        # Each id followed by a separator: within a side, after A's side, after B's side.
        self.texts = [b"%d%c" % (i, end) for i in range(most) for end in b",|;"]
        self.text_size = np.array([len(x) for x in self.texts])
        # Per word its groups as text, its links and its three counts, or _UNKEPT where a
        # vocabulary changes its bytes.
        self.memo: dict[str, tuple[bytes, bytes, int]] = {}
        self.older = self.memo

    def _learn(self, words: list[str]) -> None:
        """Align ``words`` as one text, in which a single space comes before each."""
        text = " ".join(words)
        a = np.array(self.a.encode_ordinary(" " + text))
        b = np.array(self.b.encode(text, num_threads=1))
        data = b" " + text.encode()
        if not (
            b"".join(map(self.a_bytes.__getitem__, a.tolist()))
            == data
            == b"".join(map(self.b_bytes.__getitem__, b.tolist()))
        ):
            if len(words) == 1:
                self.memo[words[0]] = b"", b"", _UNKEPT
            else:
                middle = len(words) // 2
                self._learn(words[:middle])
                self._learn(words[middle:])
            return
        a_sizes, b_sizes = self.a_size[a], self.b_size[b]
        rows, columns, _ = product(consecutive(a_sizes), transposed(b_sizes))
        links = (a[rows] << B_BITS | b[columns]).tobytes()
        a_groups, b_groups = group_sizes(a_sizes, b_sizes)
        # Write the ids group by group, A's side first.
        a_last, b_last = np.cumsum(a_groups), np.cumsum(b_groups)
        codes = np.empty(len(a) + len(b), np.int64)
        a_codes, b_codes = 3 * a, 3 * b
        a_codes[a_last - 1] += 1
        b_codes[b_last - 1] += 2
        codes[np.arange(len(a)) + np.repeat(b_last - b_groups, a_groups)] = a_codes
        codes[np.arange(len(b)) + np.repeat(a_last, b_groups)] = b_codes
        groups = b"".join(map(self.texts.__getitem__, codes.tolist()))
        # Tokens of both sides end where a word ends.
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        a_ends = np.searchsorted(np.cumsum(a_sizes), ends) + 1
        b_ends = np.searchsorted(np.cumsum(b_sizes), ends) + 1
        group_ends = np.searchsorted(a_last, a_ends) + 1
        counts = [np.diff(n, prepend=0).tolist() for n in (a_ends, b_ends, group_ends)]
        text_ends = np.cumsum(self.text_size[codes])[a_ends + b_ends - 1].tolist()
        link_ends = (8 * np.searchsorted(rows, a_ends)).tolist()
        text_at = link_at = 0
        for word, text_end, link_end, n_a, n_b, n_groups in zip(words, text_ends, link_ends, *counts):
            self.memo[word] = groups[text_at:text_end], links[link_at:link_end], n_a | n_b << 40 | n_groups << 80
            text_at, link_at = text_end, link_end

    def _recall(self, wanted: set[str], alone: set[str], at_once: int = 2000) -> None:
        """Fill the memo for the ``wanted`` words.  Those in ``alone`` begin or end with white space,
        which could form a token with a space beside it."""
        words = set(filterfalse(self.memo.__contains__, wanted))
        if len(self.memo) + len(words) > MEMO_WORDS:
            self.older, self.memo = self.memo, {}
            words = wanted
        known = set(filter(self.older.__contains__, words))
        self.memo.update({word: self.older[word] for word in known})
        new = list(words - known - alone)
        for start in range(0, len(new), at_once):
            self._learn(new[start : start + at_once])
        for word in (alone & words) - known:
            self._learn([word])

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """Per text: tokens of A, tokens of B, groups, the groups as text, distinct links and
        how often each occurs."""
        for start, end in by_bytes(texts, 1_000_000):
            yield from self._align([text or "" for text in texts[start:end]])

    def _align(self, texts: list[str]) -> Iterator[tuple]:
        split, alone = [], set()
        for text in texts:
            words = text.split(" ") if text else []
            if words and (text[0].isspace() or text[-1].isspace() or _other_space(text)):
                words = _single_spaces(text)
                alone |= {word for word in (words[0], words[-1]) if word != word.strip()}
            split.append(words)
        used = set().union(*split)
        self._recall(used, alone)
        for words in split:
            groups, links, counts = zip(*map(self.memo.__getitem__, words)) if words else ([], [], [])
            counts = sum(counts)
            if not words or counts >= _UNKEPT:
                yield 0, 0, 0, b"", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            groups, links = b"".join(groups)[:-1], np.frombuffer(b"".join(links), np.int64)
            part = (1 << 40) - 1
            yield counts & part, counts >> 40 & part, counts >> 80, groups, *np.unique(links, return_counts=True)
        if max(map(len, used), default=0) > 1000:  # a long text without spaces isn't kept
            self.memo = {word: found for word, found in self.memo.items() if len(word) <= 1000}


def align(docs: DataFrame, vocabulary_a: str, vocabulary_b: str, text: str = "text") -> DataFrame:
    """Align every whole text under two vocabularies.

    Returns the rows of ``docs``, repeats included, with all columns but ``text``, and
    ``n_a``, ``n_b`` (tokens), ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2``: ids of both sides)
    and ``links`` (distinct links and their number); columns of these names are replaced.
    Texts that are null or empty, or whose bytes a vocabulary doesn't keep, have zeros and
    no links."""
    result = arrow_schema(RESULT)
    kept = [c for c in docs.columns if c not in result.names and c != text]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema] + [RESULT])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary_a, vocabulary_b)

        def table(batch: pa.RecordBatch, start: int, rows: list[tuple]) -> pa.RecordBatch:
            *numbers, groups, links, counts = zip(*rows)
            ends = np.cumsum([0, *map(len, links)])
            pairs = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(links)), pa.array(np.concatenate(counts).astype(np.int32))], ["link", "n"]
            )
            own = [batch.column(i) for i in range(len(kept))]
            return pa.RecordBatch.from_arrays(
                [column.slice(start, len(rows)) for column in own]
                + [pa.array(n, pa.int64()) for n in numbers]
                + [pa.array(groups, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                names=[*kept, *result.names],
            )

        for batch in batches:
            start, size, rows = 0, 0, []
            for row in aligner.align(batch.column(len(kept)).to_pylist()):
                rows.append(row)
                size += len(row[3]) + 12 * len(row[4])
                if size > 8_000_000:
                    yield table(batch, start, rows)
                    start, size, rows = start + len(rows), 0, []
            if rows:
                yield table(batch, start, rows)

    return docs.select(*kept, F.col(text).alias("text")).mapInArrow(run, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(link, docs, best)``: in how many documents each id pair is linked, and whether no
    other pair with its first id is linked in more."""
    counts = aligned.select(F.explode("links.link").alias("link")).groupBy("link").agg(F.count("*").alias("docs"))
    first = F.shiftright("link", B_BITS)
    most = counts.groupBy(first.alias("a")).agg(F.max("docs").alias("most"))
    return counts.withColumn("a", first).join(most, "a").select("link", "docs", (F.col("docs") == F.col("most")).alias("best"))


def with_link_scores(aligned: DataFrame, path: str) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` (links that are the commonest of their first
    id) and ``count_sum`` (documents that hold each link, summed), instead of ``links``.

    The rows are stored at ``path``, which must not exist, since two passes read them."""
    spark, row = aligned.sparkSession, unused(aligned, "row")
    aligned.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    lookup_path = f"{path.rstrip('/')}-counts"
    link_counts(stored).write.parquet(lookup_path)
    lookup = bounded_broadcast(spark.read.parquet(lookup_path), LOOKUP_ROWS)
    scores = (
        stored.select(row, F.inline("links"))
        .join(lookup, "link")
        .groupBy(row)
        .agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("docs")).alias("count_sum"),
        )
    )
    new = ["n_links", "n_best", "count_sum"]
    return (
        stored.drop("links", *new)
        .join(scores, row, "left")
        .drop(row)
        .na.fill(0, new)
    )
