"""Tokenizer access for Spark tasks, with a memo of words.

Most of a tokenizer's time goes into normalising and splitting text that repeats
the same words.  Where white space separates tokens without becoming part of one,
a text's ids are the ids of its words in order, so a batch's distinct words are looked
up or encoded, and the texts put together from them.  Whether that holds is probed when
a vocabulary is loaded; other vocabularies encode whole texts.
"""

from __future__ import annotations

import ctypes
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BPE = "word_bpe_49k.json"
MEMO_WORDS = 300_000  # about 15 MB per worker
_LATIN = r"\A(?P<stem>[A-Za-zß-öø-ÿÀ-ÖØ-Þ]+)(?P<end>[!-/:-@\[-`{-~]*)\z"
_LOWER = r"\A[a-zß-öø-ÿ]+\z"
_MARK = "\x01"  # separates words that are encoded together
_TOGETHER = 500


def vocabulary_path(name: str = WORD_BPE, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def arrow_schema(ddl: str):
    """Arrow's form of a Spark schema, for functions that build their own batches."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def return_memory() -> None:
    """Give freed memory back to the system, which a waiting worker would keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` values each, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


@lru_cache(maxsize=4)
def load(path: str) -> Vocabulary:
    """The vocabulary at ``path``, kept for the life of a Python worker."""
    return Vocabulary(path)


class Vocabulary:
    """Token ids (little-endian unsigned 32-bit) of texts, for tokenizers ``.json``
    and sentencepiece ``.model`` files.  Null texts count as empty."""

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._ids = self._plain_ids = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer, pre_tokenizers

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            encoder = lambda model: lambda texts: [
                e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)
            ]
            self._ids = encoder(model)
            # The same model, held once, without the normalising that lower-case words don't need.
            plain = Tokenizer(model.model)
            plain.pre_tokenizer = pre_tokenizers.Sequence(
                [
                    pre_tokenizers.CharDelimiterSplit(" "),
                    pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
                ]
            )
            self._plain_ids = encoder(plain)
        one = lambda text: self._ids([text])[0]
        mark = one(_MARK)
        self._mark = mark[0] if len(mark) == 1 else None
        self.by_word = self._mark is not None and all(
            one(text) == [i for word in text.split() for i in one(word)]
            for text in ("a b", " The\n\n cat's, sat. ", "1 2 é\nÜber", f"x {_MARK} y")
        )
        self.folds = self.by_word and all(
            one(text + end) == self._plain_ids([text.lower()])[0] + one(end)
            for text in ("Abc", "THE", "ÜBER", "élève", "unwhreon")
            for end in ("", "?!,", ";:", "###", "'\"", *string.punctuation)
        )
        # In a byte-level vocabulary a token has a character for each byte it stands for, and
        # perhaps a suffix at the end of a word.
        self._widths = np.zeros(0, np.int64)
        if self.folds:
            entries, suffix = model.get_vocab(), model.model.end_of_word_suffix or ""
            self._widths = np.zeros(max(entries.values()) + 1, np.int64)
            self._widths[list(entries.values())] = [len(token.removesuffix(suffix)) for token in entries]
        # The memo: words, how many batches had them, their numbers of ids, and the ids end to end.
        self._words = pa.array([""])
        self._uses = np.zeros(1, np.int64)
        self._sizes = np.zeros(1, np.int64)
        self._data = np.zeros(0, "<u4")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if not self.by_word:
            return [np.array(ids, "<u4").tobytes() for ids in self._ids([t or "" for t in texts])]
        split = pc.split_pattern(pa.array([(t or "").replace("\n", " ") for t in texts], pa.string()), " ")
        words = split.flatten().dictionary_encode()
        data, sizes = self._encode_distinct(words.dictionary)
        order = words.indices.to_numpy()
        starts, counts = (np.cumsum(sizes) - sizes)[order], sizes[order]
        ids = data[spread(starts, counts)].tobytes()
        ends = (4 * np.append(0, np.cumsum(counts))[split.offsets.to_numpy()]).tolist()
        return [ids[start:end] for start, end in zip(ends, ends[1:])]

    def until_done(self, results: Iterator) -> Iterator:
        """Pass on a task's results, then free what it used, its own variables included."""
        yield from results
        self.forget()

    def forget(self) -> None:
        """Give back memory at the end of a task, as its worker waits for other tasks.  The memo
        is small and stays."""
        return_memory()

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, end to end, and each word's number of ids.

        Words of Latin letters are looked up in lower case and without the punctuation after them."""
        if not self.folds:
            at = self._recall(words)
        else:
            found = pc.extract_regex(words, _LATIN)
            stems = pc.coalesce(pc.utf8_lower(pc.struct_field(found, [0])), words)
            parts = pa.concat_arrays([stems, pc.coalesce(pc.struct_field(found, [1]), "")]).dictionary_encode()
            at = self._recall(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
        counts = self._sizes[at]
        data = self._data[spread((np.cumsum(self._sizes) - self._sizes)[at], counts)]
        return data, counts.reshape(len(words), -1).sum(1) if len(words) else counts

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Places of distinct ``words`` in the memo, where new ones are added.  When it is full,
        half of it stays: the words of this batch and those that most batches had."""
        found = pc.index_in(words, value_set=self._words)
        new = found.is_null().to_numpy(zero_copy_only=False)
        at = found.fill_null(0).to_numpy().astype(np.int64)
        self._uses[at[~new]] += 1
        if len(self._words) + new.sum() > MEMO_WORDS:
            rank = self._uses.copy()
            rank[at[~new]] += rank.max()
            kept = np.sort(np.argsort(-rank, kind="stable")[: max(MEMO_WORDS // 2, len(at))])
            starts = np.cumsum(self._sizes) - self._sizes
            self._data = self._data[spread(starts[kept], self._sizes[kept])]
            self._words = self._words.take(pa.array(kept))
            self._uses, self._sizes = self._uses[kept], self._sizes[kept]
            at = np.searchsorted(kept, at)
        lower = np.zeros(len(words), bool)
        if self.folds:
            lower = pc.match_substring_regex(words, _LOWER).to_numpy(zero_copy_only=False)
        for part, learn in ((new & lower, self._learn_lower), (new & ~lower, self._learn)):
            if part.any():
                learned = words.filter(pa.array(part))
                data, sizes = learn(learned)
                at[part] = len(self._words) + np.arange(len(learned))
                self._words = pa.concat_arrays([self._words, learned])
                self._uses = np.append(self._uses, np.ones(len(learned), np.int64))
                self._sizes = np.append(self._sizes, sizes)
                self._data = np.append(self._data, data)
        return at

    def _learn_lower(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words and each word's number of ids, told by the tokens' widths."""
        data = _encode_runs(words.to_pylist(), " ", self._plain_ids)
        data = np.concatenate([np.zeros(0, "<u4"), *data])
        ends = np.cumsum(self._widths[data])
        wanted = np.cumsum(pc.binary_length(words).to_numpy())
        last = np.searchsorted(ends, wanted)
        if len(ends) and last[-1] == len(ends) - 1 and (ends[last] == wanted).all():
            return data, np.diff(last, prepend=-1)
        return self._learn(words)  # some token doesn't stand for its bytes

    def _learn(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of any words and each word's number of ids."""
        words, data, sizes = words.to_pylist(), [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
        for i, ids in enumerate(_encode_runs(words, f" {_MARK} ", self._ids)):
            run = words[i * _TOGETHER : (i + 1) * _TOGETHER]
            marks = ids == self._mark
            if marks.sum() == len(run) - 1:
                data.append(ids[~marks])
                sizes.append(np.diff(np.flatnonzero(marks), prepend=-1, append=len(ids)) - 1)
            else:  # a word of this run holds the separator itself
                own = self._ids(run)
                data += [np.array(ids, "<u4") for ids in own]
                sizes.append(np.array([len(ids) for ids in own]))
        return np.concatenate(data), np.concatenate(sizes)


def _encode_runs(words: list[str], separator: str, encode) -> list[np.ndarray]:
    runs = [separator.join(words[i : i + _TOGETHER]) for i in range(0, len(words), _TOGETHER)]
    return [np.array(ids, "<u4") for ids in encode(runs)]


def text_runs(batch: pa.RecordBatch, rows: int = 500) -> Iterator[tuple[list, list]]:
    """Keys and texts of a batch of these two columns, a few at a time, so that a worker does
    not hold the batch a second time as Python objects."""
    for start in range(0, len(batch), rows):
        keys, texts = (column.to_pylist() for column in batch.slice(start, rows).columns)
        for first, last in by_bytes(texts):
            yield keys[first:last], texts[first:last]


def by_bytes(texts: list[str | None], limit: int = 2_000_000):
    """Runs (start, end) of consecutive texts of about ``limit`` characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > limit:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)
