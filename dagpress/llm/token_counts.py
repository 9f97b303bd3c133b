"""Token counts of whole texts, without keeping the ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from dagpress.llm.tokens import by_bytes, load


def pieces(text: str | None, limit: int) -> Iterator[str]:
    """Cut a text before a space or line end, into pieces of about ``limit`` characters.

    A run without either stays whole, however long it is."""
    text = text or ""
    start = 0
    while len(text) - start > limit:
        cuts = [c for c in (text.find(" ", start + limit), text.find("\n", start + limit)) if c >= 0]
        if not cuts:
            break
        yield text[start : min(cuts)]
        start = min(cuts)
    yield text[start:]


def token_count(vocabulary: str, text, piece_chars: int = 200_000, batch_chars: int = 4_000_000):
    """Column with the number of tokens of ``text`` (null or empty: 0).

    Special strings inside texts are handled as the tokenizer library does by
    default; nothing is truncated, padded or added.  Texts longer than
    ``piece_chars`` are cut at white space where the vocabulary allows it, and
    batches hold about ``batch_chars`` characters, so a worker's memory depends on
    neither the longest text nor the rows of an Arrow batch."""

    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = load(vocabulary)
        for batch in batches:
            owners, parts = [], []
            for i, text in enumerate(batch.to_pylist()):
                for part in pieces(text, piece_chars) if tokens.by_word else [text]:
                    owners.append(i)
                    parts.append(part)
            counts = [0] * len(batch)
            for start, end in by_bytes(parts, batch_chars):
                for i, ids in zip(owners[start:end], tokens.encode(parts[start:end])):
                    counts[i] += len(ids) // 4
            yield pa.array(counts, pa.int64())

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from load(vocabulary).until_done(counted(batches))

    return count(text)


def with_token_counts(
    docs: DataFrame, vocabulary: str, text: str = "text", into: str = "n_tokens"
) -> DataFrame:
    """``docs`` with the token count of each row's whole text in column ``into``.

    Rows, repeats included, and other columns stay; an existing ``into`` is replaced."""
    return docs.withColumn(into, token_count(vocabulary, F.col(text)))
