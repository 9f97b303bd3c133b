"""Token files, packing and counts against the tokenizer library itself."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest

from dagpress.llm import packing, rans, token_counts, token_files
from dagpress.llm.tokens import Vocabulary, vocabulary_path
from tests.llm.rows import documents, frame, prose


def library_ids(texts, name="word_bpe_49k.json"):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(vocabulary_path(name))
    return [model.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("size", [0, 1, rans.LANES - 1, rans.LANES + 1, rans.CHECKPOINT + 5])
def test_blocks_decode_from_start_and_checkpoints(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.4, size), 9000).astype("<u4")
    coder = rans.Coder(*rans.frequency_table(ids))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    for i, point in enumerate(block["checkpoints"]):
        assert (coder.decode(block, i) == ids[point["token"] :]).all()
    if size:
        with pytest.raises(ValueError):
            coder.decode(block | {"crc32": block["crc32"] ^ 1})


def test_token_files_round_trip(spark, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(frame(spark), path, vocabulary_path())
    found = token_files.read_token_files(spark, path).join(token_files.shard_starts(spark, path), "shard").collect()
    found.sort(key=lambda r: r.start + r.shard_start)
    rows = sorted(documents(), key=lambda r: (r[0] is not None, r[0] or 0))
    want = [(key, np.array([*ids, 1], "<u4").tobytes()) for (key, _), ids in zip(rows, library_ids([t for _, t in rows]))]
    assert [(r.doc_id, bytes(r.ids)) for r in found] == want
    sizes = [len(ids) // 4 for _, ids in want]
    assert [r.start + r.shard_start for r in found] == [sum(sizes[:i]) for i in range(len(sizes))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_the_library(spark, name):
    counted = token_counts.with_token_counts(frame(spark), vocabulary_path(name))
    texts = [r.text for r in counted.collect()]
    assert [r.n_tokens for r in counted.collect()] == [len(ids) for ids in library_ids(texts, name)]
    assert "".join(token_counts.pieces("ab cd\nef gh", 3)) == "ab cd\nef gh"


def test_packing_loses_nothing(spark):
    pieces = packing.pack(frame(spark), vocabulary_path(), capacity=256).collect()
    rows = documents()
    assert sum(r.length for r in pieces) == sum(len(ids) + 1 for ids in library_ids([t for _, t in rows]))
    windows: dict = {}
    for r in pieces:
        assert len(r.ids) == 4 * r.length
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for window in windows.values():
        window.sort()
        assert [at for at, _ in window] == [sum(n for _, n in window[:i]) for i in range(len(window))]
        assert sum(n for _, n in window) <= 256


def test_differencing_balances_windows():
    sizes = np.random.default_rng(1).integers(1, 1000, 200).tolist()
    windows = packing.fill(sizes, 2048)
    assert sorted(i for w in windows for i in w) == list(range(200))
    assert max(sum(sizes[i] for i in w) for w in windows) <= 2048
    assert len(windows) <= 1.03 * sum(sizes) / 2048 + 1


def test_empty_tables(spark, scratch_dir):
    none = frame(spark, [])
    path = os.path.join(scratch_dir, "none")
    token_files.write_token_files(none, path, vocabulary_path())
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(none, vocabulary_path()).count() == 0
    assert token_counts.with_token_counts(none, vocabulary_path()).count() == 0


def test_a_full_memo_forgets_words_and_no_ids(monkeypatch):
    """Made-up words, more than the memo holds, some of them in every batch."""
    monkeypatch.setattr("dagpress.llm.tokens.MEMO_WORDS", 60)
    tokens = Vocabulary(vocabulary_path())
    seen = []
    for batch in range(8):
        texts = [f"The cat's Été, straße### {word}! x\x01y {batch}" for word in prose(batch, 20 + 10 * batch).split()]
        assert tokens.encode(texts) == [np.array(ids, "<u4").tobytes() for ids in library_ids(texts)]
        seen.append(len(tokens._words))
    assert seen[-1] < 60 + 90 and "straße" in tokens._words.to_pylist()


def test_lower_case_words_are_encoded_once():
    tokens = Vocabulary(vocabulary_path())
    tokens.encode(["unwhreon straße the"])  # made-up words
    tokens._ids = tokens._plain_ids = None
    assert len(tokens.encode(["Unwhreon THE\nStraße"])[0]) // 4 == len(library_ids(["unwhreon the straße"])[0])


def test_memory_of_a_worker_stays_flat_across_tasks():
    """Each made-up task reads words that no other task has."""
    tokens = Vocabulary(vocabulary_path())
    held = []
    for task in range(5):
        for part in range(10):
            words = (f"{task}w{part}x{i}" for i in range(10_000))
            tokens.encode([" ".join(words)])
        tokens.forget()
        with open("/proc/self/statm") as file:
            held.append(int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6)
    assert held[-1] - held[1] < 15


def test_reading_token_files_keeps_no_segments(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(spark.createDataFrame([(1, "a b " * 200_000)], "doc_id long, text string"), path, vocabulary_path())
    segments = spark.read.parquet(path).toArrow().to_batches()
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", lambda self, read, schema: read)
    read = token_files.read_token_files(spark, path)
    assert [n for batch in read(iter(segments)) for n in batch["n_tokens"].to_pylist()] == [400_001]
    tracemalloc.start()
    try:
        for _ in range(5):
            assert sum(len(batch) for batch in read(iter(segments))) == 1
        assert tracemalloc.get_traced_memory()[0] < 2_000_000  # a segment has 1.6 MB
    finally:
        tracemalloc.stop()
