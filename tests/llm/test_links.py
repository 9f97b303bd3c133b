"""Licence scans, ranked search and token alignment against plain Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from dagpress.llm import license_scan, ranked_search, token_alignment
from dagpress.llm.tokens import vocabulary_path
from tests.llm.rows import documents, frame, prose

_words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
MIT = license_scan.NOTICES["mit"].split()


def words(text):
    return [word.translate(_LOWER) for word in _words(text or "")]


def test_phrases_are_found_at_every_place(spark):
    texts = [
        "Released UNDER the MIT License. under the mit license",
        "under the mit x license",
        "the mit license under the mit",
        "CC-BY-NC cc by nc by nc",
        "cc by nc " * 500,
        None,
    ]
    rows = [(20 + i, text) for i, text in enumerate(texts)]
    found = license_scan.scan_licenses(frame(spark, documents() + rows + rows[:1]), license_scan.license_templates(spark))
    got = Counter((r.doc_id, r.n_words, *r.licenses[:3], tuple(r.licenses.phrase_labels)) for r in found.collect())
    want = Counter()
    for key, text in documents() + rows + rows[:1]:
        own = words(text)
        at = [
            (i, label)
            for phrase, label in license_scan.PHRASES.items()
            for i in range(len(own))
            if own[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in at]
        want[key, len(own), len(at), min(starts, default=None), max(starts, default=None), tuple(sorted({x for _, x in at}))] += 1
    assert got == want


@pytest.mark.parametrize(
    "text, labels",
    [
        (MIT, ["mit"]),
        (MIT[:30] + ["also"] + MIT[30:40] + MIT[42:], ["mit"]),  # a word more, two words fewer
        (MIT[: len(MIT) // 2], []),
        ([word for pair in zip(MIT, ["x"] * len(MIT)) for word in pair], []),
    ],
)
def test_altered_notices(spark, text, labels):
    docs = frame(spark, [(1, prose(1) + " " + " ".join(text) + " " + prose(2))])
    row = license_scan.scan_licenses(docs, license_scan.license_templates(spark)).first()
    assert row.licenses.labels == labels and (row.licenses.score >= license_scan.COVERED) == bool(labels)


def test_search_ranks_as_scoring_all_documents(spark, scratch_dir):
    copies = [(100 + i, prose(7)) for i in range(70)]  # equal scores
    rows = documents() + copies + [(200, " ".join([prose(8)] * 40)), (201, "ABC abc Abc\x00é")]
    queries = [(1, prose(7, 30)), (2, prose(8) + " " + prose(1)), (3, "abc É é"), (4, None), (None, "x"), (5, "unseen"), (1, prose(7, 30))]
    docs = frame(spark, rows).repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = ranked_search.search(docs, items, os.path.join(scratch_dir, "index"), k=20)

    held = [(key, Counter(words(text))) for key, text in rows if words(text)]
    total = sum(sum(counts.values()) for _, counts in held)
    df = Counter(word for _, counts in held for word in counts)
    want = []
    for item, text in set(queries):
        scored = []
        for key, counts in held:
            m = 50 + 50 * sum(counts.values()) * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[word] + 1)))
                * (1_000_000_000 * counts[word] // (1000 * counts[word] + 20 * m))
                for word in set(words(text)) & counts.keys()
            )
            if score:
                scored.append((-score, key is None, key or 0))
        want += [(item, i + 1, None if none else key, -s) for i, (s, none, key) in enumerate(sorted(scored)[:20])]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark, scratch_dir):
    none = frame(spark, [])
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(none, items, os.path.join(scratch_dir, "index")).count() == 0
    assert license_scan.scan_licenses(none, license_scan.license_templates(spark)).count() == 0


def aligned(text, a, b, a_bytes, b_bytes):
    """Groups and links of one text, byte by byte."""
    whole = (" " + text).encode() if text else b""
    a_parts, b_parts = [a_bytes[i] for i in a], [b_bytes[i] for i in b]
    if not whole or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
        return "", []
    a_at = [i for i, part in enumerate(a_parts) for _ in part]
    b_at = [i for i, part in enumerate(b_parts) for _ in part]
    groups, start = [], 0
    for end in range(1, len(whole) + 1):
        if end == len(whole) or (a_at[end] != a_at[end - 1] and b_at[end] != b_at[end - 1]):
            sides = (sorted(set(at[start:end])) for at in (a_at, b_at))
            groups.append("|".join(",".join(str(ids[i]) for i in side) for ids, side in zip((a, b), sides)))
            start = end
    return ";".join(groups), [(a[i], b[j]) for i, j in sorted(set(zip(a_at, b_at)))]


def test_alignment_equals_comparing_bytes(spark, scratch_dir):
    import sentencepiece
    from tokenizers import Tokenizer

    paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    odd = [" a  b ", "a▁ b", "\n", "日本語 text 😀😀", "<s> </s>", "can't 's", "x" * 3000, "a\x00 b\x1c c"]
    rows = documents() + [(30 + i, text) for i, text in enumerate(odd)]
    result = token_alignment.with_link_scores(
        token_alignment.align(frame(spark, rows), *paths), os.path.join(scratch_dir, "links")
    )
    assert "source" in result.columns and "text" not in result.columns

    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    tables = token_alignment.Aligner(*paths)
    want, found = [], []
    for key, text in rows:
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        groups, links = aligned(text, *ids, tables.a_bytes, tables.b_bytes)
        found.append((key, groups, *(map(len, ids) if groups else (0, 0)), links))
    docs = Counter(link for *_, links in found for link in set(links))
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(n, most.get(a, 0))
    for key, groups, n_a, n_b, links in found:
        best = sum(docs[link] == most[link[0]] for link in links)
        want.append((key, n_a, n_b, groups.count("|"), len(links), best, sum(docs[link] for link in links), groups))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    got = [(*(r[c] for c in columns), bytes(r.groups).decode()) for r in result.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_products_equal_dense_ones():
    draw = np.random.default_rng(3)
    a, b = draw.random((30, 40)) < 0.2, draw.random((40, 25)) < 0.3
    rows = lambda m: (np.concatenate([[0], np.cumsum(m.sum(axis=1))]), np.nonzero(m)[1])
    dense = np.zeros((30, 25), int)
    i, j, value = token_alignment.product(rows(a), rows(b), at_once=50)
    dense[i, j] = value
    assert (dense == a.astype(int) @ b.astype(int)).all()
    pairs = token_alignment.shared_group_links(np.array([1, 2, 1]), np.array([2, 1, 1]))
    assert list(zip(*map(list, pairs))) == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]
