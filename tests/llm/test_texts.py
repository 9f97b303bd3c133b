"""Quality rules, phrase search, similarity join and repeat removal against brute force."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np

from dagpress.llm import jaccard_join, phrase_index, quality_rules, suffix_dedup
from tests.llm.rows import documents, frame, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def by_row(rows, *columns):
    return Counter((r.doc_id, r.text, *(tuple(x) if isinstance(x := r[c], list) else x for c in columns)) for r in rows)


def test_quality_measures(spark):
    def measure(text):
        words = WORDS(text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORDS(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    judged = quality_rules.with_quality(frame(spark)).select("doc_id", "text", "quality.kept", "quality.measures.*").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert by_row(judged, *names) == Counter((i, t, *measure(t)) for i, t in documents())
    kept = {r.doc_id for r in judged if r.kept}
    assert 11 not in kept and 6 not in kept
    assert quality_rules.with_quality(frame(spark, [])).count() == 0


def test_stop_words_are_judged_in_listed_languages_only(spark):
    polish = "Wczoraj wieczorem poszliśmy razem nad rzekę, gdzie dzieci długo bawiły się przy starym moście. "
    polish += "Potem wróciliśmy spokojnie przez las, zbierając grzyby, jagody oraz kolorowe liście dla naszej babci. "
    polish += "Kolację przygotował dziadek, który opowiadał nam stare historie o swoich podróżach przez góry, miasta, wsie. "
    polish += "Rano obudziło nas słońce, więc szybko zjedliśmy śniadanie, spakowali plecaki, pożegnali wszystkich sąsiadów."
    rows = [(1, polish, "pl"), (2, polish, "en-GB"), (3, polish, None), (4, "the " + polish, "EN")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda judged: {r.doc_id for r in judged.where("quality.kept").collect()}
    assert kept(quality_rules.with_quality(docs)) == {1, 3, 4}
    assert kept(quality_rules.with_quality(docs.drop("lang"))) == {1, 2, 3, 4}


def test_phrases(spark, scratch_dir):
    find = re.compile("[0-9a-z\x80-\U0010ffff]+").findall
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    items = [(1, prose(2, 30)), (2, "TWO, words"), (3, None), (4, prose(99)), (5, prose(1, 90)), (5, "x")]
    windows: dict = {}
    for item, text in items:
        words = find(lower(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)

    def search(text):
        words, hits, found = find(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[i : i + size])):
                    hits.update(range(i, i + size))
                    found |= owners
        return len(words), tuple(sorted(hits)), tuple(sorted(found))

    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = phrase_index.find_items(frame(spark), benchmark, os.path.join(scratch_dir, "index")).collect()
    got = Counter((r.doc_id, r.text, r.n_words, tuple(sorted(r.hits)), tuple(sorted(r["items"]))) for r in found)
    assert got == Counter((i, t, *search(t)) for i, t in documents())
    none = phrase_index.find_items(frame(spark, []), benchmark.limit(0), os.path.join(scratch_dir, "none"))
    assert none.count() == 0


def test_near_matches_within_slack(spark, scratch_dir):
    words = [f"w{i}" for i in range(10)]
    docs = spark.createDataFrame([(1, " ".join([*words[:5], "new", *words[5:]])), (2, " ".join(words))], "doc_id long, text string")
    parts = phrase_index.passages(spark.createDataFrame([(1, " ".join([*words[:5], *words[5:]]))], "item_id long, text string"))
    path = os.path.join(scratch_dir, "near")
    phrase_index.write_index(docs, parts.selectExpr("explode(words) term"), path)
    index = spark.read.parquet(path)
    exact, near = (phrase_index.candidates(parts, index, slack).select("doc").distinct().count() for slack in (0, 1))
    assert 1 <= exact <= near == 2


def test_similar_documents(spark):
    rows = documents()
    grams = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := WORDS(t or "")) else None for _, t in rows]
    linked = lambda a, b: bool(grams[a] and grams[b]) and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    want = Counter((i, sum(linked(a, b) for b in range(len(rows)) if a != b)) for a, (i, _) in enumerate(rows))
    found = jaccard_join.similar_documents(frame(spark)).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == want
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[1] == classes[2] == classes[3] == 1 and classes[4] == 4 and classes[7] == 7
    assert jaccard_join.similar_documents(frame(spark, [])).count() == 0
    unnamed = [(None, rows[0][1]), (None, rows[2][1]), (None, rows[0][1]), (None, prose(7)), (None, None)]
    found = jaccard_join.similar_documents(frame(spark, unnamed)).collect()
    assert sorted(r.n_links for r in found) == [0, 0, 2, 2, 2]
    assert len({r.class_text for r in found}) == 3 and {r.class_id for r in found} == {None}
    bands, size = jaccard_join.choose_bands(0.8)
    assert 1 - (1 - 0.8**size) ** bands >= 0.999


def test_repeats_are_removed(spark):
    rows = documents()
    rank = lambda key: float("inf") if key is None else key
    first: dict = {}
    for key, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i : i + 50]] = min(first.get(data[i : i + 50], float("inf")), rank(key))

    def cut(key, text):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < rank(key):
                gone[i : i + 50] = True
        return bytes(np.frombuffer(data, np.uint8)[~gone]), int((gone & ~np.append(False, gone)[:-1]).sum())

    found = suffix_dedup.remove_repeats(frame(spark)).collect()
    assert Counter((r.doc_id, r.text, bytes(r.kept), r.n_spans) for r in found) == Counter((i, t, *cut(i, t)) for i, t in rows)
    assert suffix_dedup.remove_repeats(frame(spark, [])).count() == 0


def test_rows_of_a_bucket_do_not_follow_its_texts():
    """Made-up texts that all meet in one bucket."""
    nodes = np.random.default_rng(4).integers(-(1 << 63), (1 << 63) - 1, 5000)
    packed = suffix_dedup._pack(8, np.repeat(nodes, 2), places=np.arange(10_000))
    assert packed["part"].to_pylist() == list(range(8))
    found = {}
    for node, count, places in zip(*(packed[c].to_pylist() for c in ("node", "count", "places"))):
        assert count == [2] * len(node)
        found |= {n: places[2 * i : 2 * i + 2] for i, n in enumerate(node)}
    assert found == {n: [2 * i, 2 * i + 1] for i, n in enumerate(nodes.tolist())}
    assert len(suffix_dedup._pack(8, nodes[:0], places=nodes[:0])) == 0


def test_strings_sort_deep_and_shallow():
    data = np.random.default_rng(2).integers(97, 99, 600).astype(np.uint8)
    data[100:400] = 97
    starts = np.random.default_rng(3).integers(0, 550, 500)
    order, group = suffix_dedup.sort_strings(data, starts)
    strings = [data[s : s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert all((a == b) == (g == h) for a, b, g, h in zip(strings, strings[1:], group, group[1:]))
