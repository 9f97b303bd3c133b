"""Toxicity, the language model and web archives.  All texts and insults are made up."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pytest

from dagpress.llm import maxent, toxicity, warc
from tests.llm.rows import documents, frame, prose


def test_disguised_words_are_restored_and_scored(spark):
    draw = random.Random(4)
    rows = [(prose(i, 60) + (" " + draw.choice(["idiot", "loser", "moron"]) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    model = toxicity.train(spark.createDataFrame([*rows, (None, 0), ("", 0)], "text string, label int"))
    for written, word in (("1d10t", "idiot"), ("m.o.r.o.n", "moron"), ("looooser", "loser")):
        assert model.letters.restore(written) == word
    toxic = ["so 1D10T then", "a l o s e r here", prose(900, 60) + " m0ron!"]
    clean = [prose(i, 60) for i in range(500, 520)]
    assert min(map(model.score, toxic)) > 0.5 > max(map(model.score, clean))
    docs = frame(spark)
    scored = docs.select(toxicity.toxicity(model, docs["text"]).alias("s")).collect()
    assert len(scored) == len(documents()) and all(0 <= r.s <= 1 for r in scored)
    assert toxicity.train(spark.createDataFrame([], "text string, label int")).score("anything") <= 0.5


def test_letters_are_learned_from_texts_without_labels(spark):
    # Texts and labels are made up for the test.
    labelled = spark.createDataFrame([("some words", 0), ("an idiot", 1)], "text string, label int")
    texts = spark.createDataFrame([("Zweig zweig zweig zweig, (zweig)",), ("ein Zweig",), (None,)] + [("der Zweig",)] * 40, "text string")
    letters = toxicity.letter_model(texts)
    assert letters.trigrams["^^z"] == 3 + 1 + 1 + 1 + 40 and letters.trigrams["ig$"] == 46
    model = toxicity.train(labelled, letters)
    assert model.letters.restore("zw31g") == "zweig"


def test_language_model(spark, scratch_dir):
    rows = [*documents(), *((i, prose(i, 200)) for i in range(100, 160))]
    docs = frame(spark, rows).selectExpr("*", "doc_id % 4 <> 0 as train")
    found = maxent.language_scores(docs, os.path.join(scratch_dir, "lm")).collect()
    tokens = lambda text: (text or "").encode().lower().split() + [b"\n"]
    counts = Counter(w for i, t in rows if i is not None and i % 4 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    base = lambda ws: round(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws), 4)
    want = Counter((i, len(w := tokens(t)), sum(x in counts for x in w), base(w)) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == want
    assert {r.train_tokens for r in found} == {n}
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert maxent.language_scores(docs.limit(0), os.path.join(scratch_dir, "none")).count() == 0


def test_context_tells_words_of_a_class_apart(spark, scratch_dir):
    ends = ("eat an apple", "read a maple", "eat an maple", "read a apple")
    assert maxent.class_of(b"apple") == maxent.class_of(b"maple")
    rows = [(i, f"{prose(i, 5)} {ends[i % 2]}", True) for i in range(600)] + [(1000 + i, end, False) for i, end in enumerate(ends)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    score = {r.doc_id: r.score for r in maxent.language_scores(docs, os.path.join(scratch_dir, "lm")).where("held_out").collect()}
    assert score[1000] > score[1002] + 0.1 and score[1001] > score[1003] + 0.1


def test_captures_survive_the_archive(spark, scratch_dir):
    rows = [
        ("metadata", "m1", "q1", None, "k: v\r\n\r\nWARC/1.1\r\n"), ("request", "q1", "r1", "GET / HTTP/1.1", None),
        ("response", "r1", None, "HTTP/1.1 200 OK", "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n"), ("response", "r2", None, "HTTP/1.1 200 OK", ""),
    ]
    kinds = {"metadata": "application/warc-fields", "request": "application/http", "response": "application/http"}
    records = spark.createDataFrame(
        [(a, b, c and [c], None, "http://x/", kinds[a], None, d, (e or "").encode()) for a, b, c, d, e in rows], warc.RECORD
    )
    path = os.path.join(scratch_dir, "warc")
    warc.write_warc(records, path)
    found = {r.capture_id: r for r in warc.assemble_captures(warc.read_warc(spark, path)).collect()}
    assert set(found) == {"r1", "r2"}
    assert bytes(found["r1"].response.payload).decode() == rows[2][4]
    (request,), (metadata,) = found["r1"].requests, found["r1"].metadata
    assert request.http_head == "GET / HTTP/1.1" and bytes(metadata.payload).decode() == rows[0][4]
    assert found["r2"].requests == [] and found["r2"].metadata == []
    with pytest.raises(ValueError):
        list(warc.parse_records(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort"))


def test_captures_keep_all_records_whichever_names_the_other(spark, scratch_dir):
    rows = [
        ("response", "r1", ["q1", "m2"]), ("request", "q1", None), ("metadata", "m1", ["q1"]), ("metadata", "m2", None),
        ("request", "q2", ["r1"]), ("request", "q3", None), ("metadata", "m3", ["q3"]), ("response", "r4", None),
    ]
    records = spark.createDataFrame([(*row, *[None] * 6) for row in rows], warc.RECORD)
    path = os.path.join(scratch_dir, "warc")
    warc.write_warc(records, path)
    found = {
        r.capture_id: (r.response and r.response.record_id, [q.record_id for q in r.requests], [m.record_id for m in r.metadata])
        for r in warc.assemble_captures(warc.read_warc(spark, path)).collect()
    }
    assert found == {"r1": ("r1", ["q1", "q2"], ["m1", "m2"]), "m3": (None, ["q3"], ["m3"]), "r4": ("r4", [], [])}


def test_equal_payloads_name_the_first(spark):
    rows = [(3, "a", 1), (1, "a", 1), (2, "b", 1), (4, "", 0), (5, "", 0)]
    marked = warc.mark_revisits(spark.createDataFrame(rows, "id long, digest string, size int"), "id", "digest", "size", 1)
    assert {r.id: r.revisit_of for r in marked.collect()} == {1: None, 2: None, 3: 1, 4: None, 5: None}
