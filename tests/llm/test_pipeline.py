"""Stages of the document pipeline.  All texts are made up."""

from __future__ import annotations

import os
from collections import Counter

import corpus_pipeline
from tests.llm.rows import documents, frame, prose

PASSAGE = "é" * 40 + " " + prose(1, 30)


def test_cut_texts_keep_their_own_replacement_characters(spark):
    texts = {
        1: "ê" + PASSAGE,  # shares the first byte of its last character with what document 2 has there
        2: "a \ufffd b \x1a1 \x1a " + "é" + PASSAGE + " \ufffd end",
        3: "untouched \ufffd",
        4: None,
        5: "",
    }
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert kept.keys() == {1, 2, 3}
    assert kept[1].text == texts[1] and kept[3].text == texts[3]
    start, end = kept[2].text.split("\x1a ")
    assert start == "a \ufffd b \x1a1 " and end.replace("é", "") == " \ufffd end"
    assert kept[2].n_chars == len(kept[2].text)


def kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_quality_stage_keeps_whole_rows(spark):
    docs = frame(spark)
    good = corpus_pipeline.keep_good(spark, docs, "")
    assert good.columns == docs.columns
    short_or_repetitive = {6, 7, 8, 9, 10, 11, 12, 13, 15}
    assert kept(good) == Counter((i, t) for i, t in documents() if i not in short_or_repetitive)


def test_one_of_similar_documents_stays(spark):
    rows = documents() + [(None, prose(1)), (None, prose(8)), (None, prose(8)), (None, prose(8) + " end"), (1, prose(9))]
    found = kept(corpus_pipeline.keep_one_of_similar(spark, frame(spark, rows), ""))
    gone = {2, 3}
    want = {(i, t) for i, t in documents() if i not in gone} | {(1, prose(9))}
    unnamed = set(found) - want
    assert max(found.values()) == 1 and want <= set(found)
    assert len(unnamed) == 1 and unnamed < {(None, prose(8)), (None, prose(8) + " end")}


def test_leaking_documents_go(spark, scratch_dir):
    items = [(1, " ".join(prose(1).split(" ")[20:40])), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    found = kept(corpus_pipeline.drop_leaks(spark, frame(spark), scratch_dir))
    assert found == Counter((i, t) for i, t in documents() if i not in {1, 2, 3})


def test_packing_covers_every_document(spark):
    pieces = corpus_pipeline.pack(spark, frame(spark), "").groupBy("doc_id").count().collect()
    assert {r.doc_id for r in pieces} == {i for i, _ in documents()}
