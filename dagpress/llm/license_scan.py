"""Licence notices and phrases in documents, found by votes along diagonals.

All runs of three words of the documents are joined to the places where the same run stands
in a template.  Runs of one copy of a template have the same difference between the two
places: they vote for one diagonal.  A full diagonal is an exact copy; inserted or missing
words spread an altered copy over neighbouring diagonals, which are merged.  The join
compares the words themselves besides their hashes, so every vote is verified.

Only Spark's own functions run, and only votes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dagpress.llm.columns import unused
from dagpress.llm.phrase_index import document_key, words_of
from dagpress.llm.quality_rules import let
from dagpress.operators.joins import bounded_broadcast

GRAM = 3  # words
DRIFT = 4  # inserted or missing words that an altered copy may have between two runs
COVERED = 0.7  # share of a notice's words that an altered copy must have

# Phrases count only where all their words stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices that authors place in their works, by label.
NOTICES = {
    "apache-2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl": "licensed under the GNU General Public License, version",
    "gpl-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software"
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/"
    ),
}


def license_templates(spark: SparkSession) -> DataFrame:
    """The phrases and notices above: ``label``, ``text`` and ``exact`` (phrases)."""
    rows = [(label, text, True) for text, label in PHRASES.items()]
    rows += [(label, text, False) for label, text in NOTICES.items()]
    return spark.createDataFrame(rows, "label string, text string, exact boolean")


def word_runs(words: Column) -> Column:
    """All runs of GRAM consecutive words, each joined by spaces, in order."""
    places = F.sequence(F.lit(1), F.size(words) - GRAM + 1)
    run = lambda i: F.concat_ws(" ", *(F.element_at(words, i + k) for k in range(GRAM)))
    return F.when(F.size(words) >= GRAM, F.transform(places, run)).otherwise(F.array().cast("array<string>"))


def diagonal_votes(docs: DataFrame, templates: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``(doc, template, diagonal, offsets)``: the places of a template's runs that occur in a
    document, by the difference to their place there.  A diagonal has at most as many
    offsets as the template has words, however long the document."""
    known = templates.select("template", F.posexplode(word_runs(F.col("words"))).alias("offset", "run"))
    known = known.withColumn("hash", F.xxhash64("run"))
    runs = docs.select(
        document_key(doc_id, text).alias("doc"), F.posexplode(let(words_of(F.col(text)), word_runs)).alias("pos", "run")
    ).withColumn("hash", F.xxhash64("run"))
    return (
        runs.join(bounded_broadcast(known), ["hash", "run"])
        .groupBy("doc", "template", (F.col("pos") - F.col("offset")).alias("diagonal"))
        .agg(F.collect_set("offset").alias("offsets"))
    )


def find_templates(
    docs: DataFrame,
    templates: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    drift: int = DRIFT,
    covered: float = COVERED,
) -> DataFrame:
    """Copies of templates: ``(doc, label, exact, first_word, share)``, one row per place.

    ``templates`` has ``label``, ``text`` and ``exact``.  Exact templates count where all their
    words stand consecutively, overlapping places too.  Of the others, diagonals up to
    ``drift`` apart are merged, and each template's best place in a document is returned if
    it has a share of at least ``covered`` of its words.  Templates of fewer than three words
    and null ones match nothing.  ``doc`` is :func:`document_key`; rows with equal id and text
    share their places."""
    templates = (
        templates.withColumn("words", words_of(F.col("text")))
        .withColumn("template", F.xxhash64("label", "words", "exact"))
        .dropDuplicates(["template"])
    )
    about = templates.select("template", "label", "exact", F.size("words").alias("size"))
    votes = diagonal_votes(docs, templates, doc_id, text).join(F.broadcast(about), "template")
    whole = votes.where(F.col("exact") & (F.size("offsets") == F.col("size") - GRAM + 1)).select(
        "doc", "label", "exact", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("share")
    )
    nearby = Window.partitionBy("doc", "template").orderBy("diagonal").rangeBetween(0, drift)
    merged = votes.where(~F.col("exact")).withColumn(
        "offsets", F.array_distinct(F.flatten(F.collect_list("offsets").over(nearby)))
    )
    matched = F.array_distinct(
        F.flatten(F.transform("offsets", lambda o: F.sequence(o, o + GRAM - 1)))
    )
    best = (
        merged.withColumn("share", F.size(matched) / F.col("size"))
        .groupBy("doc", "template")
        .agg(
            F.first("label").alias("label"),
            F.first("exact").alias("exact"),
            F.max(F.struct("share", (-F.col("diagonal")).alias("before"))).alias("best"),
        )
        .where(F.col("best.share") >= covered)
        # A copy that lacks its first words begins before the document's first word.
        .select("doc", "label", "exact", F.greatest(-F.col("best.before"), F.lit(0)).alias("first_word"), "best.share")
    )
    return whole.unionByName(best)


def scan_licenses(
    docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: a struct of ``places`` (exact places of
    phrases), ``first_word`` and ``last_word`` (their smallest and largest start, null without
    one), ``phrase_labels``, ``labels`` (of phrases and notices; both sorted, distinct) and
    ``score`` (share of words of the best copy, 0 without one).

    Every row stays, repeats included; null and empty texts have no words and no places.
    Columns of the two names are replaced."""
    exact, key = F.col("exact"), unused(docs, "doc_key")
    found = (
        find_templates(docs, templates, doc_id, text)
        .groupBy(F.col("doc").alias(key))
        .agg(
            F.struct(
                F.count(F.when(exact, 1)).alias("places"),
                F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
                F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
                F.sort_array(F.collect_set(F.when(exact, F.col("label")))).alias("phrase_labels"),
                F.sort_array(F.collect_set("label")).alias("labels"),
                F.max("share").alias("score"),
            ).alias("licenses")
        )
    )
    none = F.struct(
        F.lit(0).cast("long").alias("places"),
        F.lit(None).cast("long").alias("first_word"),
        F.lit(None).cast("long").alias("last_word"),
        F.array().cast("array<string>").alias("phrase_labels"),
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
    )
    return (
        docs.drop("licenses")
        .withColumn(key, document_key(doc_id, text))
        .withColumn("n_words", F.size(words_of(F.col(text))).cast("long"))
        .join(found, key, "left")
        .withColumn("licenses", F.coalesce("licenses", none))
        .drop(key)
    )
