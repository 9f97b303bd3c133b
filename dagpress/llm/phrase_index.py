"""Benchmark decontamination with a positional inverted index of the training corpus.

The index holds a posting (document, position) for each corpus token that occurs in a
test item.  Each window of a test item is looked up from its two rarest terms: their
posting lists, shifted by the terms' offsets, are intersected, and what remains is held
against the documents' words.  Only Spark's own functions run.

Items are cut into overlapping passages of bounded length, so that neither the index nor
a comparison depends on the longest item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dagpress.llm.columns import unused
from dagpress.llm.quality_rules import let
from dagpress.operators.joins import bounded_broadcast

WINDOW = 10  # words
PASSAGE = 64  # words of an item compared at once

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """ASCII letters in lower case, digits and all other non-ASCII characters, in runs."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != "")


def document_key(doc_id: str, text: str) -> Column:
    """Tells rows apart where ids repeat; equal rows share a key and their result."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def passages(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Items in pieces of up to PASSAGE words that overlap by ``window - 1``: each window of
    an item lies whole in one of them.  An item of fewer words is one window."""
    step = PASSAGE - window + 1
    words = items.select(F.col(item_id).alias("item_id"), words_of(F.col(text)).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0)), F.lit(step))
    return (
        words.select("item_id", "all", F.explode(starts).alias("at"))
        .select("item_id", F.slice("all", F.col("at") + 1, F.lit(PASSAGE)).alias("words"))
        .select(
            F.xxhash64("item_id", "words").alias("passage"),
            "item_id",
            "words",
            F.least(F.lit(window), F.size("words")).alias("width"),
        )
        .distinct()
    )


def write_index(
    docs: DataFrame, terms: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Store the postings of all ``terms`` (column ``term``) in ``docs``: doc, pos, term."""
    tokens = docs.select(
        document_key(doc_id, text).alias("doc"), F.posexplode(words_of(F.col(text))).alias("pos", "term")
    )
    tokens.join(bounded_broadcast(terms.distinct()), "term").select(
        "doc", "pos", F.xxhash64("term").alias("term")
    ).write.parquet(path)


def rarest_terms(parts: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest terms of each window, by postings: rows (passage, at, term, then, next).

    ``at`` and ``then`` are their places in the passage.  Windows often share their rarest
    terms, so a passage has far fewer rows than windows."""
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    words = parts.select("passage", "width", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    ranked = words.withColumn("term", F.xxhash64("word")).join(counts, "term")
    ahead = Window.partitionBy("passage").orderBy("at").rangeBetween(0, PASSAGE)
    found = F.collect_list(F.struct("n", "at", "term", "width")).over(ahead)
    full = ranked.withColumn("window", found).select("passage", "width", "size", "at", "window")
    inside = F.filter("window", lambda w: w["at"] < F.col("at") + F.col("width"))
    pair = F.slice(F.sort_array(inside), 1, 2)
    return (
        # A window with a word that no document has cannot occur.
        full.where((F.size(inside) == F.col("width")) & (F.col("at") + F.col("width") <= F.col("size")))
        .select("passage", pair.alias("pair"))
        .select(
            "passage",
            F.col("pair")[0]["at"].alias("at"),
            F.col("pair")[0]["term"].alias("term"),
            F.element_at("pair", -1)["at"].alias("then"),
            F.element_at("pair", -1)["term"].alias("next"),
        )
        .distinct()
    )


def candidates(parts: DataFrame, index: DataFrame, slack: int = 0) -> DataFrame:
    """Where passages may occur: rows (doc, passage, start), start being the place of the
    passage's first word in the document, told by a window's rarest term.

    The window's second term must stand in its place too, or up to ``slack`` words off."""
    pairs = rarest_terms(parts, index)

    def postings(term: str, at: str) -> DataFrame:
        wanted = pairs.select(F.col(term).alias("term"), "passage", "at", "then", F.col(at).alias("offset"))
        return index.join(bounded_broadcast(wanted), "term").select(
            "doc", "passage", "at", "then", (F.col("pos") - F.col("offset")).alias("start")
        )

    first, second = postings("term", "at"), postings("next", "then")
    if slack:
        second = second.withColumn("by", F.explode(F.sequence(F.lit(-slack), F.lit(slack)))).withColumn(
            "start", F.col("start") + F.col("by")
        )
    both = first.join(second, ["doc", "passage", "at", "then", "start"], "left_semi")
    return both.select("doc", "passage", "start").distinct()


def exact_matches(words: Column, found: Column, window: int = WINDOW) -> Column:
    """A struct for one document: ``hits``, the places of words inside occurring windows,
    and ``items``, the items with such windows; ``found`` holds its candidate passages."""

    def places(candidate: Column) -> Column:
        same = F.transform(
            candidate["words"],
            lambda word, i: F.coalesce(F.get(words, F.greatest(candidate["start"] + i, F.lit(-1))) == word, F.lit(False)),
        )
        starts = F.sequence(F.lit(0), F.size(candidate["words"]) - candidate["width"])
        whole = lambda same: F.filter(
            starts, lambda i: F.forall(F.slice(same, i + 1, candidate["width"]), lambda equal: equal)
        )
        spread = lambda i: F.sequence(candidate["start"] + i, candidate["start"] + i + candidate["width"] - 1)
        return F.flatten(F.transform(let(same, whole), spread))

    located = F.transform(found, lambda c: F.struct(c["item_id"].alias("item_id"), places(c).alias("at")))
    return let(
        F.filter(located, lambda c: F.size(c["at"]) > 0),
        lambda located: F.struct(
            F.array_distinct(F.flatten(F.transform(located, lambda c: c["at"]))).alias("hits"),
            F.array_distinct(F.transform(located, lambda c: c["item_id"])).alias("items"),
        ),
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    index_path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (places of words that lie in an occurring window of
    ``window`` item words) and ``items`` (ids of the items they come from).

    Every row stays, repeats included; null and empty texts, and documents without a match,
    have empty arrays.  Columns of these three names are replaced.  The index is written to
    ``index_path``, which must not exist."""
    spark = docs.sparkSession
    parts = passages(items, item_id, item_text, window)
    write_index(docs, parts.select(F.explode("words").alias("term")), index_path, doc_id, text)
    index = spark.read.schema("doc long, pos int, term long").parquet(index_path)
    key, passed, match = (unused(docs, name) for name in ("_doc", "_found", "_match"))
    found = (
        candidates(parts, index)
        .join(bounded_broadcast(parts), "passage")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("item_id", "words", "width", "start")).alias(passed))
        .withColumnRenamed("doc", key)
    )
    matched = let(
        words_of(F.col(text)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.when(F.col(passed).isNotNull(), exact_matches(words, F.col(passed), window)).alias("m"),
        ),
    )
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    none = lambda kind: F.array().cast(f"array<{kind}>")
    kind = items.schema[item_id].dataType.simpleString()
    return (
        docs.withColumn(key, document_key(doc_id, text))
        .join(found, key, "left")
        .withColumn(match, matched)
        .select(
            *(docs[c] for c in kept),
            f"{match}.n_words",
            F.coalesce(f"{match}.m.hits", none("int")).alias("hits"),
            F.coalesce(f"{match}.m.items", none(kind)).alias("items"),
        )
    )
