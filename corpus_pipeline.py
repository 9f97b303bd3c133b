"""From raw documents to packed training sequences.

Each stage works on all that the one before it kept, as written to shared storage:
quality rules, near-duplicates, repeated passages, benchmark leaks, packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.llm import jaccard_join, packing, phrase_index, quality_rules, suffix_dedup
from dagpress.llm.tokens import vocabulary_path
from dagpress.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and empty texts are too short and go."""
    return quality_rules.with_quality(docs).where("quality.kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that near-duplicate links connect, the one with the smallest id.

    Documents without an id are the last choice, and of repeated rows one stays.  Null and
    empty texts are near-duplicates of none and stay."""
    classes = jaccard_join.similar_documents(docs).select("class_id", "class_text").distinct()
    first = (F.xxhash64(docs["text"]) == classes["class_text"]) & docs["doc_id"].eqNullSafe(classes["class_id"])
    return docs.join(classes, first, "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that earlier documents have; emptied documents go.

    A cut inside a character takes the whole character.  Replacement characters that a text
    had before stay.  Null and empty texts go."""
    cut = suffix_dedup.remove_repeats(docs)
    # What is left of cut characters becomes replacement characters.  Those of the text itself
    # are written in another way meanwhile, after a mark that is itself escaped.
    mark, broken = F.lit("\x1a"), F.lit("\uFFFD")
    own = F.replace(F.replace(F.col("kept").cast("string"), mark, F.lit("\x1a0")), broken, F.lit("\x1a1"))
    whole = F.replace(F.make_valid_utf8(own), broken, F.lit(""))
    whole = F.replace(F.replace(whole, F.lit("\x1a1"), broken), F.lit("\x1a0"), mark)
    mended = F.when(F.col("n_spans") == 0, F.col("text")).otherwise(whole)
    return cut.withColumn("text", mended).where("text <> ''").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item.  Null and empty
    texts repeat none and stay."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = phrase_index.find_items(docs, items, scratch_path(spark, "phrase-index"))
    return found.where(F.size("hits") == 0).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of up to 2048 tokens, one row per piece of a document.  Null texts count as
    empty: they are an end token only."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
