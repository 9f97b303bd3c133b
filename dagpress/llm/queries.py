"""Jobs over the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.llm import (
    jaccard_join,
    license_scan,
    maxent,
    packing,
    phrase_index,
    quality_rules,
    ranked_search,
    suffix_dedup,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
)
from dagpress.llm.tokens import vocabulary_path
from dagpress.session import scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and digest each document's ids."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, vocabulary_path())
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .join(F.broadcast(token_files.shard_starts(spark, path)), "shard")
        .select("doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, with a digest."""
    return packing.pack(documents(spark, data_dir), vocabulary_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    counted = token_counts.with_token_counts(documents(spark, data_dir), vocabulary_path())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    found = F.col("quality.measures")
    too_short = found["n_words"] < 10
    repetitive = 100 * found["n_repeat_words"] > 20 * found["n_words"]
    return quality_rules.with_quality(documents(spark, data_dir)).select(
        "doc_id",
        *(found[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        (too_short | repetitive).alias("base_failed"),
        (~(too_short | repetitive) & F.col("quality.kept")).alias("kept"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of every document repeat ten consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = phrase_index.find_items(documents(spark, data_dir), items, scratch_path(spark, "phrase-index"))
    ids = F.sort_array(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def similar_document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near-duplicates of every document: five words, similarity 0.8."""
    return jaccard_join.similar_documents(documents(spark, data_dir)).drop("class_text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier documents."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffix_dedup.remove_repeats(documents(spark, data_dir)).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def held_out(parts: int):
    """Whether a document is kept from training: a share of 1 / ``parts``, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5))
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.train(toxicity.labelled_sample(docs, labels), toxicity.letter_model(docs))
    scored = docs.select("doc_id", held_out(5).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = documents(spark, data_dir).withColumn("train", ~held_out(10))
    return maxent.language_scores(docs, scratch_path(spark, "language-model"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and where it names them."""
    found = license_scan.scan_licenses(documents(spark, data_dir), license_scan.license_templates(spark))
    return found.select(
        "doc_id",
        "n_words",
        F.col("licenses.places").alias("n_base"),
        "licenses.first_word",
        "licenses.last_word",
        F.array_join("licenses.phrase_labels", ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"),
        "licenses.score",
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, by weighted terms."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return ranked_search.search(documents(spark, data_dir), items, scratch_path(spark, "signatures"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    aligned = token_alignment.align(docs, vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"))
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", groups).drop("groups")
    return token_alignment.with_link_scores(aligned, scratch_path(spark, "token-links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
