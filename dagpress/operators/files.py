"""File-system layer analytics over repaired directory entries and contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagpress.functions.ids import lower_hex
from dagpress.functions.text import display_utf8, file_extension


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def extension_counts(entries: DataFrame) -> DataFrame:
    """Per extension of file entries: entries and distinct targets."""
    files = entries.where(F.col("type") == "file")
    return files.groupBy(file_extension("name").alias("extension")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("target").alias("distinct_contents"),
    )


def content_reuse(entries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` file targets contained in the most distinct directories.
    The (target, directory) pairs are de-duplicated first, hashed on both
    columns, so a file shared by millions of directories (the empty file) is
    spread over many tasks before the per-target count."""
    pairs = entries.where(F.col("type") == "file").select("target", "id").distinct()
    counts = pairs.groupBy("target").agg(F.count(F.lit(1)).alias("directories"))
    top = _ranked(counts, [F.desc("directories"), F.asc("target")], k)
    return top.select("rank", lower_hex("target").alias("sha1_git"), "directories")


def top_names(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entry names used for the most distinct targets."""
    pairs = entries.select("name", "target").distinct()
    counts = pairs.groupBy("name").agg(F.count("target").alias("target_count"))
    top = _ranked(counts, [F.desc("target_count"), F.asc("name")], k)
    return top.select(
        "rank", display_utf8("name").alias("name"), F.col("name").alias("name_bytes"), "target_count"
    )


def heavy_names(entries: DataFrame, share: float = 0.01) -> DataFrame:
    """Names used by at least ``share`` of all entries, with their counts.
    Counts are exact (partial aggregation makes frequent names cheap); the
    total is a one-row aggregate joined to every group."""
    counts = entries.groupBy("name").agg(F.count(F.lit(1)).alias("entries"))
    total = entries.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(total)
        .where(F.col("entries") >= F.lit(share) * F.col("_total"))
        .select("name", "entries")
    )


def distinct_names_estimate(entries: DataFrame, rsd: float = 0.01) -> DataFrame:
    return entries.agg(F.approx_count_distinct("name", rsd).cast("double").alias("estimate"))


def length_quantiles(
    contents: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of visible content length (rank error 1/accuracy)."""
    visible = contents.where(F.col("status") == "visible")
    values = visible.agg(
        F.percentile_approx("length", list(qs), accuracy).alias("_v")
    )
    pairs = F.transform(
        F.array(*[F.lit(float(q)) for q in qs]),
        lambda q, i: F.struct(
            q.alias("q"), F.element_at(F.col("_v"), i + 1).cast("bigint").alias("length")
        ),
    )
    return values.select(F.inline(pairs))


def content_status_summary(contents: DataFrame, skipped: DataFrame) -> DataFrame:
    a = contents.groupBy(
        F.lit("content").alias("source"), "status", F.lit(None).cast("string").alias("reason")
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_length"),
    )
    b = skipped.groupBy(F.lit("skipped_content").alias("source"), "status", "reason").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_length"),
    )
    return a.unionByName(b)
