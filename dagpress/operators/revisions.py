"""Revision history analytics: activity over time, time zones, merges, authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagpress.functions.dates import instant, offset_minutes, raw_offset
from dagpress.operators.privacy import pseudonym


def commits_per_month(revisions: DataFrame) -> DataFrame:
    """Revisions per UTC month 'YYYY-MM' of the committer date (null month for
    null dates; overflowing dates count in 1970-01)."""
    month = F.date_format(instant("committer_date"), "yyyy-MM")
    return revisions.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("revisions"))


def offset_distribution(revisions: DataFrame) -> DataFrame:
    """Revisions per committer UTC offset in minutes; null dates left out."""
    d = F.col("committer_date")
    return (
        revisions.where(d.isNotNull())
        .groupBy(offset_minutes(raw_offset(d)).alias("offset"))
        .agg(F.count(F.lit(1)).alias("revisions"))
    )


def merge_share(revisions: DataFrame) -> DataFrame:
    """Per revision type: total, roots, merges (2+ parents), octopus (3+)."""
    n = F.size("parents")
    return revisions.groupBy("type").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.count(F.when(n == 0, 1)).alias("roots"),
        F.count(F.when(n >= 2, 1)).alias("merges"),
        F.count(F.when(n >= 3, 1)).alias("octopus"),
    )


def top_authors(revisions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pseudonymous authors with most revisions (ties by digest).
    Counting is a partial aggregate, so a bot identity writing a large share
    of all commits is collapsed map-side; the top-k is a bounded merge."""
    counts = (
        revisions.select(pseudonym("author").alias("author"))
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(F.count(F.lit(1)).alias("revisions"))
    )
    top = counts.orderBy(F.desc("revisions"), F.asc("author")).limit(k)
    order = Window.orderBy(F.desc("revisions"), F.asc("author"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "author", "revisions")


def distinct_authors_per_year(revisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct author full names per year of the author date
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    year = F.year(instant("date"))
    return (
        revisions.where(F.col("date").isNotNull() & F.col("author.fullname").isNotNull())
        .groupBy(year.cast("int").alias("year"))
        .agg(F.approx_count_distinct(F.col("author.fullname"), rsd).cast("double").alias("estimate"))
        .where(F.col("year").isNotNull())
    )
