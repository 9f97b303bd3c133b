"""Exact quantiles of distributed values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(values: DataFrame, shares: list[str], group: str = "measure", value: str = "value") -> DataFrame:
    """``(group, q, value)``: per group and share q (decimal text), the smallest value v such
    that at least q of the group's values are <= v.

    Values are counted where they lie.  Only the distinct ones, with their counts, are
    ordered: n of them need a total of at least n * (n - 1) / 2, so there are few."""
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy(group).orderBy(value)
    ranked = counts.select(
        group, value, F.sum("n").over(so_far).alias("upto"), F.sum("n").over(Window.partitionBy(group)).alias("all")
    )
    parts = [Decimal(q).as_integer_ratio() for q in shares]
    reached = F.array(
        *(
            F.struct(F.lit(float(q)).alias("q"), (F.col("upto") * below >= F.col("all") * above).alias("enough"))
            for q, (above, below) in zip(shares, parts)
        )
    )
    return (
        ranked.select(group, value, F.inline(reached))
        .where("enough")
        .groupBy(group, "q")
        .agg(F.min(value).alias(value))
    )
