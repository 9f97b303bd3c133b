"""Global ranks without funnelling rows through one task.

``row_number()`` over an un-partitioned window moves every row into a single
partition.  Instead the rows are range-sorted across partitions, each row gets
its index inside its partition, and a tiny table of per-partition counts (one
row per partition, so its size is bounded by the partition count and not by
the data) turns that into a global rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagpress.session import checkpoint_dir, durable

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def rank_in_order(df: DataFrame, column: str, rank_name: str = "pos") -> DataFrame:
    """Add the 1-based rank of each row in ascending order of ``column``
    (strings and binaries compare as unsigned bytes)."""
    checkpoint_dir(df.sparkSession)
    ordered = (
        df.repartitionByRange(column)
        .sortWithinPartitions(column)
        .withColumn("_mid", F.monotonically_increasing_id())
        .transform(durable)
    )
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per partition of the sort: bounded by the partition count.
    return (
        ordered.join(F.broadcast(starts), part == F.col("_part"))
        .withColumn(rank_name, (F.col("_start") + index + 1).cast("bigint"))
        .drop("_mid", "_part", "_start")
    )
