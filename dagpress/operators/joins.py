"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a side is broadcast when its size is checked explicitly.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast only after counting it: a side over the
    limit is joined by the usual shuffle instead.  Meant for small tables
    whose size follows from the log layout (one row per topic and
    partition), where the count is cheap."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def each_side(pairs: DataFrame, name: str) -> DataFrame:
    """``(old, new, name, before)``: two rows for each pair (old, new), with its old side
    (``before``) and its new one in column ``name``."""
    side = lambda value, before: F.struct(F.col(value).alias(name), F.lit(before).alias("before"))
    return pairs.select("old", "new", F.inline(F.array(side("old", True), side("new", False))))
