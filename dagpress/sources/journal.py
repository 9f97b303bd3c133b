"""The journal: one log of messages per object type.

Each message carries ``msg_key``, ``log_partition`` and ``log_offset`` and the
decoded object.  A key always lands in the same partition, offsets increase
within a partition, and messages are repeated later in the log, sometimes with
a changed object under the same key.  The export keeps, per log, the message
with the lowest offset for each ``(log_partition, msg_key)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.schemas import LOG_SCHEMAS, TOPIC_LOGS

MESSAGE_COLUMNS = ["msg_key", "log_partition", "log_offset"]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one journal-side table with its fixed schema."""
    return spark.read.schema(LOG_SCHEMAS[table]).parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def keep_first(log: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Keep the lowest-offset message of each ``(log_partition, msg_key)``.

    Later repeats are dropped whatever their content.  One aggregation keyed
    on the message key: the partial (map-side) aggregate collapses repeats of a
    hot key before the shuffle, so a key repeated millions of times costs no
    more than one row per map task.  Only ``columns`` travel through the
    shuffle, so callers pass the fields they need.
    """
    wanted = [c for c in (columns or log.columns) if c not in MESSAGE_COLUMNS]
    payload = F.struct(F.col("log_offset"), *[F.col(c) for c in wanted])
    return (
        log.groupBy("log_partition", "msg_key")
        .agg(F.min_by(payload, F.col("log_offset")).alias("_first"))
        .select("msg_key", "log_partition", "_first.*")
    )


class Journal:
    """Lazy access to the logs under one folder, raw or deduplicated.

    With a ``cut`` (``topic, log_partition, lo, hi``), every log is read
    through it, so later arrivals are ignored and reruns see the same input.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cut: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cut = cut

    def log(self, topic: str) -> DataFrame:
        raw = read_table(self.spark, self.data_dir, TOPIC_LOGS[topic])
        if self.cut is None:
            return raw
        from dagpress.operators.joins import bounded_broadcast

        ranges = bounded_broadcast(
            self.cut.where(F.col("topic") == topic).select("log_partition", "lo", "hi")
        )
        return (
            raw.join(ranges, "log_partition")
            .where((F.col("log_offset") >= F.col("lo")) & (F.col("log_offset") < F.col("hi")))
            .drop("lo", "hi")
        )

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def kept(self, topic: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Deduplicated messages of ``topic`` with the given object columns."""
        return keep_first(self.log(topic), columns)

    def kept_where(self, topic: str, columns: Iterable[str], condition) -> DataFrame:
        """Kept messages of ``topic`` that satisfy ``condition``, without
        deduplicating the whole log.

        The condition is first applied at the scan (where the file format
        can skip data) to find the keys with at least one matching message;
        every message of those keys is then deduplicated, and the condition
        is applied to the kept message.  Exact even when a repeat changed
        the object, because whole key groups are deduplicated."""
        log = self.log(topic)
        keys = log.where(condition).select("log_partition", "msg_key").distinct()
        candidates = log.join(keys, ["log_partition", "msg_key"], "left_semi")
        return keep_first(candidates, columns).where(condition)


def all_messages(journal: Journal, topics: Iterable[str] | None = None) -> DataFrame:
    """``(topic, log_partition, log_offset, msg_key)`` of every message."""
    frames = [
        journal.log(t).select(
            F.lit(t).alias("topic"), "log_partition", "log_offset", "msg_key"
        )
        for t in (topics or TOPIC_LOGS)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dedup_messages(journal: Journal) -> DataFrame:
    """The kept message of each key in each partition of every log."""
    frames = [
        keep_first(journal.log(t), []).select(
            F.lit(t).alias("topic"), "log_partition", "log_offset", "msg_key"
        )
        for t in TOPIC_LOGS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def plan_cut(
    messages: DataFrame, committed: DataFrame | None = None, margin: float | None = None
) -> DataFrame:
    """Offset range ``[lo, hi)`` to export per topic and partition.

    ``hi`` is the last offset + 1; ``lo`` is the first offset, or the committed
    offset of an earlier consumer when that is later.  A margin in [0, 1]
    rewinds ``lo`` to ``floor(margin * lo)`` (0 rewinds to the start).  Pairs
    with nothing left to read are left out.
    """
    if margin is not None and not 0 <= margin <= 1:
        raise ValueError(f"margin must lie in [0, 1], got {margin}")
    bounds = messages.groupBy("topic", "log_partition").agg(
        F.min("log_offset").alias("first"), (F.max("log_offset") + 1).alias("hi")
    )
    if committed is not None:
        done = committed.groupBy("topic", "log_partition").agg(F.max("committed").alias("committed"))
        bounds = bounds.join(done, ["topic", "log_partition"], "left")
        lo = F.greatest(F.col("first"), F.coalesce(F.col("committed"), F.col("first")))
    else:
        lo = F.col("first")
    if margin is not None:
        lo = F.floor(F.lit(float(margin)) * lo).cast("bigint")
    return (
        bounds.select("topic", "log_partition", lo.cast("bigint").alias("lo"), "hi")
        .where(F.col("hi") > F.col("lo"))
    )


def check_types(types: Iterable[str] | None, exclude: Iterable[str] = ()) -> list[str]:
    """Validate requested object types; an unknown name is an error."""
    requested = list(types) if types is not None else list(TOPIC_LOGS)
    unknown = sorted(set(requested) - set(TOPIC_LOGS)) + sorted(set(exclude) - set(TOPIC_LOGS))
    if unknown:
        raise ValueError(f"unknown object types: {', '.join(unknown)}")
    excluded = set(exclude)
    return [t for t in TOPIC_LOGS if t in requested and t not in excluded]


def scan_cut(
    journal: Journal,
    cut: DataFrame,
    types: Iterable[str] | None = None,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Messages inside the cut for the chosen types; later arrivals ignored.

    The cut has one row per (topic, partition) of the log, a size fixed by
    the log layout and not by the data volume, so it is broadcast once its
    size has been checked.
    """
    from dagpress.operators.joins import bounded_broadcast

    chosen = check_types(types, exclude)
    ranges = bounded_broadcast(cut.select("topic", "log_partition", "lo", "hi"))
    frames = []
    for t in chosen:
        msgs = journal.log(t).select(
            F.lit(t).alias("topic"), "log_partition", "log_offset", "msg_key"
        )
        frames.append(
            msgs.join(ranges, ["topic", "log_partition"])
            .where((F.col("log_offset") >= F.col("lo")) & (F.col("log_offset") < F.col("hi")))
            .drop("lo", "hi")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
