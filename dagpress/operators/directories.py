"""Directory repair: invalid directories are dropped, repeated names fixed.

A directory is invalid when any entry name holds the byte ``/``: the whole
directory is dropped.  A directory that repeats an entry name is kept under
its original id with names made unique: identical entries count once, the
first entry with a name keeps it and each later one gets ``name_<target hex>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dagpress.functions.ids import lower_hex


def has_slash_name(entries: str = "entries"):
    return F.coalesce(
        F.exists(F.col(entries), lambda e: e["name"].cast("string").contains("/")), F.lit(False)
    )


def drop_invalid_directories(dirs: DataFrame) -> DataFrame:
    """Keep directories none of whose entry names contains ``/``."""
    return dirs.where(~has_slash_name())


def _repeats_a_name(entries: str = "entries"):
    # array_distinct hashes string elements, so this test is linear in the
    # number of entries even for very large directories.
    names = F.transform(F.col(entries), lambda e: e["name"].cast("string"))
    return F.coalesce(F.size(F.array_distinct(names)) < F.size(F.col(entries)), F.lit(False))


def directory_entries(dirs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of each (valid) directory, names made unique.

    Input: deduplicated directories with ``id``, ``entries`` and the message
    identity ``(log_partition, log_offset)``.  Output columns: ``id`` (binary),
    ``name``, ``type``, ``target``, ``perms``.

    Directories with unique names, nearly all of them, are flattened with a
    narrow ``inline``.  Only those that repeat a name are exploded with their
    positions and repaired with windows keyed on (message, name): those keys
    spread a very large directory over many tasks.
    """
    repeats = _repeats_a_name()
    clean = dirs.where(~repeats).select("id", *carry, F.inline("entries"))

    exploded = dirs.where(repeats).select(
        "id", *carry, "log_partition", "log_offset", F.posexplode("entries").alias("pos", "e")
    ).select("id", *carry, "log_partition", "log_offset", "pos", "e.*")
    by_name = Window.partitionBy("log_partition", "log_offset", "name")
    same_entry = Window.partitionBy(
        "log_partition", "log_offset", "name", "type", "target", "perms"
    ).orderBy("pos")
    repaired = (
        exploded.withColumn("_first_pos", F.min("pos").over(by_name))
        .withColumn("_copy", F.row_number().over(same_entry))
        .where(F.col("_copy") == 1)
        .select(
            "id",
            F.when(F.col("pos") == F.col("_first_pos"), F.col("name"))
            .otherwise(
                F.concat(F.col("name"), F.lit("_").cast("binary"), lower_hex("target").cast("binary"))
            )
            .alias("name"),
            "type",
            "target",
            "perms",
            *carry,
        )
    )
    return clean.unionByName(repaired)
