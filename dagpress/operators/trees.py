"""Directory trees: what differs between two of them, and how deep they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.operators.joins import each_side
from dagpress.operators.spread import spread_minimum
from dagpress.operators.traversal import adjacency, pinned_checkpoint
from dagpress.session import durable

NO_TREE = bytearray()  # stands for a missing side; no directory has an empty id


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for frame in others:
        first = first.unionByName(frame)
    return first


def compare_directories(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(old, new, name, before, after)``: entries that differ between the directories of
    each pair (old, new), and of each pair of subdirectories met below them.

    ``entries`` has ``id``, ``name``, ``type``, ``target`` and ``perms``.  Both trees are walked
    together: equal subdirectories are not entered, and a pair is compared once however many
    trees hold it, so the work follows what changed.  Takes a round per level."""
    entries = pinned_checkpoint(
        entries.select(F.col("id").alias("dir"), "name", F.struct("type", "target", "perms").alias("entry")), "dir"
    )
    new = pairs.select("old", "new").where(F.col("old") != F.col("new")).distinct().transform(durable)
    seen, found = [new], []
    while not new.isEmpty():
        differing = (
            each_side(new, "dir")
            .join(entries, "dir")
            .groupBy("old", "new", "name")
            .agg(
                F.max(F.when(F.col("before"), F.col("entry"))).alias("before"),
                F.max(F.when(~F.col("before"), F.col("entry"))).alias("after"),
            )
            .where(~F.col("before").eqNullSafe(F.col("after")))
            .transform(durable)
        )
        found.append(differing)
        below = subdirectories(differing).select("below.*").where(F.col("old") != F.col("new")).distinct()
        new = below.join(_union(seen), ["old", "new"], "left_anti").transform(durable)
        seen.append(new)
    return _union(found) if found else entries.select(
        F.col("dir").alias("old"), F.col("dir").alias("new"), "name", F.col("entry").alias("before"), F.col("entry").alias("after")
    ).limit(0)


def subdirectories(differing: DataFrame) -> DataFrame:
    """``differing`` with ``below``, the pair of subdirectories that each row leads to."""
    inner = lambda entry: F.when(F.col(entry)["type"] == "dir", F.col(entry)["target"])
    old, new = (F.coalesce(inner(entry), F.lit(NO_TREE)) for entry in ("before", "after"))
    return differing.withColumn("below", F.struct(old.alias("old"), new.alias("new")))


def changed_paths(entries: DataFrame, trees: DataFrame) -> DataFrame:
    """``(id, path, change, old_target, new_target)``: files and submodules that differ
    between the trees ``old`` and ``new`` of each row of ``trees`` (id, old, new).

    A missing tree is :data:`NO_TREE`.  ``path`` joins entry names by ``/``, as raw bytes."""
    differing = compare_directories(entries, trees).transform(subdirectories)
    deeper = differing.where("below.old != below.new").select("old", "new", "name", "below").transform(durable)
    at = trees.select("id", F.lit(NO_TREE).alias("prefix"), "old", "new").where(F.col("old") != F.col("new"))
    levels = []
    at = at.transform(durable)
    while not at.isEmpty():
        levels.append(at)
        at = (
            at.join(deeper, ["old", "new"])
            .select("id", F.concat("prefix", "name", F.lit(bytearray(b"/"))).alias("prefix"), "below.*")
            .transform(durable)
        )
    leaf = lambda entry: F.when(F.col(entry)["type"].isin("file", "rev"), F.col(entry))
    files = differing.select("old", "new", "name", leaf("before").alias("before"), leaf("after").alias("after"))
    files = files.where("before is not null or after is not null")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "deleted").otherwise("modified")
    return _union(levels or [at]).join(files, ["old", "new"]).select(
        "id",
        F.concat("prefix", "name").alias("path"),
        change.alias("change"),
        F.col("before.target").alias("old_target"),
        F.col("after.target").alias("new_target"),
    )


def earliest_containing(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """``(target, value)``: for each file below a root, the smallest ``value`` of the rows of
    ``roots`` (node, value) whose tree contains it.

    Values travel down from tree to tree, and a directory passes on only an improved one, so
    no pairs of root and file are formed."""
    inner = entries.where(F.col("type") == "dir").select(F.col("id").alias("src"), F.col("target").alias("dst"))
    best = spread_minimum(adjacency(inner.where(F.col("dst").isNotNull())), roots)
    files = entries.where((F.col("type") == "file") & F.col("target").isNotNull()).select(F.col("id").alias("node"), "target")
    return files.join(best, "node").groupBy("target").agg(F.min("value").alias("value"))


def tree_heights(entries: DataFrame) -> DataFrame:
    """``(node, height)`` of directories that hold or are subdirectories: the largest number of
    steps down to a subdirectory.  Heights grow from the leaves up, each directory once per
    improvement, however many trees share it."""
    inner = entries.where((F.col("type") == "dir") & F.col("target").isNotNull())
    upward = adjacency(inner.select(F.col("target").alias("src"), F.col("id").alias("dst")))
    leaves = upward.select(F.col("src").alias("node"), F.lit(0).cast("bigint").alias("value")).distinct()
    below = spread_minimum(upward, leaves, lambda value: value - 1)
    return below.select("node", (-F.col("value")).alias("height"))
