"""Masking: objects whose persistent id is listed are never published.

Visits and statuses go by their origin's id; skipped contents by their
``sha1_git`` (none when it is null).  There is no cascade: objects pointing to
a masked object stay.  The mask list grows with the archive, so it is joined
by key; adaptive execution turns the join into a broadcast when the list is
small at run time and splits a skewed key (a hot origin) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dagpress.functions.ids import lower_hex, object_id, origin_id


def topic_object_id(topic: str) -> Column:
    """Persistent id of a kept object of ``topic``, as used by the mask."""
    if topic == "origin":
        return origin_id("url")
    if topic in ("origin_visit", "origin_visit_status"):
        return origin_id("origin")
    if topic in ("content", "skipped_content"):
        return object_id("cnt", lower_hex("sha1_git"))
    node = {"snapshot": "snp", "release": "rel", "revision": "rev", "directory": "dir"}[topic]
    return object_id(node, lower_hex("id"))


TOPIC_ID_COLUMNS = {
    "origin": ["url"],
    "origin_visit": ["origin"],
    "origin_visit_status": ["origin"],
    "snapshot": ["id"],
    "release": ["id"],
    "revision": ["id"],
    "directory": ["id"],
    "content": ["sha1_git"],
    "skipped_content": ["sha1_git"],
}


def mask_ids(id_lists: DataFrame, list_name: str = "mask") -> DataFrame:
    """Distinct listed ids (any masking state), compared as exact strings."""
    return (
        id_lists.where(F.col("list_name") == list_name)
        .select(F.col("object_id").alias("_masked_id"))
        .where(F.col("_masked_id").isNotNull())
        .distinct()
    )


def apply_mask(objects: DataFrame, topic: str, masked: DataFrame | None) -> DataFrame:
    """Objects of ``topic`` whose id is not listed; no list, no masking."""
    if masked is None:
        return objects
    return objects.join(masked, topic_object_id(topic) == masked["_masked_id"], "left_anti")


def masked_objects(objects: DataFrame, topic: str, masked: DataFrame) -> DataFrame:
    """The objects of ``topic`` that the mask removes."""
    return objects.join(masked, topic_object_id(topic) == masked["_masked_id"], "left_semi")


def masked_only(adj: DataFrame, origins: DataFrame, masked: DataFrame) -> DataFrame:
    """``node_id`` of everything that a masked origin leads to and no other origin does,
    masked origins included.

    One search for all origins: public ones send out 0, masked ones 1, and each node keeps
    the smallest, so it is visited again only if it turns out to be public."""
    from dagpress.operators.spread import spread_minimum
    from dagpress.operators.traversal import condense_history, expand

    listed = masked.select("node_id").distinct().withColumn("value", F.lit(1))
    start = origins.join(listed, "node_id", "left").select(F.col("node_id").alias("node"), F.coalesce("value", F.lit(0)).alias("value"))
    condensed, members = condense_history(adj, origins)
    labels = spread_minimum(condensed, start).withColumnRenamed("node", "node_id")
    return expand(labels.where(F.col("value") == 1), members).select("node_id")
