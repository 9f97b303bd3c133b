"""The archive as a graph: typed nodes and a bag of labelled edges.

Edges are ``(src, dst, label binary, perms int)`` with persistent ids at both
ends.  They form a bag: duplicates are kept, and a null endpoint gives no
edge.  Nodes are declared by the objects themselves; the full node set adds
every edge destination, so dangling references appear as nodes too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.functions.ids import (
    entry_node_type,
    id_type,
    lower_hex,
    object_id,
    origin_id,
    target_node_type,
)
from dagpress.functions.labels import encode_label

EDGE_COLUMNS = ["src", "dst", "label", "perms"]


def _edges(df: DataFrame, src, dst, label=None, perms=None) -> DataFrame:
    label = F.lit(None).cast("binary") if label is None else label
    perms = F.lit(None).cast("int") if perms is None else perms
    return df.select(
        src.alias("src"), dst.alias("dst"), label.alias("label"), perms.alias("perms")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def origin_edges(statuses: DataFrame) -> DataFrame:
    """``ori -> snp`` for every status that recorded a snapshot."""
    return _edges(statuses, origin_id("origin"), object_id("snp", lower_hex("snapshot")))


def release_edges(releases: DataFrame) -> DataFrame:
    """``rel ->`` target, typed by the release's target type."""
    return _edges(
        releases,
        object_id("rel", lower_hex("id")),
        object_id(target_node_type("target_type"), lower_hex("target")),
    )


def revision_edges(revisions: DataFrame) -> DataFrame:
    """``rev -> dir`` for the root tree and ``rev -> rev`` per parent."""
    targets = F.concat(
        F.array(object_id("dir", lower_hex("directory"))),
        F.transform(F.coalesce(F.col("parents"), F.array()), lambda p: object_id("rev", lower_hex(p))),
    )
    return _edges(
        revisions.select("id", F.explode(targets).alias("_dst")),
        object_id("rev", lower_hex("id")),
        F.col("_dst"),
    )


def directory_edges(entries: DataFrame) -> DataFrame:
    """``dir ->`` each entry, labelled with its name and permissions.

    ``entries`` are repaired entry rows with a binary ``id`` (see
    :func:`dagpress.operators.directories.directory_entries`)."""
    return _edges(
        entries,
        object_id("dir", lower_hex("id")),
        object_id(entry_node_type("type"), lower_hex("target")),
        F.col("name"),
        F.col("perms"),
    )


def declared_nodes(
    origins: DataFrame,
    snapshots: DataFrame,
    releases: DataFrame,
    revisions: DataFrame,
    directories: DataFrame,
    contents: DataFrame,
) -> DataFrame:
    """``(node_id, type)`` for each object; duplicates kept, null ids skipped.
    ``directories`` must already be the valid ones."""
    parts = [
        origins.select(origin_id("url").alias("node_id"), F.lit("ori").alias("type")),
        snapshots.select(object_id("snp", lower_hex("id")).alias("node_id"), F.lit("snp").alias("type")),
        releases.select(object_id("rel", lower_hex("id")).alias("node_id"), F.lit("rel").alias("type")),
        revisions.select(object_id("rev", lower_hex("id")).alias("node_id"), F.lit("rev").alias("type")),
        directories.select(object_id("dir", lower_hex("id")).alias("node_id"), F.lit("dir").alias("type")),
        contents.select(
            object_id("cnt", lower_hex("sha1_git")).alias("node_id"), F.lit("cnt").alias("type")
        ),
    ]
    return union_all(parts).where(F.col("node_id").isNotNull())


def node_set(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct ids among declared nodes and edge destinations.  Edge sources
    are not added.  Both sides are de-duplicated map-side before the shuffle,
    so shared destinations (the empty file, the empty tree) cost nothing extra."""
    return (
        nodes.select("node_id")
        .unionByName(edges.select(F.col("dst").alias("node_id")))
        .distinct()
    )


def undeclared(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node_id, edges)``: edge destinations that ``nodes`` lacks, with the number of edges
    to each.  Edges are counted per destination first (map-side partial counts absorb hot
    destinations).  The declared ids are merged, as they are too many for the driver."""
    per_dst = edges.groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("edges"))
    return per_dst.join(nodes.select("node_id").distinct().hint("merge"), "node_id", "left_anti")


def label_texts(edges: DataFrame) -> DataFrame:
    """Distinct non-empty labels as single-line base64 text."""
    return (
        edges.where(F.col("label").isNotNull() & (F.octet_length("label") > 0))
        .select(encode_label("label").alias("label_b64"))
        .distinct()
    )


def edge_type_counts(edges: DataFrame) -> DataFrame:
    return edges.groupBy(
        id_type("src").alias("src_type"), id_type("dst").alias("dst_type")
    ).agg(F.count(F.lit(1)).alias("edge_count"))


def node_type_counts(node_ids: DataFrame) -> DataFrame:
    return node_ids.groupBy(id_type("node_id").alias("type")).agg(
        F.count(F.lit(1)).alias("node_count")
    )


def edge_lines(edges: DataFrame) -> DataFrame:
    """``(src_type, line)``: ``src dst [base64 label [perms]]``."""
    line = F.concat(
        F.col("src"),
        F.lit(" "),
        F.col("dst"),
        F.when(F.col("label").isNotNull(), F.concat(F.lit(" "), encode_label("label"))).otherwise(F.lit("")),
        F.when(F.col("perms").isNotNull(), F.concat(F.lit(" "), F.col("perms").cast("string"))).otherwise(
            F.lit("")
        ),
    )
    return edges.select(id_type("src").alias("src_type"), line.alias("line"))


def parse_edge_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Inverse of :func:`edge_lines`: split on single spaces into 2 to 4 fields."""
    parts = F.split(F.col(column), " ")
    label = F.try_element_at(parts, F.lit(3))
    perms = F.try_element_at(parts, F.lit(4))
    return lines.select(
        F.try_element_at(parts, F.lit(1)).alias("src"),
        F.try_element_at(parts, F.lit(2)).alias("dst"),
        F.when(label.isNotNull(), F.unbase64(label)).alias("label"),
        perms.cast("int").alias("perms"),
    )


def history_layer(edges: DataFrame) -> DataFrame:
    """Edges among origins, snapshots, releases and revisions, plus each
    revision's root directory and each release's directory or content."""
    s, d = id_type("src"), id_type("dst")
    keep = (s.isin("ori", "snp", "rel", "rev") & d.isin("snp", "rel", "rev")) | (
        ((s == "rev") & (d == "dir")) | ((s == "rel") & d.isin("dir", "cnt"))
    )
    return edges.where(keep)
