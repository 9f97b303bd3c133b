"""Graph jobs: nodes, edges, their statistics, text shards and the history layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.functions.ids import id_type, lower_hex
from dagpress.operators import graph as G
from dagpress.operators import tables as T
from dagpress.operators.from_tables import graph_edges_from_tables
from dagpress.operators.ordering import rank_in_order
from dagpress.plans.archive import Archive
from dagpress.plans.sql_snippets import kept
from dagpress.plans.tables import DIRECTORY_ENTRY_TABLE_SQL, VALID_DIRECTORIES_SQL
from dagpress.session import scratch_path
from dagpress.sinks.graph_text import read_edge_lines, read_graph, write_graph


def declared_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes declared by origins, snapshots, releases, revisions, valid
    directories and contents; duplicates kept."""
    return Archive(spark, data_dir).nodes


def origin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """ori -> snp for each kept status that recorded a snapshot."""
    return Archive(spark, data_dir).origin_edges()


def snapshot_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """snp -> resolved branch target, labelled with the branch name."""
    return Archive(spark, data_dir).snapshot_edges()


def release_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """rel -> target typed by the release's target type."""
    return Archive(spark, data_dir).release_edges()


def revision_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """rev -> root directory and rev -> each parent."""
    return Archive(spark, data_dir).revision_edges()


def directory_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """dir -> each entry of a valid directory, with name and permissions."""
    return Archive(spark, data_dir).directory_edges()


def published_tables(archive: Archive) -> dict[str, DataFrame]:
    """The relational tables of an archive, as DataFrames."""
    return {
        name: build(archive.kept(topic)) for name, (topic, build) in T.TABLE_BUILDERS.items()
    }


def graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge bag rebuilt from the published tables only."""
    return graph_edges_from_tables(published_tables(Archive(spark, data_dir)))


def resolve_branch_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final name, target and type of every non-null branch."""
    resolved = Archive(spark, data_dir).resolved_branches()
    return resolved.where(F.col("target_type").isNotNull()).select(
        lower_hex("id").alias("snapshot_id"),
        "name",
        "final_name",
        lower_hex("final_target").alias("final_target"),
        "final_target_type",
    )


def all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct declared nodes and edge destinations, ranked in byte order."""
    return rank_in_order(Archive(spark, data_dir).node_ids(), "node_id", "pos")


def edge_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty labels as base64 text, ranked in byte order."""
    return rank_in_order(G.label_texts(Archive(spark, data_dir).edges), "label_b64", "pos")


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of edges (duplicates included) and of distinct nodes."""
    archive = Archive(spark, data_dir)
    n_edges = archive.edges.agg(F.count(F.lit(1)).alias("edges"))
    n_nodes = archive.node_ids().agg(F.count(F.lit(1)).alias("nodes"))
    return n_edges.crossJoin(n_nodes)


def edge_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge count per (source type, destination type)."""
    return G.edge_type_counts(Archive(spark, data_dir).edges)


def node_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count per type over the distinct node set."""
    return G.node_type_counts(Archive(spark, data_dir).node_ids())


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge destinations no object declares, with the number of edges to each."""
    archive = Archive(spark, data_dir)
    return G.undeclared(archive.edges, archive.nodes).select("node_id", id_type("node_id").alias("type"), "edges")


def history_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the history sub-graph (no file-system layer below roots)."""
    return G.history_layer(Archive(spark, data_dir).edges)


def write_graph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as compressed text shards per source type, then return
    the written edge lines read back from the shards."""
    archive = Archive(spark, data_dir)
    root = scratch_path(spark, "graph")
    write_graph(archive.nodes, archive.edges, root)
    return read_edge_lines(spark, root)


def read_graph_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph shards, then parse them back into the edge bag."""
    archive = Archive(spark, data_dir)
    root = scratch_path(spark, "graph")
    write_graph(archive.nodes, archive.edges, root)
    _, edges = read_graph(spark, root)
    return edges


def graph_statistics(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(stat, name, value)``: edges, nodes, per type pair, per node type, labels."""
    node_ids = G.node_set(nodes, edges)
    parts = [
        edges.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("edges").alias("stat"), F.lit("").alias("name"), "value"
        ),
        node_ids.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("nodes").alias("stat"), F.lit("").alias("name"), "value"
        ),
        G.edge_type_counts(edges).select(
            F.lit("edge_type").alias("stat"),
            F.concat_ws(":", "src_type", "dst_type").alias("name"),
            F.col("edge_count").alias("value"),
        ),
        G.node_type_counts(node_ids).select(
            F.lit("node_type").alias("stat"), F.col("type").alias("name"), F.col("node_count").alias("value")
        ),
        G.label_texts(edges).agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("labels").alias("stat"), F.lit("").alias("name"), "value"
        ),
    ]
    return G.union_all(parts)


def sort_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the graph shards into one sorted node list and sorted labels,
    write the statistics files, and return the statistics."""
    archive = Archive(spark, data_dir)
    root = scratch_path(spark, "graph")
    write_graph(archive.nodes, archive.edges, root)
    nodes, edges = read_graph(spark, root)
    node_ids = G.node_set(nodes, edges)
    node_ids.repartitionByRange("node_id").sortWithinPartitions("node_id").write.mode(
        "overwrite"
    ).option("compression", "gzip").text(f"{root}/sorted/nodes")
    G.label_texts(edges).repartitionByRange("label_b64").sortWithinPartitions(
        "label_b64"
    ).write.mode("overwrite").option("compression", "gzip").text(f"{root}/sorted/labels")
    stats = graph_statistics(nodes, edges)
    stats.coalesce(1).write.mode("overwrite").json(f"{root}/sorted/stats")
    return spark.read.schema("stat string, name string, value bigint").json(f"{root}/sorted/stats")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the graph jobs.

BRANCHES_SQL = f"""
b AS (
  SELECT s.log_partition AS lp, s.log_offset AS lo, s.msg_key, s.id, x.name, x.target, x.target_type
  FROM {kept('snapshot_log')} s, unnest(s.branches) AS u(x)
),
walk AS (
  WITH RECURSIVE w(lp, lo, name, cur, steps, seen) AS (
    SELECT lp, lo, name, target, 1, [name] FROM b WHERE target_type = 'alias'
    UNION ALL
    SELECT w.lp, w.lo, w.name, n.target, w.steps + 1, list_append(w.seen, n.name)
    FROM w JOIN b n ON n.lp = w.lp AND n.lo = w.lo AND n.name = w.cur
    WHERE n.target_type = 'alias' AND NOT list_contains(w.seen, n.name)
  )
  SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY lp, lo, name ORDER BY steps DESC) = 1
),
ends AS (
  SELECT w.lp, w.lo, w.name, w.cur, n.target AS t, n.target_type AS tt
  FROM walk w LEFT JOIN b n ON n.lp = w.lp AND n.lo = w.lo AND n.name = w.cur
),
resolved AS (
  SELECT b.msg_key, b.id, b.name, b.target, b.target_type,
    CASE WHEN b.target_type <> 'alias' THEN 'direct' WHEN e.tt IS NULL THEN 'dangling'
         WHEN e.tt = 'alias' THEN 'cycle' ELSE 'resolved' END AS alias_state,
    CASE WHEN b.target_type <> 'alias' THEN b.name
         WHEN e.tt IS NOT NULL AND e.tt <> 'alias' THEN e.cur END AS final_name,
    CASE WHEN b.target_type <> 'alias' THEN b.target
         WHEN e.tt IS NOT NULL AND e.tt <> 'alias' THEN e.t END AS final_target,
    CASE WHEN b.target_type <> 'alias' THEN b.target_type
         WHEN e.tt IS NOT NULL AND e.tt <> 'alias' THEN e.tt END AS final_target_type
  FROM b LEFT JOIN ends e ON e.lp = b.lp AND e.lo = b.lo AND e.name = b.name
  WHERE b.target_type IS NOT NULL
)"""

RESOLVE_BRANCH_ALIASES_SQL = f"""
WITH {BRANCHES_SQL}
SELECT lower(hex(id)) AS snapshot_id, name, final_name, lower(hex(final_target)) AS final_target,
       final_target_type
FROM resolved"""

_NODE_TYPE = """CASE {c} WHEN 'revision' THEN 'rev' WHEN 'release' THEN 'rel'
  WHEN 'directory' THEN 'dir' WHEN 'content' THEN 'cnt' WHEN 'snapshot' THEN 'snp' END"""

EDGES_SQL = f"""
{BRANCHES_SQL},
entries AS ({DIRECTORY_ENTRY_TABLE_SQL}),
edges AS (
  SELECT 'swh:1:ori:' || sha1(origin) AS src, 'swh:1:snp:' || lower(hex(snapshot)) AS dst,
         NULL::BLOB AS label, NULL::INT AS perms
  FROM {kept('visit_status_log')} WHERE snapshot IS NOT NULL
  UNION ALL
  SELECT 'swh:1:snp:' || lower(hex(id)),
         'swh:1:' || {_NODE_TYPE.format(c='final_target_type')} || ':' || lower(hex(final_target)),
         name, NULL
  FROM resolved
  WHERE final_target IS NOT NULL AND octet_length(final_name) > 0
    AND {_NODE_TYPE.format(c='final_target_type')} IS NOT NULL
  UNION ALL
  SELECT 'swh:1:rel:' || lower(hex(id)),
         'swh:1:' || {_NODE_TYPE.format(c='target_type')} || ':' || lower(hex(target)), NULL, NULL
  FROM {kept('release_log')}
  WHERE target IS NOT NULL AND {_NODE_TYPE.format(c='target_type')} IS NOT NULL
  UNION ALL
  SELECT 'swh:1:rev:' || lower(hex(id)), 'swh:1:dir:' || lower(hex(directory)), NULL, NULL
  FROM {kept('revision_log')} WHERE directory IS NOT NULL
  UNION ALL
  SELECT 'swh:1:rev:' || lower(hex(r.id)), 'swh:1:rev:' || lower(hex(p.parent)), NULL, NULL
  FROM {kept('revision_log')} r, unnest(r.parents) AS p(parent) WHERE p.parent IS NOT NULL
  UNION ALL
  SELECT 'swh:1:dir:' || directory_id,
         'swh:1:' || CASE type WHEN 'file' THEN 'cnt' WHEN 'dir' THEN 'dir' WHEN 'rev' THEN 'rev' END
           || ':' || target,
         name, perms
  FROM entries WHERE target IS NOT NULL AND type IN ('file', 'dir', 'rev')
),
nodes AS (
  SELECT 'swh:1:ori:' || sha1(url) AS node_id, 'ori' AS type FROM {kept('origin_log')}
  UNION ALL SELECT 'swh:1:snp:' || lower(hex(id)), 'snp' FROM {kept('snapshot_log')} WHERE id IS NOT NULL
  UNION ALL SELECT 'swh:1:rel:' || lower(hex(id)), 'rel' FROM {kept('release_log')} WHERE id IS NOT NULL
  UNION ALL SELECT 'swh:1:rev:' || lower(hex(id)), 'rev' FROM {kept('revision_log')} WHERE id IS NOT NULL
  UNION ALL SELECT 'swh:1:dir:' || lower(hex(id)), 'dir' FROM {VALID_DIRECTORIES_SQL} v WHERE id IS NOT NULL
  UNION ALL SELECT 'swh:1:cnt:' || lower(hex(sha1_git)), 'cnt' FROM {kept('content_log')}
    WHERE sha1_git IS NOT NULL
),
node_set AS (SELECT node_id FROM nodes UNION SELECT dst FROM edges)"""


def _edges_of(kind: str) -> str:
    return f"WITH {EDGES_SQL} SELECT src, dst, label, perms FROM edges WHERE substr(src, 7, 3) = '{kind}'"


DECLARED_NODES_SQL = f"WITH {EDGES_SQL} SELECT node_id, type FROM nodes"
ORIGIN_EDGES_SQL = _edges_of("ori")
SNAPSHOT_EDGES_SQL = _edges_of("snp")
RELEASE_EDGES_SQL = _edges_of("rel")
REVISION_EDGES_SQL = _edges_of("rev")
DIRECTORY_EDGES_SQL = _edges_of("dir")
ALL_EDGES_SQL = f"WITH {EDGES_SQL} SELECT src, dst, label, perms FROM edges"
GRAPH_FROM_TABLES_SQL = ALL_EDGES_SQL
READ_GRAPH_SHARDS_SQL = ALL_EDGES_SQL
HISTORY_LAYER_SQL = f"""WITH {EDGES_SQL}
SELECT src, dst, label, perms FROM edges
WHERE (substr(src, 7, 3) IN ('ori', 'snp', 'rel', 'rev') AND substr(dst, 7, 3) IN ('snp', 'rel', 'rev'))
   OR (substr(src, 7, 3) = 'rev' AND substr(dst, 7, 3) = 'dir')
   OR (substr(src, 7, 3) = 'rel' AND substr(dst, 7, 3) IN ('dir', 'cnt'))"""

ALL_NODES_SQL = f"""WITH {EDGES_SQL}
SELECT node_id, row_number() OVER (ORDER BY node_id::BLOB) AS pos FROM node_set"""

EDGE_LABELS_SQL = f"""WITH {EDGES_SQL}
, l AS (SELECT DISTINCT to_base64(label) AS label_b64 FROM edges
        WHERE label IS NOT NULL AND octet_length(label) > 0)
SELECT label_b64, row_number() OVER (ORDER BY label_b64::BLOB) AS pos FROM l"""

GRAPH_COUNTS_SQL = f"""WITH {EDGES_SQL}
SELECT (SELECT count(*) FROM edges) AS edges, (SELECT count(*) FROM node_set) AS nodes"""

EDGE_TYPE_STATS_SQL = f"""WITH {EDGES_SQL}
SELECT substr(src, 7, 3) AS src_type, substr(dst, 7, 3) AS dst_type, count(*) AS edge_count
FROM edges GROUP BY 1, 2"""

NODE_TYPE_STATS_SQL = f"""WITH {EDGES_SQL}
SELECT substr(node_id, 7, 3) AS type, count(*) AS node_count FROM node_set GROUP BY 1"""

DANGLING_REFERENCES_SQL = f"""WITH {EDGES_SQL}
SELECT dst AS node_id, substr(dst, 7, 3) AS type, count(*) AS edges
FROM edges WHERE dst NOT IN (SELECT node_id FROM nodes) GROUP BY dst"""

WRITE_GRAPH_TEXT_SQL = f"""WITH {EDGES_SQL}
SELECT substr(src, 7, 3) AS src_type,
       src || ' ' || dst
         || CASE WHEN label IS NOT NULL THEN ' ' || to_base64(label) ELSE '' END
         || CASE WHEN perms IS NOT NULL THEN ' ' || perms::VARCHAR ELSE '' END AS line
FROM edges"""

SORT_GRAPH_SQL = f"""WITH {EDGES_SQL}
SELECT 'edges' AS stat, '' AS name, count(*) AS value FROM edges
UNION ALL SELECT 'nodes', '', count(*) FROM node_set
UNION ALL SELECT 'edge_type', substr(src, 7, 3) || ':' || substr(dst, 7, 3), count(*) FROM edges GROUP BY 2
UNION ALL SELECT 'node_type', substr(node_id, 7, 3), count(*) FROM node_set GROUP BY 2
UNION ALL SELECT 'labels', '', count(DISTINCT label) FROM edges
  WHERE label IS NOT NULL AND octet_length(label) > 0"""
