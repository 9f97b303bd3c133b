"""The whole export, and the jobs built on its output.

``export_dataset`` reads every requested log once through a frozen cut,
repairs, masks and deduplicates the objects, and publishes the relational
tables and the graph shards of each object type, then writes the manifest
last.  The cut and all options are stored before anything else is written: a
rerun goes on with them, skipping complete types and rewriting partial ones,
and one with other options is refused.  Privileged mode replaces people by pseudonyms and writes
the person table under a separate root.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import dagpress
from dagpress.operators import graph as G
from dagpress.operators import privacy as Pr
from dagpress.operators.branches import remove_pull_requests, snapshot_edges
from dagpress.operators.mask import apply_mask, mask_ids
from dagpress.operators.tables import TABLE_BUILDERS, attach_content_data, branch_rows
from dagpress.plans.archive import Archive
from dagpress.schemas import TABLE_SCHEMAS, TOPIC_LOGS, TYPE_TABLES
from dagpress.session import path_exists, scratch_path, use_utc, write_marker
from dagpress.sinks.capped import check_caps, shard_objects
from dagpress.sinks.orc import read_table, table_path, write_table
from dagpress.sinks.people import write_people as write_people_table
from dagpress.sources import journal as J

LOG = logging.getLogger(__name__)

FORMATS = ("orc", "edges")

# Object types from the usually largest to the smallest share of the archive.
LARGEST_FIRST = [
    "directory", "content", "revision", "origin_visit_status", "snapshot", "origin_visit",
    "release", "origin", "skipped_content",
]
# An export of what arrived since the last run starts a little before its end.
SINCE_LAST_RUN_MARGIN = 0.95
GRAPH_OUTPUTS = ("nodes", "edges")
TYPES_WITH_REJECTS = ("origin_visit_status", "release", "snapshot")


def check_formats(formats) -> list[str]:
    unknown = sorted(set(formats) - set(FORMATS))
    if unknown:
        raise ValueError(f"unknown export formats: {', '.join(unknown)}")
    return [f for f in FORMATS if f in formats]


def graph_path(root: str, kind: str, topic: str) -> str:
    return f"{root.rstrip('/')}/graph/{kind}/topic={topic}"


def _topic_graph(archive: Archive, topic: str, drop_pull_requests: bool):
    """(nodes, edges) contributed by one object type; either may be None."""
    from dagpress.functions.ids import lower_hex, object_id, origin_id

    if topic == "origin":
        nodes = archive.kept("origin", ["url"]).select(origin_id("url").alias("node_id"))
        return nodes, None
    if topic == "origin_visit_status":
        return None, archive.origin_edges()
    if topic == "snapshot":
        nodes = archive.kept("snapshot", ["id"]).select(object_id("snp", lower_hex("id")).alias("node_id"))
        resolved = archive.resolved_branches().withColumn("_snp_hex", lower_hex("id"))
        if drop_pull_requests:
            resolved = remove_pull_requests(resolved)
        return nodes, snapshot_edges(resolved, "_snp_hex")
    if topic == "release":
        nodes = archive.kept("release", ["id"]).select(object_id("rel", lower_hex("id")).alias("node_id"))
        return nodes, archive.release_edges()
    if topic == "revision":
        nodes = archive.kept("revision", ["id"]).select(object_id("rev", lower_hex("id")).alias("node_id"))
        return nodes, archive.revision_edges()
    if topic == "directory":
        nodes = archive.valid_directories(["id"]).select(object_id("dir", lower_hex("id")).alias("node_id"))
        return nodes, archive.directory_edges()
    if topic == "content":
        nodes = archive.kept("content", ["sha1_git"]).select(
            object_id("cnt", lower_hex("sha1_git")).alias("node_id")
        )
        return nodes, None
    return None, None


def _topic_rejects(archive: Archive, topic: str) -> DataFrame | None:
    """Objects of one type that the graph output cannot represent."""
    from dagpress.functions.ids import lower_hex
    from dagpress.operators.branches import branch_rejects

    def rows(df: DataFrame, reason: str) -> DataFrame:
        return df.select(
            F.lit(topic).alias("topic"),
            lower_hex("msg_key").alias("object_key"),
            F.lit(None).cast("binary").alias("branch_name"),
            F.lit(reason).alias("reason"),
        )

    if topic == "origin_visit_status":
        statuses = archive.kept("origin_visit_status", ["snapshot"])
        return rows(statuses.where(F.col("snapshot").isNull()), "no snapshot")
    if topic == "release":
        return rows(archive.kept("release", ["target"]).where(F.col("target").isNull()), "no target")
    if topic == "snapshot":
        return branch_rejects(archive.resolved_branches())
    return None


def _write_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", "gzip").text(path)


def _outputs(root: str, topic: str, formats: list[str], exporters: dict, rejects_root: str | None) -> list[str]:
    paths = []
    if "orc" in formats:
        paths += [table_path(root, t) for t in TYPE_TABLES[topic]]
    if "edges" in formats:
        paths += [graph_path(root, kind, topic) for kind in GRAPH_OUTPUTS]
        if rejects_root and topic in TYPES_WITH_REJECTS:
            paths.append(f"{rejects_root.rstrip('/')}/{topic}")
    paths += [f"{root.rstrip('/')}/{name}/{topic}" for name, handlers in exporters.items() if topic in handlers]
    return paths


def _settle_plan(spark: SparkSession, root: str, options: dict, plan_cut: Callable[[], list]) -> list[list]:
    """The cut of the export at ``root``: the stored one, or a new one that is stored first.

    ValueError if the folder holds an export with other options, whose outputs would mix."""
    path = f"{root.rstrip('/')}/meta/plan.json"
    options = json.loads(json.dumps(options))
    if path_exists(spark, path):
        stored = json.loads(spark.read.text(path, wholetext=True).first()[0])
        changed = sorted(k for k in options if stored["options"].get(k) != options[k])
        if changed:
            raise ValueError(f"{root} holds an export with other options: {', '.join(changed)}")
        return stored["cut"]
    cut = [list(row) for row in plan_cut()]
    write_marker(spark, path, json.dumps({"options": options, "cut": cut}))
    return cut


def export_dataset(
    spark: SparkSession,
    data_dir: str,
    root: str,
    types: list[str] | None = None,
    formats: tuple[str, ...] = FORMATS,
    masked: bool = True,
    privileged: bool = False,
    sensitive_root: str | None = None,
    drop_pull_requests: bool = False,
    exporters: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] | None = None,
    parallel_types: int = 4,
    rejects_root: str | None = None,
    committed: DataFrame | None = None,
    margin: float | None = None,
    file_data: bool = False,
    max_rows: dict[str, int] | None = None,
) -> dict:
    """Export the journal under ``data_dir`` to ``root``; returns the manifest.

    Objects the graph cannot represent (a status without snapshot, a release
    without target, null, dangling or looping branches) stay in the tables and
    are left out of the graph; with ``rejects_root`` they are also written
    there with their reason, apart from the public root.  ``drop_pull_requests``
    leaves pull and merge requests out of the branch table and the graph.

    ``committed`` (topic, log_partition, committed) limits the export to what arrived since
    those offsets, of which ``margin`` is kept: 1 starts there, 0.9 a tenth earlier, 0 at the
    first message.  ``file_data`` fills in the bytes of contents from the blob store.
    ``max_rows`` caps the rows per file of main tables; the rows of their relation tables lie
    in folders of the same names, each with only the rows of that file's objects.

    Raises ValueError if ``root`` holds an export with other options."""
    use_utc(spark)
    chosen = J.check_types(types)
    fmts = check_formats(formats)
    caps = max_rows or {}
    check_caps(caps)
    started = dt.datetime.now(dt.timezone.utc)

    journal = J.Journal(spark, data_dir)
    handlers_of = exporters or {}
    options = {
        "source": data_dir,
        "object_types": chosen,
        "formats": fmts,
        "masked": masked,
        "privileged": privileged,
        "sensitive_root": sensitive_root,
        "drop_pull_requests": drop_pull_requests,
        "exporters": {name: sorted(handlers) for name, handlers in handlers_of.items()},
        "rejects_root": rejects_root,
        "since_committed": committed is not None,
        "margin": margin,
        "file_data": file_data,
        "max_rows": caps,
    }
    cut_rows = _settle_plan(
        spark,
        root,
        options,
        lambda: J.plan_cut(J.all_messages(journal, chosen), committed, margin).select("topic", "log_partition", "lo", "hi").collect(),
    )
    cut = spark.createDataFrame(cut_rows, "topic string, log_partition int, lo bigint, hi bigint")
    archive = Archive(
        spark, data_dir, masked=masked, cut=cut, persist=True, pseudonymize=privileged
    )

    def export_topic(topic: str) -> str | None:
        outputs = _outputs(root, topic, fmts, handlers_of, rejects_root)
        if outputs and all(path_exists(spark, f"{p}/_SUCCESS") for p in outputs):
            return None
        objects = archive.objects(topic)
        if "orc" in fmts:
            cap = caps.get(TYPE_TABLES[topic][0])
            source = shard_objects(objects, cap) if cap else objects
            shard = ("shard",) if cap else ()
            for table in TYPE_TABLES[topic]:
                _, build = TABLE_BUILDERS[table]
                if drop_pull_requests and table == "snapshot_branch":
                    branches = remove_pull_requests(archive.resolved_branches())
                    if cap:
                        place = ["log_partition", "log_offset"]
                        branches = branches.join(source.select(*place, "shard"), place)
                    rows = branch_rows(branches, shard)
                elif file_data and table == "content":
                    rows = attach_content_data(source, journal.table("blob_store"), shard)
                else:
                    rows = build(source, shard)
                write_table(rows, root, table, shard="shard" if cap else None)
        if "edges" in fmts:
            nodes, edges = _topic_graph(archive, topic, drop_pull_requests)
            if nodes is None:
                nodes = spark.createDataFrame([], "node_id string")
            if edges is None:
                edges = spark.createDataFrame([], "src string, dst string, label binary, perms int")
            _write_lines(nodes.select(F.col("node_id").alias("value")), graph_path(root, "nodes", topic))
            _write_lines(G.edge_lines(edges).select("line"), graph_path(root, "edges", topic))
        if rejects_root and "edges" in fmts:
            rejects = _topic_rejects(archive, topic)
            if rejects is not None:
                path = f"{rejects_root.rstrip('/')}/{topic}"
                rejects.write.mode("overwrite").parquet(path)
                LOG.info("export: %s rejects of %s written to %s", topic, topic, path)
        for name, handlers in handlers_of.items():
            handler = handlers.get(topic)
            if handler is not None:
                handler(objects).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/{topic}")
        archive.release(topic)
        return topic

    # Object types are independent: their jobs run concurrently so that many
    # small writes overlap and keep the executors busy.
    # The largest object types start first so that the small ones fill in.
    by_size = sorted(chosen, key=lambda t: LARGEST_FIRST.index(t))
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_types, len(chosen)))) as pool:
        done = set(pool.map(export_topic, by_size))
    exported = [t for t in chosen if t in done]

    if privileged and sensitive_root:
        journal = J.Journal(spark, data_dir, cut=cut)
        masked_ids = mask_ids(journal.table("id_lists")) if masked else None
        revisions = apply_mask(journal.log("revision").select("id", "author", "committer"), "revision", masked_ids)
        releases = apply_mask(journal.log("release").select("id", "author"), "release", masked_ids)
        write_people_table(Pr.person_table(revisions, releases), sensitive_root)

    manifest = {
        "flavor": "full",
        "export_start": started.isoformat(),
        "export_end": dt.datetime.now(dt.timezone.utc).isoformat(),
        "source": data_dir,
        "formats": fmts,
        "object_types": chosen,
        "exported_now": exported,
        "offsets": [
            dict(zip(("topic", "log_partition", "lo", "hi"), row)) for row in cut_rows
        ],
        "privileged": privileged,
        "options": options,
        "tool": {"name": "dagpress", "version": dagpress.__version__},
    }
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{root.rstrip('/')}/meta/export.json")
    return manifest


def read_exported_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Declared nodes and the edge bag from an export's graph shards."""
    nodes = spark.read.text(f"{root.rstrip('/')}/graph/nodes").select(F.col("value").alias("node_id"))
    edges = G.parse_edge_lines(spark.read.text(f"{root.rstrip('/')}/graph/edges"))
    return nodes, edges


def output_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(output, row_count)`` for the 13 tables, the node set and the edges,
    read back from what was written."""
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("output"), "row_count"
        )
        for t in TABLE_SCHEMAS
    ]
    nodes, edges = read_exported_graph(spark, root)
    parts.append(
        G.node_set(nodes, edges).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("nodes").alias("output"), "row_count"
        )
    )
    parts.append(
        edges.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("edges").alias("output"), "row_count")
    )
    return G.union_all(parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): row counts of a masked export.  Each log name is
# shadowed by its kept, unmasked-by-the-list messages, and the table and graph
# SQL of the other jobs is evaluated over them.

def _since_committed(log: str, topic: str, margin: float) -> str:
    """Messages of a log from its committed offsets on, less the margin."""
    return f"""(SELECT m.* FROM main.{log} m JOIN (
      SELECT a.log_partition,
             floor({margin}::DOUBLE * greatest(min(a.log_offset), coalesce(max(c.committed), 0))) AS lo
      FROM main.{log} a LEFT JOIN main.committed_offsets c
        ON c.topic = '{topic}' AND c.log_partition = a.log_partition
      GROUP BY a.log_partition) p ON p.log_partition = m.log_partition AND m.log_offset >= p.lo)"""


def _masked_counts_sql(label: str, with_graph: bool, margin: float | None = None, pull_requests: bool = True) -> str:
    from dagpress.plans import graph as graph_sql
    from dagpress.plans import tables as table_sql

    mask = "(SELECT object_id FROM main.id_lists WHERE list_name = 'mask' AND object_id IS NOT NULL)"
    ids = {
        "origin_log": "'swh:1:ori:' || sha1(url)",
        "visit_log": "'swh:1:ori:' || sha1(origin)",
        "visit_status_log": "'swh:1:ori:' || sha1(origin)",
        "snapshot_log": "'swh:1:snp:' || lower(hex(id))",
        "release_log": "'swh:1:rel:' || lower(hex(id))",
        "revision_log": "'swh:1:rev:' || lower(hex(id))",
        "directory_log": "'swh:1:dir:' || lower(hex(id))",
        "content_log": "'swh:1:cnt:' || lower(hex(sha1_git))",
        "skipped_content_log": "'swh:1:cnt:' || lower(hex(sha1_git))",
    }
    topics = {log: topic for topic, log in TOPIC_LOGS.items()}
    source = lambda log: f"main.{log}" if margin is None else _since_committed(log, topics[log], margin)
    shadows = ",\n".join(
        f"{log} AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY log_partition, msg_key ORDER BY log_offset) AS _rn FROM {source(log)}) "
        f"WHERE _rn = 1 AND ({expr} IS NULL OR {expr} NOT IN {mask}))"
        for log, expr in ids.items()
    )
    parts = [
        f"SELECT '{name}' AS {label}, count(*) AS row_count FROM ({getattr(table_sql, name.upper() + '_TABLE_SQL')})"
        for name in TABLE_SCHEMAS
    ]
    ctes = shadows
    if with_graph:
        edges = graph_sql.EDGES_SQL
        if not pull_requests:
            request = """coalesce(starts_with(hex(final_name), hex('refs/'::BLOB))
              AND NOT starts_with(hex(final_name), hex('refs/heads'::BLOB))
              AND NOT starts_with(hex(final_name), hex('refs/tags'::BLOB)), false)"""
            edges = edges.replace("FROM resolved", f"FROM (SELECT * FROM resolved WHERE NOT {request})")
            branches = f"SELECT * FROM resolved WHERE target_type IS NOT NULL AND NOT {request}"
            parts = [p if "'snapshot_branch'" not in p else f"SELECT 'snapshot_branch', count(*) FROM ({branches})" for p in parts]
        ctes += ",\n" + edges
        parts += [
            "SELECT 'nodes', count(*) FROM node_set",
            "SELECT 'edges', count(*) FROM edges",
        ]
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(parts)


EXPORT_GRAPH_DATASET_SQL = _masked_counts_sql("output", True)
EXPORT_SINCE_LAST_RUN_SQL = f"""
SELECT output, row_count, CASE WHEN output = 'content' THEN (
  WITH kept_contents AS (
    SELECT * FROM {_since_committed("content_log", "content", SINCE_LAST_RUN_MARGIN)}
    QUALIFY row_number() OVER (PARTITION BY log_partition, msg_key ORDER BY log_offset) = 1)
  SELECT coalesce(sum(octet_length(b.data)), 0) FROM kept_contents c JOIN main.blob_store b ON b.sha1 = c.sha1
  WHERE c.sha1_git IS NULL OR 'swh:1:cnt:' || lower(hex(c.sha1_git)) NOT IN (
    SELECT object_id FROM main.id_lists WHERE list_name = 'mask' AND object_id IS NOT NULL)
)::BIGINT END AS data_bytes
FROM ({_masked_counts_sql("output", True, SINCE_LAST_RUN_MARGIN, pull_requests=False)})"""
READ_DATASET_SQL = _masked_counts_sql("table_name", False)
REGISTER_DATASET_SQL = READ_DATASET_SQL
