"""Sub-dataset jobs: cut by an id list, or by reachability from seed origins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.functions.ids import id_field
from dagpress.operators import graph as G
from dagpress.operators import traversal as Tr
from dagpress.operators.subset import cut_tables
from dagpress.plans.archive import Archive
from dagpress.plans.graph import EDGES_SQL, published_tables
from dagpress.schemas import TABLE_SCHEMAS
from dagpress.session import scratch_path
from dagpress.sinks.orc import read_table, write_table
from dagpress.plans import tables as Tb


def write_subdataset(
    spark: SparkSession, tables: dict[str, DataFrame], ids: DataFrame, root: str
) -> DataFrame:
    """Cut the tables to ``ids`` (persistent ids), write them in the standard
    layout under ``root`` and return the kept row count of each table."""
    hashes = ids.select(id_field("node_id", 4).alias("hash"))
    for name, df in cut_tables(tables, hashes).items():
        write_table(df, root, name)
    return G.union_all(
        [
            read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in TABLE_SCHEMAS
        ]
    )


def generate_subdataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the published tables to the 'subset' id list."""
    archive = Archive(spark, data_dir)
    return write_subdataset(
        spark, published_tables(archive), archive.seeds("subset"), scratch_path(spark, "subset")
    )


def origin_subdataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the published tables to everything reachable from the seed origins."""
    archive = Archive(spark, data_dir)
    ids = Tr.reachable(Tr.adjacency(archive.edges), archive.seeds("seeds")).checkpoint()
    return write_subdataset(spark, published_tables(archive), ids, scratch_path(spark, "subset"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TABLE_SQL = {
    "origin": (Tb.ORIGIN_TABLE_SQL, "id"),
    "origin_visit": (Tb.ORIGIN_VISIT_TABLE_SQL, "sha1(origin)"),
    "origin_visit_status": (Tb.ORIGIN_VISIT_STATUS_TABLE_SQL, "sha1(origin)"),
    "snapshot": (Tb.SNAPSHOT_TABLE_SQL, "id"),
    "snapshot_branch": (Tb.SNAPSHOT_BRANCH_TABLE_SQL, "snapshot_id"),
    "release": (Tb.RELEASE_TABLE_SQL, "id"),
    "revision": (Tb.REVISION_TABLE_SQL, "id"),
    "revision_history": (Tb.REVISION_HISTORY_TABLE_SQL, "id"),
    "revision_extra_headers": (Tb.REVISION_EXTRA_HEADERS_TABLE_SQL, "id"),
    "directory": (Tb.DIRECTORY_TABLE_SQL, "id"),
    "directory_entry": (Tb.DIRECTORY_ENTRY_TABLE_SQL, "directory_id"),
    "content": (Tb.CONTENT_TABLE_SQL, "sha1_git"),
    "skipped_content": (Tb.SKIPPED_CONTENT_TABLE_SQL, "sha1_git"),
}


def _cut_sql(ids: str) -> str:
    parts = []
    for name, (sql, key) in _TABLE_SQL.items():
        cond = f"{key} IN (SELECT h FROM ({ids}) x WHERE h IS NOT NULL)"
        if name in ("revision", "release"):
            cond += " AND message IS NOT NULL AND octet_length(message) < 100000"
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


_FOURTH = "CASE WHEN len(string_split({c}, ':')) >= 4 THEN string_split({c}, ':')[4] END"

GENERATE_SUBDATASET_SQL = _cut_sql(
    f"SELECT {_FOURTH.format(c='object_id')} AS h FROM id_lists WHERE list_name = 'subset'"
)

ORIGIN_SUBDATASET_SQL = f"""
WITH RECURSIVE {EDGES_SQL},
r(node_id) AS (
  SELECT object_id FROM id_lists WHERE list_name = 'seeds' AND object_id IS NOT NULL
  UNION
  SELECT e.dst FROM r JOIN edges e ON e.src = r.node_id
)
{_cut_sql(f"SELECT {_FOURTH.format(c='node_id')} AS h FROM r")}"""
