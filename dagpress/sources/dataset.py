"""Published datasets: load table folders as views, or register them as
external catalog tables, and run SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dagpress.schemas import TABLE_SCHEMAS
from dagpress.sinks.orc import table_path


def read_dataset(
    spark: SparkSession, root: str, tables: list[str] | None = None, fmt: str = "orc"
) -> dict[str, DataFrame]:
    """Load each table folder with its published schema and expose it as a
    temporary view named after the table.  Older datasets are Parquet."""
    out = {}
    for name in tables or list(TABLE_SCHEMAS):
        path = table_path(root, name) if fmt == "orc" else f"{root.rstrip('/')}/{fmt}/{name}"
        df = spark.read.schema(TABLE_SCHEMAS[name]).format(fmt).load(path)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_dataset(
    spark: SparkSession, database: str, root: str, replace: bool = False
) -> list[str]:
    """Create ``database`` (if absent) and one external ORC table per
    published table at ``<root>/orc/<table>``.  With ``replace`` existing
    tables are dropped first (their files are left alone: they are external);
    without it existing ones are kept.  Metadata is refreshed either way."""
    db = _quote(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/catalog/{database}.db'"
    )
    registered = []
    for name, schema in TABLE_SCHEMAS.items():
        full = f"{db}.{_quote(name)}"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} ({schema}) USING orc "
            f"LOCATION '{table_path(root, name)}'"
        )
        spark.catalog.refreshTable(f"{database}.{name}")
        registered.append(name)
    missing = [n for n in TABLE_SCHEMAS if not spark.catalog.tableExists(f"{database}.{n}")]
    if missing:
        raise RuntimeError(f"registration incomplete, missing: {', '.join(missing)}")
    return registered


def csv_ready(df: DataFrame) -> DataFrame:
    """Binary columns as lower-case hex, so CSV shows bytes faithfully."""
    cols = [
        F.lower(F.hex(F.col(f.name))).alias(f.name) if isinstance(f.dataType, T.BinaryType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def run_sql(spark: SparkSession, database: str | None, text: str, out: str | None = None) -> DataFrame:
    """Run one SQL statement (in ``database`` when given); with ``out`` the
    result is also written there as CSV with a header.  The session's current
    database stays as it was."""
    before = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        result = spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(before)
    if out:
        csv_ready(result).write.mode("overwrite").option("header", True).csv(out)
    return result


def lookup(spark: SparkSession, root: str, table: str, column: str, keys: list[str]) -> DataFrame:
    """Rows of a published table whose ``column`` is one of ``keys``.

    The key test reaches the ORC reader, where the Bloom filters of the
    lookup columns skip row groups that cannot hold a key; ``keys`` is a
    caller-sized list of values (for a list that grows with the data, use a
    semi-join instead)."""
    from dagpress.sinks.orc import read_table

    return read_table(spark, root, table).where(F.col(column).isin(list(keys)))


def visits_of_origin(spark: SparkSession, root: str, url: str) -> DataFrame:
    """All visits and statuses of one origin from a published dataset."""
    visits = lookup(spark, root, "origin_visit", "origin", [url])
    statuses = lookup(spark, root, "origin_visit_status", "origin", [url])
    return visits.join(statuses.drop("type"), ["origin", "visit"], "left")


def children_of(spark: SparkSession, root: str, hex_ids: list[str]) -> DataFrame:
    """Direct children of directories, revisions, releases and snapshots, by hex id:
    ``(parent, child, kind)``.

    A branch that is an alias gives the object its chain of aliases ends at;
    dangling and looping aliases give nothing.  A dataset exported without
    releases is searched without them."""
    from dagpress.operators.branches import resolve_aliases
    from dagpress.session import path_exists
    from dagpress.sinks.orc import table_path

    branches = lookup(spark, root, "snapshot_branch", "snapshot_id", hex_ids).withColumn("target", F.unhex("target"))
    resolved = resolve_aliases(branches, ["snapshot_id"]).where(F.col("final_target").isNotNull())
    parts = [
        lookup(spark, root, "directory_entry", "directory_id", hex_ids).select(
            F.col("directory_id").alias("parent"), F.col("target").alias("child"), F.col("type").alias("kind")
        ),
        lookup(spark, root, "revision_history", "id", hex_ids).select(
            F.col("id").alias("parent"), F.col("parent_id").alias("child"), F.lit("rev").alias("kind")
        ),
        lookup(spark, root, "revision", "id", hex_ids).select(
            F.col("id").alias("parent"), F.col("directory").alias("child"), F.lit("dir").alias("kind")
        ),
        resolved.select(
            F.col("snapshot_id").alias("parent"),
            F.lower(F.hex("final_target")).alias("child"),
            F.col("final_target_type").alias("kind"),
        ),
    ]
    if path_exists(spark, table_path(root, "release")):
        releases = lookup(spark, root, "release", "id", hex_ids).where(F.col("target").isNotNull())
        parts.append(
            releases.select(F.col("id").alias("parent"), F.col("target").alias("child"), F.col("target_type").alias("kind"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
