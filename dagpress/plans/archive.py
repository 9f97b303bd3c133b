"""The cleaned archive: deduplicated, repaired (and optionally masked) objects,
with the graph derived from them.  Jobs build one ``Archive`` and take what
they need; nothing is computed until a result is requested.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.functions.ids import lower_hex
from dagpress.operators import graph as G
from dagpress.operators.branches import alias_targets, resolve_aliases, snapshot_branches, snapshot_edges
from dagpress.operators.directories import directory_entries, drop_invalid_directories
from dagpress.operators.mask import apply_mask, mask_ids
from dagpress.operators.privacy import pseudonymize_objects
from dagpress.operators.tables import TYPE_COLUMNS
from dagpress.session import right_sized, use_utc

# Rows per partition of persisted objects (wide rows: entries, branches).
OBJECTS_PER_PARTITION = 100_000
from dagpress.sources.journal import Journal


class Archive:
    """Kept objects of every type, optionally masked, and their graph."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        masked: bool = False,
        cut: DataFrame | None = None,
        persist: bool = False,
        pseudonymize: bool = False,
    ):
        use_utc(spark)
        self.spark = spark
        self.journal = Journal(spark, data_dir, cut)
        self.masked = mask_ids(self.journal.table("id_lists")) if masked else None
        self.persist = persist
        self.pseudonymize = pseudonymize
        self._objects: dict[str, DataFrame] = {}
        self._persisted: dict[str, DataFrame] = {}

    def objects(self, topic: str) -> DataFrame:
        """All kept (and masked) objects of a type, with every column an
        output needs.  With ``persist`` they are computed once and shared by
        every table and graph output of the type."""
        if topic not in self._objects:
            df = apply_mask(self.journal.kept(topic, TYPE_COLUMNS[topic]), topic, self.masked)
            if self.pseudonymize:
                df = pseudonymize_objects(df, topic)
            if self.persist:
                base = df.persist(StorageLevel.MEMORY_AND_DISK)
                self._persisted[topic] = base
                df = right_sized(base, base.count(), OBJECTS_PER_PARTITION)
            self._objects[topic] = df
        return self._objects[topic]

    def release(self, topic: str | None = None) -> None:
        """Drop persisted objects (of one type, or all)."""
        for name in [topic] if topic else list(self._objects):
            self._objects.pop(name, None)
            base = self._persisted.pop(name, None)
            if base is not None:
                base.unpersist()

    def kept(self, topic: str, columns: list[str] | None = None) -> DataFrame:
        cols = columns if columns is not None else TYPE_COLUMNS[topic]
        if self.persist or self.pseudonymize:
            return self.objects(topic).select("msg_key", "log_partition", "log_offset", *cols)
        return apply_mask(self.journal.kept(topic, cols), topic, self.masked)

    # -- repaired objects -------------------------------------------------
    def valid_directories(self, columns: list[str] | None = None) -> DataFrame:
        columns = columns or ["id", "entries"]
        read = list(dict.fromkeys([*columns, "entries"]))  # validity depends on the entries
        valid = drop_invalid_directories(self.kept("directory", read))
        return valid.select("msg_key", "log_partition", "log_offset", *columns)

    def entries(self) -> DataFrame:
        """Repaired entries of valid directories, ``id`` still binary."""
        return directory_entries(self.valid_directories())

    def resolved_branches(self) -> DataFrame:
        snapshots = self.kept("snapshot", ["id", "branches"])
        return resolve_aliases(snapshot_branches(snapshots), ["log_partition", "log_offset"], alias_targets(snapshots))

    # -- graph ------------------------------------------------------------
    def origin_edges(self) -> DataFrame:
        return G.origin_edges(self.kept("origin_visit_status", ["origin", "snapshot"]))

    def snapshot_edges(self) -> DataFrame:
        resolved = self.resolved_branches().withColumn("_snp_hex", lower_hex("id"))
        return snapshot_edges(resolved, "_snp_hex")

    def release_edges(self) -> DataFrame:
        return G.release_edges(self.kept("release", ["id", "target", "target_type"]))

    def revision_edges(self) -> DataFrame:
        return G.revision_edges(self.kept("revision", ["id", "directory", "parents"]))

    def directory_edges(self) -> DataFrame:
        return G.directory_edges(self.entries())

    @cached_property
    def edges(self) -> DataFrame:
        """The bag of all edges."""
        return G.union_all(
            [
                self.origin_edges(),
                self.snapshot_edges(),
                self.release_edges(),
                self.revision_edges(),
                self.directory_edges(),
            ]
        )

    @cached_property
    def nodes(self) -> DataFrame:
        """Declared nodes, duplicates kept."""
        return G.declared_nodes(
            self.kept("origin", ["url"]),
            self.kept("snapshot", ["id"]),
            self.kept("release", ["id"]),
            self.kept("revision", ["id"]),
            self.valid_directories(),
            self.kept("content", ["sha1_git"]),
        )

    def node_ids(self) -> DataFrame:
        """Distinct declared nodes and edge destinations."""
        return G.node_set(self.nodes, self.edges)

    def seeds(self, list_name: str) -> DataFrame:
        return (
            self.journal.table("id_lists")
            .where(F.col("list_name") == list_name)
            .select(F.col("object_id").alias("node_id"))
            .where(F.col("node_id").isNotNull())
        )
