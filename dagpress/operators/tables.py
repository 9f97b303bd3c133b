"""Projections of deduplicated objects onto the published relational tables.

Each function takes the kept objects of one type and returns exactly the
published schema: hashes in lower-case hex, names and messages as raw bytes,
dates split into instant, offset and raw offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.functions.dates import date_columns
from dagpress.functions.ids import lower_hex, origin_hash
from dagpress.operators.directories import directory_entries, drop_invalid_directories


def origin_table(origins: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return origins.select(origin_hash("url").alias("id"), "url", *carry)


def origin_visit_table(visits: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return visits.select("origin", "visit", "date", "type", *carry)


def origin_visit_status_table(statuses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return statuses.select(
        "origin", "visit", "date", "status", lower_hex("snapshot").alias("snapshot"), "type", *carry
    )


def snapshot_table(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return snapshots.select(lower_hex("id").alias("id"), *carry)


def snapshot_branch_table(snapshots: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null branch; aliases unresolved (target = hex of the
    target branch name)."""
    return branch_rows(snapshots.select("id", *carry, F.inline("branches")), carry)


def branch_rows(branches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The branch table's rows from one row per branch (id, name, target, target_type)."""
    return branches.where(F.col("target_type").isNotNull()).select(
        lower_hex("id").alias("snapshot_id"),
        "name",
        lower_hex("target").alias("target"),
        "target_type",
        *carry,
    )


def release_table(releases: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return releases.select(
        lower_hex("id").alias("id"),
        "name",
        "message",
        lower_hex("target").alias("target"),
        "target_type",
        F.col("author.fullname").alias("author"),
        *date_columns("date", "date"),
        "raw_manifest",
        *carry,
    )


def revision_table(revisions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    c_instant, c_offset, c_raw = date_columns("committer_date", "committer_date")
    return revisions.select(
        lower_hex("id").alias("id"),
        "message",
        F.col("author.fullname").alias("author"),
        *date_columns("date", "date"),
        F.col("committer.fullname").alias("committer"),
        c_instant,
        c_offset.alias("committer_offset"),
        c_raw,
        lower_hex("directory").alias("directory"),
        "type",
        "raw_manifest",
        *carry,
    )


def revision_history_table(revisions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return revisions.select(
        "id", *carry, F.posexplode("parents").alias("parent_rank", "parent")
    ).select(
        lower_hex("id").alias("id"),
        lower_hex("parent").alias("parent_id"),
        F.col("parent_rank").cast("int").alias("parent_rank"),
        *carry,
    )


def revision_extra_headers_table(revisions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return revisions.select("id", *carry, F.inline("extra_headers")).select(
        lower_hex("id").alias("id"), "key", "value", *carry
    )


def directory_table(directories: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return drop_invalid_directories(directories).select(
        lower_hex("id").alias("id"), "raw_manifest", *carry
    )


def directory_entry_table(directories: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return directory_entries(drop_invalid_directories(directories), carry).select(
        lower_hex("id").alias("directory_id"),
        "name",
        "type",
        lower_hex("target").alias("target"),
        "perms",
        *carry,
    )


def content_table(contents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return contents.select(
        lower_hex("sha1").alias("sha1"),
        lower_hex("sha1_git").alias("sha1_git"),
        lower_hex("sha256").alias("sha256"),
        lower_hex("blake2s256").alias("blake2s256"),
        "length",
        "status",
        F.lit(None).cast("binary").alias("data"),
        *carry,
    )


def attach_content_data(contents: DataFrame, blobs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Content rows with ``data`` from the blob store, by sha1; a content with
    no stored blob keeps null data and blobs matching no content are ignored.
    Both sides are large, so this is a shuffle join keyed on sha1."""
    b = blobs.select(F.col("sha1").alias("_blob_sha1"), F.col("data").alias("_data"))
    return contents.join(b, contents["sha1"] == b["_blob_sha1"], "left").select(
        lower_hex("sha1").alias("sha1"),
        lower_hex("sha1_git").alias("sha1_git"),
        lower_hex("sha256").alias("sha256"),
        lower_hex("blake2s256").alias("blake2s256"),
        "length",
        "status",
        F.col("_data").alias("data"),
        *carry,
    )


def skipped_content_table(skipped: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return skipped.select(
        lower_hex("sha1").alias("sha1"),
        lower_hex("sha1_git").alias("sha1_git"),
        lower_hex("sha256").alias("sha256"),
        lower_hex("blake2s256").alias("blake2s256"),
        "length",
        "status",
        "reason",
        *carry,
    )


# Input columns each object type needs, so deduplication shuffles no more.
TYPE_COLUMNS = {
    "origin": ["url"],
    "origin_visit": ["origin", "visit", "date", "type"],
    "origin_visit_status": ["origin", "visit", "date", "status", "snapshot", "type"],
    "snapshot": ["id", "branches"],
    "release": ["id", "name", "message", "target", "target_type", "author", "date", "raw_manifest"],
    "revision": [
        "id", "message", "author", "committer", "date", "committer_date", "directory", "type",
        "parents", "extra_headers", "raw_manifest",
    ],
    "directory": ["id", "entries", "raw_manifest"],
    "content": ["sha1", "sha1_git", "sha256", "blake2s256", "length", "status"],
    "skipped_content": ["sha1", "sha1_git", "sha256", "blake2s256", "length", "status", "reason"],
}

# Projection of each published table from the objects of its type.
TABLE_BUILDERS = {
    "origin": ("origin", origin_table),
    "origin_visit": ("origin_visit", origin_visit_table),
    "origin_visit_status": ("origin_visit_status", origin_visit_status_table),
    "snapshot": ("snapshot", snapshot_table),
    "snapshot_branch": ("snapshot", snapshot_branch_table),
    "release": ("release", release_table),
    "revision": ("revision", revision_table),
    "revision_history": ("revision", revision_history_table),
    "revision_extra_headers": ("revision", revision_extra_headers_table),
    "directory": ("directory", directory_table),
    "directory_entry": ("directory", directory_entry_table),
    "content": ("content", content_table),
    "skipped_content": ("skipped_content", skipped_content_table),
}
