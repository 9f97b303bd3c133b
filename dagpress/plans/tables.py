"""Jobs publishing each relational table from the journal (unmasked).

Every job deduplicates the log it reads (lowest offset per partition and key),
projects the kept objects onto the published schema and returns the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dagpress.operators import tables as T
from dagpress.plans.archive import Archive
from dagpress.plans.sql_snippets import instant, kept, offset_minutes, raw_offset


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    topic, build = T.TABLE_BUILDERS[name]
    return build(Archive(spark, data_dir).kept(topic))


def origin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept origin: id (SHA-1 of the url) and url as given."""
    return _table(spark, data_dir, "origin")


def origin_visit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept visit message, keyed by the origin url."""
    return _table(spark, data_dir, "origin_visit")


def origin_visit_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept status message, snapshot in hex when present."""
    return _table(spark, data_dir, "origin_visit_status")


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept snapshot, empty ones included."""
    return _table(spark, data_dir, "snapshot")


def snapshot_branch_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-null branch, aliases unresolved."""
    return _table(spark, data_dir, "snapshot_branch")


def release_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases with the author's full name and the date split in three."""
    return _table(spark, data_dir, "release")


def revision_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions with author and committer full names and both dates split."""
    return _table(spark, data_dir, "revision")


def revision_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parent of each revision with its 0-based rank."""
    return _table(spark, data_dir, "revision_history")


def revision_extra_headers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per extra header (key, value) of each revision."""
    return _table(spark, data_dir, "revision_extra_headers")


def directory_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid directories (no entry name holding '/'), empty ones included."""
    return _table(spark, data_dir, "directory")


def directory_entry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of valid directories, names made unique."""
    return _table(spark, data_dir, "directory_entry")


def content_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contents: four hashes, length and status; data left null."""
    return _table(spark, data_dir, "content")


def skipped_content_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skipped contents with nullable hashes and the reason."""
    return _table(spark, data_dir, "skipped_content")


def attach_content_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content rows with their bytes from the blob store (null when absent)."""
    archive = Archive(spark, data_dir)
    return T.attach_content_data(archive.kept("content"), archive.journal.table("blob_store"))


# Reference SQL (DuckDB, over the journal tables) for the table jobs.
ORIGIN_TABLE_SQL = f"SELECT sha1(url) AS id, url FROM {kept('origin_log')}"

ORIGIN_VISIT_TABLE_SQL = f"SELECT origin, visit, date, type FROM {kept('visit_log')}"

ORIGIN_VISIT_STATUS_TABLE_SQL = f"""
SELECT origin, visit, date, status, lower(hex(snapshot)) AS snapshot, type
FROM {kept('visit_status_log')}"""

SNAPSHOT_TABLE_SQL = f"SELECT lower(hex(id)) AS id FROM {kept('snapshot_log')}"

SNAPSHOT_BRANCH_TABLE_SQL = f"""
SELECT lower(hex(s.id)) AS snapshot_id, b.name, lower(hex(b.target)) AS target, b.target_type
FROM {kept('snapshot_log')} s, unnest(s.branches) AS u(b)
WHERE b.target_type IS NOT NULL"""

RELEASE_TABLE_SQL = f"""
SELECT lower(hex(id)) AS id, name, message, lower(hex(target)) AS target, target_type,
       author.fullname AS author, {instant('date')} AS date, {offset_minutes('date')} AS date_offset,
       {raw_offset('date')} AS date_raw_offset_bytes, raw_manifest
FROM {kept('release_log')}"""

REVISION_TABLE_SQL = f"""
SELECT lower(hex(id)) AS id, message, author.fullname AS author,
       {instant('date')} AS date, {offset_minutes('date')} AS date_offset,
       {raw_offset('date')} AS date_raw_offset_bytes,
       committer.fullname AS committer, {instant('committer_date')} AS committer_date,
       {offset_minutes('committer_date')} AS committer_offset,
       {raw_offset('committer_date')} AS committer_date_raw_offset_bytes,
       lower(hex(directory)) AS directory, type, raw_manifest
FROM {kept('revision_log')}"""

REVISION_HISTORY_TABLE_SQL = f"""
SELECT lower(hex(r.id)) AS id, lower(hex(p.parent)) AS parent_id, (p.rank - 1)::INT AS parent_rank
FROM {kept('revision_log')} r,
     unnest(r.parents) WITH ORDINALITY AS p(parent, rank)"""

REVISION_EXTRA_HEADERS_TABLE_SQL = f"""
SELECT lower(hex(r.id)) AS id, h.key, h.value
FROM {kept('revision_log')} r, unnest(r.extra_headers) AS u(h)"""

VALID_DIRECTORIES_SQL = f"""
(SELECT * FROM {kept('directory_log')} d
 WHERE NOT coalesce(list_bool_or([contains(hex(e.name), '2F') AND
       list_bool_or([substr(hex(e.name), 2 * i + 1, 2) = '2F'
                     FOR i IN range(0, octet_length(e.name)::BIGINT)])
       FOR e IN d.entries]), false))"""

DIRECTORY_TABLE_SQL = f"""
SELECT lower(hex(id)) AS id, raw_manifest FROM {VALID_DIRECTORIES_SQL}"""

DIRECTORY_ENTRY_TABLE_SQL = f"""
WITH e AS (
  SELECT d.log_partition, d.log_offset, d.id, x.e.name AS name, x.e.type AS type,
         x.e.target AS target, x.e.perms AS perms, x.pos
  FROM {VALID_DIRECTORIES_SQL} d, unnest(d.entries) WITH ORDINALITY AS x(e, pos)
), marked AS (
  SELECT *,
    min(pos) OVER (PARTITION BY log_partition, log_offset, name) AS first_pos,
    row_number() OVER (PARTITION BY log_partition, log_offset, name, type, target, perms
                       ORDER BY pos) AS copy
  FROM e
)
SELECT lower(hex(id)) AS directory_id,
       CASE WHEN pos = first_pos THEN name
            ELSE name || '_'::BLOB || lower(hex(target))::BLOB END AS name,
       type, lower(hex(target)) AS target, perms
FROM marked WHERE copy = 1"""

CONTENT_TABLE_SQL = f"""
SELECT lower(hex(sha1)) AS sha1, lower(hex(sha1_git)) AS sha1_git, lower(hex(sha256)) AS sha256,
       lower(hex(blake2s256)) AS blake2s256, length, status, NULL::BLOB AS data
FROM {kept('content_log')}"""

SKIPPED_CONTENT_TABLE_SQL = f"""
SELECT lower(hex(sha1)) AS sha1, lower(hex(sha1_git)) AS sha1_git, lower(hex(sha256)) AS sha256,
       lower(hex(blake2s256)) AS blake2s256, length, status, reason
FROM {kept('skipped_content_log')}"""

ATTACH_CONTENT_DATA_SQL = f"""
SELECT lower(hex(c.sha1)) AS sha1, lower(hex(c.sha1_git)) AS sha1_git, lower(hex(c.sha256)) AS sha256,
       lower(hex(c.blake2s256)) AS blake2s256, c.length, c.status, b.data
FROM {kept('content_log')} c LEFT JOIN blob_store b ON b.sha1 = c.sha1"""
