"""Jobs exposing each cleaning, privacy and journal-cut step on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.functions import dates as D
from dagpress.functions.ids import lower_hex, parse_id
from dagpress.operators import privacy as Pr
from dagpress.operators.branches import branch_rejects, remove_pull_requests
from dagpress.operators import directories as Dirs
from dagpress.operators.mask import apply_mask as mask_objects
from dagpress.operators.graph import union_all
from dagpress.operators.mask import TOPIC_ID_COLUMNS, mask_ids, masked_objects
from dagpress.plans.archive import Archive
from dagpress.plans.graph import BRANCHES_SQL
from dagpress.plans.sql_snippets import instant, kept, offset_minutes, raw_offset
from dagpress.plans.tables import DIRECTORY_ENTRY_TABLE_SQL, VALID_DIRECTORIES_SQL
from dagpress.schemas import TOPIC_LOGS
from dagpress.sources import journal as J


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept (lowest-offset) message of each key in each log partition."""
    return J.dedup_messages(J.Journal(spark, data_dir))


def plan_cut(spark: SparkSession, data_dir: str, margin: float | None = None) -> DataFrame:
    """Offset range [lo, hi) per topic and partition from committed offsets."""
    journal = J.Journal(spark, data_dir)
    return J.plan_cut(J.all_messages(journal), journal.table("committed_offsets"), margin)


def scan_journal_cut(
    spark: SparkSession,
    data_dir: str,
    types: list[str] | None = None,
    exclude: tuple[str, ...] = (),
) -> DataFrame:
    """Every message (repeats included) inside the cut of the chosen types."""
    chosen = J.check_types(types, exclude)
    journal = J.Journal(spark, data_dir)
    cut = J.plan_cut(J.all_messages(journal, chosen), journal.table("committed_offsets"))
    return J.scan_cut(journal, cut, chosen)


def drop_invalid_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining directories (no '/' in any entry name) with their entry count."""
    dirs = Archive(spark, data_dir).kept("directory", ["id", "entries"])
    return Dirs.drop_invalid_directories(dirs).select(
        lower_hex("id").alias("id"), F.size("entries").cast("int").alias("entry_count")
    )


def repair_duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every valid directory with names made unique."""
    dirs = Archive(spark, data_dir).valid_directories()
    return Dirs.directory_entries(dirs).select(
        lower_hex("id").alias("directory_id"), "name", "type", lower_hex("target").alias("target"), "perms"
    )


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(object_type, id, field, date)`` for every revision and release date."""
    a = Archive(spark, data_dir)
    rev = a.kept("revision", ["id", "date", "committer_date"]).select(
        F.lit("revision").alias("object_type"),
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("date").alias("field"), F.col("date").alias("d")),
                F.struct(F.lit("committer_date").alias("field"), F.col("committer_date").alias("d")),
            )
        ).alias("x"),
    ).select("object_type", "id", "x.field", "x.d")
    rel = a.kept("release", ["id", "date"]).select(
        F.lit("release").alias("object_type"), "id", F.lit("date").alias("field"), F.col("date").alias("d")
    )
    return rev.unionByName(rel)


def reset_overflowing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose seconds fall outside years 1 to 9999 (reset to the epoch)."""
    return _dated(spark, data_dir).where(D.overflowing("d")).select(
        "object_type", lower_hex("id").alias("id"), "field", F.col("d.timestamp.seconds").alias("seconds")
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision and release date as (instant, offset minutes, raw bytes)."""
    instant_c, offset_c, raw_c = D.date_columns("d", "x")
    return _dated(spark, data_dir).select(
        "object_type",
        lower_hex("id").alias("id"),
        "field",
        instant_c.alias("instant"),
        offset_c.alias("offset"),
        raw_c.alias("raw"),
    )


def truncate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null person with full names over 32,000 bytes cut."""
    a = Archive(spark, data_dir)
    return Pr.truncated_people(
        a.kept("revision", ["id", "author", "committer"]), a.kept("release", ["id", "author"])
    )


def pseudonymize_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author and committer digests (SHA-256 of the cut full name)."""
    a = Archive(spark, data_dir)
    return Pr.pseudonymized(
        a.kept("revision", ["id", "author", "committer"]), a.kept("release", ["id", "author"])
    )


def person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cut full names with their SHA-256, over all unmasked messages
    (repeats included: people are collected before deduplication)."""
    journal = J.Journal(spark, data_dir)
    masked = mask_ids(journal.table("id_lists"))
    revisions = mask_objects(
        journal.log("revision").select("id", "author", "committer"), "revision", masked
    )
    releases = mask_objects(journal.log("release").select("id", "author"), "release", masked)
    return Pr.person_table(revisions, releases)


def apply_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept messages the mask removes: (topic, hex of the message key)."""
    a = Archive(spark, data_dir)
    masked = mask_ids(a.journal.table("id_lists"))
    return union_all(
        [
            masked_objects(a.kept(t, TOPIC_ID_COLUMNS[t]), t, masked).select(
                F.lit(t).alias("topic"), lower_hex("msg_key").alias("object_key")
            )
            for t in TOPIC_LOGS
        ]
    )


def remove_pull_request_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null branches left after dropping pull and merge requests."""
    resolved = Archive(spark, data_dir).resolved_branches()
    return remove_pull_requests(resolved).where(F.col("target_type").isNotNull()).select(
        lower_hex("id").alias("snapshot_id"), "name", lower_hex("target").alias("target"), "target_type"
    )


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects the graph cannot represent, with the reason; they stay in the
    relational tables."""
    a = Archive(spark, data_dir)
    no_snapshot = a.kept("origin_visit_status", ["snapshot"]).where(F.col("snapshot").isNull())
    no_target = a.kept("release", ["target"]).where(F.col("target").isNull())
    parts = [
        no_snapshot.select(
            F.lit("origin_visit_status").alias("topic"),
            lower_hex("msg_key").alias("object_key"),
            F.lit(None).cast("binary").alias("branch_name"),
            F.lit("no snapshot").alias("reason"),
        ),
        no_target.select(
            F.lit("release").alias("topic"),
            lower_hex("msg_key").alias("object_key"),
            F.lit(None).cast("binary").alias("branch_name"),
            F.lit("no target").alias("reason"),
        ),
        branch_rejects(a.resolved_branches()),
    ]
    return union_all(parts)


def parse_object_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id lists split into prefix, version, type and hash."""
    ids = J.read_table(spark, data_dir, "id_lists")
    return ids.select("list_name", *parse_id("object_id"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TOPIC_LOG_PAIRS = list(TOPIC_LOGS.items())

DEDUP_MESSAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS topic, log_partition, log_offset, msg_key FROM {kept(log)}"
    for t, log in _TOPIC_LOG_PAIRS
)

_ALL_MESSAGES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS topic, log_partition, log_offset, msg_key FROM {log}" for t, log in _TOPIC_LOG_PAIRS
)

_CUT = f"""
cut AS (
  SELECT m.topic, m.log_partition,
         greatest(min(m.log_offset), coalesce(max(c.committed), min(m.log_offset))) AS lo,
         max(m.log_offset) + 1 AS hi
  FROM ({_ALL_MESSAGES}) m
  LEFT JOIN committed_offsets c ON c.topic = m.topic AND c.log_partition = m.log_partition
  GROUP BY m.topic, m.log_partition
)"""

PLAN_CUT_SQL = f"WITH {_CUT} SELECT topic, log_partition, lo, hi FROM cut WHERE hi > lo"

SCAN_JOURNAL_CUT_SQL = f"""
WITH {_CUT}
SELECT m.topic, m.log_partition, m.log_offset, m.msg_key
FROM ({_ALL_MESSAGES}) m JOIN cut ON cut.topic = m.topic AND cut.log_partition = m.log_partition
WHERE m.log_offset >= cut.lo AND m.log_offset < cut.hi"""

DROP_INVALID_DIRECTORIES_SQL = f"""
SELECT lower(hex(id)) AS id, len(entries)::INT AS entry_count FROM {VALID_DIRECTORIES_SQL}"""

REPAIR_DUPLICATE_ENTRIES_SQL = DIRECTORY_ENTRY_TABLE_SQL

_DATES = f"""
dated AS (
  SELECT 'revision' AS object_type, id, 'date' AS field, date AS d FROM {kept('revision_log')}
  UNION ALL SELECT 'revision', id, 'committer_date', committer_date FROM {kept('revision_log')}
  UNION ALL SELECT 'release', id, 'date', date FROM {kept('release_log')}
)"""

RESET_OVERFLOWING_DATES_SQL = f"""
WITH {_DATES}
SELECT object_type, lower(hex(id)) AS id, field, d.timestamp.seconds AS seconds
FROM dated WHERE d.timestamp.seconds < -62135596800 OR d.timestamp.seconds > 253402300799"""

NORMALIZE_DATES_SQL = f"""
WITH {_DATES}
SELECT object_type, lower(hex(id)) AS id, field, {instant('d')} AS instant,
       {offset_minutes('d')} AS "offset", {raw_offset('d')} AS raw
FROM dated"""

_CUT_NAME = "CASE WHEN octet_length({p}.fullname) > 32000 THEN {p}.fullname[1:32000] ELSE {p}.fullname END"

TRUNCATE_PEOPLE_SQL = f"""
WITH p AS (
  SELECT 'revision' AS object_type, id, 'author' AS role, author AS p FROM {kept('revision_log')}
  UNION ALL SELECT 'revision', id, 'committer', committer FROM {kept('revision_log')}
  UNION ALL SELECT 'release', id, 'author', author FROM {kept('release_log')}
)
SELECT object_type, lower(hex(id)) AS id, role, {_CUT_NAME.format(p='p')} AS fullname,
       CASE WHEN octet_length(p.fullname) > 32000 THEN NULL ELSE p.name END AS name,
       CASE WHEN octet_length(p.fullname) > 32000 THEN NULL ELSE p.email END AS email
FROM p WHERE p IS NOT NULL"""

PSEUDONYMIZE_PEOPLE_SQL = f"""
SELECT 'revision' AS object_type, lower(hex(id)) AS id,
       unhex(sha256({_CUT_NAME.format(p='author')})) AS author,
       unhex(sha256({_CUT_NAME.format(p='committer')})) AS committer
FROM {kept('revision_log')}
UNION ALL
SELECT 'release', lower(hex(id)), unhex(sha256({_CUT_NAME.format(p='author')})), NULL::BLOB
FROM {kept('release_log')}"""

_MASK = "(SELECT object_id FROM id_lists WHERE list_name = 'mask' AND object_id IS NOT NULL)"

PERSON_TABLE_SQL = f"""
WITH p AS (
  SELECT author AS p FROM revision_log WHERE 'swh:1:rev:' || lower(hex(id)) NOT IN {_MASK}
  UNION ALL SELECT committer FROM revision_log WHERE 'swh:1:rev:' || lower(hex(id)) NOT IN {_MASK}
  UNION ALL SELECT author FROM release_log WHERE 'swh:1:rel:' || lower(hex(id)) NOT IN {_MASK}
), n AS (SELECT DISTINCT {_CUT_NAME.format(p='p')} AS fullname FROM p WHERE p IS NOT NULL)
SELECT fullname, unhex(sha256(fullname)) AS sha256_fullname FROM n WHERE fullname IS NOT NULL"""

_MASK_ID = {
    "origin": "'swh:1:ori:' || sha1(url)",
    "origin_visit": "'swh:1:ori:' || sha1(origin)",
    "origin_visit_status": "'swh:1:ori:' || sha1(origin)",
    "snapshot": "'swh:1:snp:' || lower(hex(id))",
    "release": "'swh:1:rel:' || lower(hex(id))",
    "revision": "'swh:1:rev:' || lower(hex(id))",
    "directory": "'swh:1:dir:' || lower(hex(id))",
    "content": "'swh:1:cnt:' || lower(hex(sha1_git))",
    "skipped_content": "'swh:1:cnt:' || lower(hex(sha1_git))",
}

APPLY_MASK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS topic, lower(hex(msg_key)) AS object_key FROM {kept(log)} "
    f"WHERE {_MASK_ID[t]} IN {_MASK}"
    for t, log in _TOPIC_LOG_PAIRS
)

PARSE_OBJECT_IDS_SQL = """
SELECT list_name,
       CASE WHEN len(p) >= 1 THEN p[1] END AS prefix,
       CASE WHEN len(p) >= 2 THEN p[2] END AS version,
       CASE WHEN len(p) >= 3 THEN p[3] END AS type,
       CASE WHEN len(p) >= 4 THEN array_to_string(p[4:], ':') END AS hash
FROM (SELECT list_name, string_split(object_id, ':') AS p FROM id_lists)"""

REMOVE_PULL_REQUEST_BRANCHES_SQL = f"""
WITH {BRANCHES_SQL}
SELECT lower(hex(id)) AS snapshot_id, name, lower(hex(target)) AS target, target_type
FROM resolved
WHERE NOT coalesce(starts_with(hex(final_name), hex('refs/'::BLOB))
                   AND NOT starts_with(hex(final_name), hex('refs/heads'::BLOB))
                   AND NOT starts_with(hex(final_name), hex('refs/tags'::BLOB)), false)"""

SPLIT_REJECTS_SQL = f"""
WITH {BRANCHES_SQL}
SELECT 'origin_visit_status' AS topic, lower(hex(msg_key)) AS object_key, NULL::BLOB AS branch_name,
       'no snapshot' AS reason
FROM {kept('visit_status_log')} WHERE snapshot IS NULL
UNION ALL
SELECT 'release', lower(hex(msg_key)), NULL::BLOB, 'no target' FROM {kept('release_log')} WHERE target IS NULL
UNION ALL
SELECT 'snapshot', lower(hex(msg_key)), name, 'null branch' FROM b WHERE target_type IS NULL
UNION ALL
SELECT 'snapshot', lower(hex(msg_key)), name,
       CASE alias_state WHEN 'dangling' THEN 'dangling alias' ELSE 'alias cycle' END
FROM resolved WHERE alias_state IN ('dangling', 'cycle')"""
