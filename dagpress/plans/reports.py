"""Report jobs over the archive: visits, history, files and contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dagpress.functions.ids import id_field
from dagpress.operators import files as Fi
from dagpress.operators import revisions as R
from dagpress.operators import visits as V
from dagpress.operators.mask import topic_object_id
from dagpress.operators.graph import union_all
from dagpress.plans.archive import Archive
from dagpress.plans.sql_snippets import instant, kept, offset_minutes
from dagpress.plans.tables import DIRECTORY_ENTRY_TABLE_SQL

# The origin looked up by default: the archive's most crawled mirror.
DEFAULT_ORIGIN_URL = "https://code.hub.example/mirror/monorepo-main"


def latest_snapshot_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every repository: snapshot of its latest full visit."""
    statuses = Archive(spark, data_dir).kept(
        "origin_visit_status", ["origin", "visit", "date", "status", "snapshot"]
    )
    return V.latest_full_snapshot(statuses)


def visit_outcomes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per visit type and final outcome (last status, or 'none')."""
    a = Archive(spark, data_dir)
    return V.visit_outcomes(
        a.kept("origin_visit", ["origin", "visit", "type"]),
        a.kept("origin_visit_status", ["origin", "visit", "date", "status", "snapshot"]),
    )


def origin_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin: visit count, largest and mean gap between visits."""
    return V.visit_gaps(Archive(spark, data_dir).kept("origin_visit", ["origin", "date"]))


def visits_of_origin(
    spark: SparkSession, data_dir: str, url: str = DEFAULT_ORIGIN_URL
) -> DataFrame:
    """Every visit of one origin with the last status of each visit."""
    journal = Archive(spark, data_dir).journal
    of_origin = F.col("origin") == url
    return V.visits_of(
        journal.kept_where("origin_visit", ["origin", "visit", "date", "type"], of_origin),
        journal.kept_where(
            "origin_visit_status", ["origin", "visit", "date", "status", "snapshot"], of_origin
        ),
        url,
    )


def file_extension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and distinct contents per file extension."""
    return Fi.extension_counts(Archive(spark, data_dir).entries())


def commits_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions per UTC month of their committer date."""
    return R.commits_per_month(Archive(spark, data_dir).kept("revision", ["committer_date"]))


def timezone_offset_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions per committer UTC offset."""
    return R.offset_distribution(Archive(spark, data_dir).kept("revision", ["committer_date"]))


def merge_commit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roots, merges and octopus merges per revision type."""
    return R.merge_share(Archive(spark, data_dir).kept("revision", ["type", "parents"]))


def top_committers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pseudonymous authors with the most revisions."""
    return R.top_authors(Archive(spark, data_dir).kept("revision", ["author"]), 20)


def content_reuse_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty files contained in the most distinct directories."""
    return Fi.content_reuse(Archive(spark, data_dir).entries(), 20)


def top_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten entry names used for the most distinct targets."""
    return Fi.top_names(Archive(spark, data_dir).entries(), 10)


def content_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per (source, status, reason)."""
    a = Archive(spark, data_dir)
    return Fi.content_status_summary(
        a.kept("content", ["status", "length"]),
        a.kept("skipped_content", ["status", "reason", "length"]),
    )


def approx_distinct_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct entry names (about 1% standard error)."""
    return Fi.distinct_names_estimate(Archive(spark, data_dir).entries())


def content_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visible file length."""
    return Fi.length_quantiles(Archive(spark, data_dir).kept("content", ["status", "length"]))


def approx_top_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used by at least 1% of all directory entries, with their counts."""
    return Fi.heavy_names(Archive(spark, data_dir).entries(), 0.01)


def approx_distinct_authors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per year of author date."""
    return R.distinct_authors_per_year(Archive(spark, data_dir).kept("revision", ["author", "date"]))


MASKABLE_TOPICS = [
    "origin", "snapshot", "release", "revision", "directory", "content", "skipped_content",
]


def masked_object_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and masking state: listed ids present in the journal or not.

    The listed ids (usually far fewer than objects) are matched against each
    object type with a semi-join; only matched ids travel back."""
    a = Archive(spark, data_dir)
    listed = a.journal.table("id_lists").where(F.col("list_name") == "mask")
    ids = listed.select(F.col("object_id").alias("_masked_id")).where(
        F.col("_masked_id").isNotNull()
    ).distinct()
    found = union_all(
        [
            ids.join(
                a.kept(t, ["url"] if t == "origin" else ["sha1_git"] if "content" in t else ["id"])
                .select(topic_object_id(t).alias("_oid")),
                F.col("_masked_id") == F.col("_oid"),
                "left_semi",
            )
            for t in MASKABLE_TOPICS
        ]
    ).distinct().withColumn("_present", F.lit(True))
    rows = listed.join(found, listed["object_id"] == found["_masked_id"], "left")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return rows.groupBy(id_field("object_id", 3).alias("type"), "state").agg(
        F.count(F.when(present, 1)).alias("present"),
        F.count(F.when(~present, 1)).alias("absent"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the report jobs.

LATEST_SNAPSHOT_PER_ORIGIN_SQL = f"""
SELECT origin, visit, date, lower(hex(snapshot)) AS snapshot
FROM {kept('visit_status_log')}
WHERE status = 'full' AND snapshot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY date DESC, visit DESC, snapshot DESC) = 1"""

_LAST_STATUS = f"""
(SELECT origin, visit, status, snapshot FROM {kept('visit_status_log')}
 QUALIFY row_number() OVER (PARTITION BY origin, visit
                            ORDER BY date DESC, status DESC, snapshot DESC) = 1)"""

VISIT_OUTCOMES_BY_TYPE_SQL = f"""
SELECT v.type, coalesce(s.status, 'none') AS outcome, count(*) AS visits
FROM {kept('visit_log')} v LEFT JOIN {_LAST_STATUS} s ON s.origin = v.origin AND s.visit = v.visit
GROUP BY 1, 2"""

ORIGIN_VISIT_GAPS_SQL = f"""
WITH g AS (
  SELECT origin, epoch_us(date) - lag(epoch_us(date)) OVER (PARTITION BY origin ORDER BY date) AS gap
  FROM {kept('visit_log')}
)
SELECT origin, count(*) AS visits, max(gap) / 1e6 AS max_gap_seconds, avg(gap) / 1e6 AS mean_gap_seconds
FROM g GROUP BY origin"""

VISITS_OF_ORIGIN_SQL = f"""
SELECT v.visit, v.date, v.type, s.status AS last_status, lower(hex(s.snapshot)) AS snapshot
FROM {kept('visit_log')} v LEFT JOIN {_LAST_STATUS} s ON s.origin = v.origin AND s.visit = v.visit
WHERE v.origin = '{DEFAULT_ORIGIN_URL}'"""

FILE_EXTENSION_COUNTS_SQL = f"""
WITH e AS ({DIRECTORY_ENTRY_TABLE_SQL}),
p AS (
  SELECT target,
         [substr(hex(name), 2 * i + 1, 2) FOR i IN range(0, octet_length(name)::BIGINT)] AS pairs
  FROM e WHERE type = 'file'
),
d AS (
  SELECT target, pairs,
         CASE WHEN list_position(pairs, '2E') IS NULL THEN NULL
              ELSE len(pairs) - list_position(list_reverse(pairs), '2E') + 1 END AS last_dot
  FROM p
)
SELECT CASE WHEN last_dot > 1 AND last_dot < len(pairs)
            THEN unhex(array_to_string(list_transform(pairs[last_dot + 1:],
                   lambda x: CASE WHEN x >= '41' AND x <= '5A'
                             THEN (CASE WHEN x < '50' THEN '6' ELSE '7' END) || substr(x, 2, 1)
                             ELSE x END), ''))
            ELSE ''::BLOB END AS extension,
       count(*) AS entries, count(DISTINCT target) AS distinct_contents
FROM d GROUP BY 1"""

COMMITS_PER_MONTH_SQL = f"""
SELECT strftime({instant('committer_date')}, '%Y-%m') AS month, count(*) AS revisions
FROM {kept('revision_log')} GROUP BY 1"""

TIMEZONE_OFFSET_DISTRIBUTION_SQL = f"""
SELECT {offset_minutes('committer_date')} AS "offset", count(*) AS revisions
FROM {kept('revision_log')} WHERE committer_date IS NOT NULL GROUP BY 1"""

MERGE_COMMIT_SHARE_SQL = f"""
SELECT type, count(*) AS revisions,
       count(*) FILTER (WHERE len(parents) = 0) AS roots,
       count(*) FILTER (WHERE len(parents) >= 2) AS merges,
       count(*) FILTER (WHERE len(parents) >= 3) AS octopus
FROM {kept('revision_log')} GROUP BY type"""

TOP_COMMITTERS_SQL = f"""
WITH a AS (
  SELECT unhex(sha256(CASE WHEN octet_length(author.fullname) > 32000
                           THEN author.fullname[1:32000] ELSE author.fullname END)) AS author
  FROM {kept('revision_log')} WHERE author IS NOT NULL AND author.fullname IS NOT NULL
), c AS (SELECT author, count(*) AS revisions FROM a GROUP BY author)
SELECT row_number() OVER (ORDER BY revisions DESC, author)::INT AS rank, author, revisions
FROM c ORDER BY revisions DESC, author LIMIT 20"""

CONTENT_REUSE_TOP_SQL = f"""
WITH e AS ({DIRECTORY_ENTRY_TABLE_SQL}),
c AS (SELECT target, count(DISTINCT directory_id) AS directories FROM e WHERE type = 'file' GROUP BY target)
SELECT row_number() OVER (ORDER BY directories DESC, target)::INT AS rank, target AS sha1_git, directories
FROM c ORDER BY directories DESC, target LIMIT 20"""

CONTENT_STATUS_SUMMARY_SQL = f"""
SELECT 'content' AS source, status, NULL::VARCHAR AS reason, count(*) AS files,
       coalesce(sum(length), 0)::BIGINT AS total_length
FROM {kept('content_log')} GROUP BY status
UNION ALL
SELECT 'skipped_content', status, reason, count(*), coalesce(sum(length), 0)::BIGINT
FROM {kept('skipped_content_log')} GROUP BY status, reason"""

MASKED_OBJECT_COUNTS_SQL = f"""
WITH ids AS (
  SELECT 'swh:1:ori:' || sha1(url) AS id FROM {kept('origin_log')}
  UNION SELECT 'swh:1:snp:' || lower(hex(id)) FROM {kept('snapshot_log')}
  UNION SELECT 'swh:1:rel:' || lower(hex(id)) FROM {kept('release_log')}
  UNION SELECT 'swh:1:rev:' || lower(hex(id)) FROM {kept('revision_log')}
  UNION SELECT 'swh:1:dir:' || lower(hex(id)) FROM {kept('directory_log')}
  UNION SELECT 'swh:1:cnt:' || lower(hex(sha1_git)) FROM {kept('content_log')}
  UNION SELECT 'swh:1:cnt:' || lower(hex(sha1_git)) FROM {kept('skipped_content_log')}
)
SELECT split_part(object_id, ':', 3) AS type, state,
       count(*) FILTER (WHERE object_id IN (SELECT id FROM ids WHERE id IS NOT NULL)) AS present,
       count(*) FILTER (WHERE object_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
                        OR object_id IS NULL) AS absent
FROM id_lists WHERE list_name = 'mask' GROUP BY 1, 2"""
