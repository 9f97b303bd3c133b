"""Fixed schemas: journal logs on the way in, published tables on the way out.

Nothing is inferred.  Logs are read with these DDL schemas and every published
table is projected to exactly its output schema before it is written.
"""

from __future__ import annotations

PERSON = "struct<fullname: binary, name: binary, email: binary>"
VDATE = (
    "struct<timestamp: struct<seconds: bigint, microseconds: int>, "
    "offset_bytes: binary, offset: int, negative_utc: boolean>"
)
LOG_COLUMNS = "msg_key binary, log_partition int, log_offset bigint"

# Journal topics, in export order (statuses down to contents), with the log
# table that carries each topic's messages.
TOPIC_LOGS = {
    "origin": "origin_log",
    "origin_visit": "visit_log",
    "origin_visit_status": "visit_status_log",
    "snapshot": "snapshot_log",
    "release": "release_log",
    "revision": "revision_log",
    "directory": "directory_log",
    "content": "content_log",
    "skipped_content": "skipped_content_log",
}

LOG_SCHEMAS = {
    "origin_log": f"{LOG_COLUMNS}, url string",
    "visit_log": f"{LOG_COLUMNS}, origin string, visit bigint, date timestamp, type string",
    "visit_status_log": (
        f"{LOG_COLUMNS}, origin string, visit bigint, date timestamp, status string, "
        "snapshot binary, type string"
    ),
    "snapshot_log": (
        f"{LOG_COLUMNS}, id binary, "
        "branches array<struct<name: binary, target: binary, target_type: string>>"
    ),
    "revision_log": (
        f"{LOG_COLUMNS}, id binary, message binary, author {PERSON}, committer {PERSON}, "
        f"date {VDATE}, committer_date {VDATE}, directory binary, type string, "
        "parents array<binary>, extra_headers array<struct<key: binary, value: binary>>, "
        "raw_manifest binary"
    ),
    "release_log": (
        f"{LOG_COLUMNS}, id binary, name binary, message binary, target binary, "
        f"target_type string, author {PERSON}, date {VDATE}, raw_manifest binary"
    ),
    "directory_log": (
        f"{LOG_COLUMNS}, id binary, "
        "entries array<struct<name: binary, type: string, target: binary, perms: int>>, "
        "raw_manifest binary"
    ),
    "content_log": (
        f"{LOG_COLUMNS}, sha1 binary, sha1_git binary, sha256 binary, blake2s256 binary, "
        "length bigint, status string"
    ),
    "skipped_content_log": (
        f"{LOG_COLUMNS}, sha1 binary, sha1_git binary, sha256 binary, blake2s256 binary, "
        "length bigint, status string, reason string"
    ),
    "blob_store": "sha1 binary, data binary",
    "id_lists": "list_name string, object_id string, state string",
    "committed_offsets": "topic string, log_partition int, committed bigint",
}

# Published relational tables, in file column order.
TABLE_SCHEMAS = {
    "origin": "id string, url string",
    "origin_visit": "origin string, visit bigint, date timestamp, type string",
    "origin_visit_status": (
        "origin string, visit bigint, date timestamp, status string, snapshot string, type string"
    ),
    "snapshot": "id string",
    "snapshot_branch": "snapshot_id string, name binary, target string, target_type string",
    "release": (
        "id string, name binary, message binary, target string, target_type string, "
        "author binary, date timestamp, date_offset smallint, date_raw_offset_bytes binary, "
        "raw_manifest binary"
    ),
    "revision": (
        "id string, message binary, author binary, date timestamp, date_offset smallint, "
        "date_raw_offset_bytes binary, committer binary, committer_date timestamp, "
        "committer_offset smallint, committer_date_raw_offset_bytes binary, directory string, "
        "type string, raw_manifest binary"
    ),
    "revision_history": "id string, parent_id string, parent_rank int",
    "revision_extra_headers": "id string, key binary, value binary",
    "directory": "id string, raw_manifest binary",
    "directory_entry": "directory_id string, name binary, type string, target string, perms int",
    "content": (
        "sha1 string, sha1_git string, sha256 string, blake2s256 string, length bigint, "
        "status string, data binary"
    ),
    "skipped_content": (
        "sha1 string, sha1_git string, sha256 string, blake2s256 string, length bigint, "
        "status string, reason string"
    ),
}

PERSON_TABLE_SCHEMA = "fullname binary, sha256_fullname binary"

# Which published tables each object type produces; the first one is the main
# table, the others are relation tables whose rows belong to one main row.
TYPE_TABLES = {
    "origin": ["origin"],
    "origin_visit": ["origin_visit"],
    "origin_visit_status": ["origin_visit_status"],
    "snapshot": ["snapshot", "snapshot_branch"],
    "release": ["release"],
    "revision": ["revision", "revision_history", "revision_extra_headers"],
    "directory": ["directory", "directory_entry"],
    "content": ["content"],
    "skipped_content": ["skipped_content"],
}

MAIN_TABLES = [tables[0] for tables in TYPE_TABLES.values()]
RELATION_TABLES = [t for tables in TYPE_TABLES.values() for t in tables[1:]]

# Columns carrying a Bloom filter in the published ORC files: the access paths
# for membership tests, visits of an origin, children of an object and
# one-hop reverse lookups.
BLOOM_FILTER_COLUMNS = {
    "origin": ["url"],
    "origin_visit": ["origin"],
    "origin_visit_status": ["origin"],
    "snapshot": ["id"],
    "snapshot_branch": ["snapshot_id", "target"],
    "release": ["id", "target", "author"],
    "revision": ["id", "author", "committer", "directory"],
    "revision_history": ["id", "parent_id"],
    "revision_extra_headers": [],
    "directory": ["id"],
    "directory_entry": ["directory_id", "target"],
    "content": ["sha1", "sha1_git", "sha256"],
    "skipped_content": ["sha1", "sha1_git", "sha256"],
}

# Three-letter node types of persistent identifiers, by object type name.
NODE_TYPES = {
    "origin": "ori",
    "snapshot": "snp",
    "release": "rel",
    "revision": "rev",
    "directory": "dir",
    "content": "cnt",
}
