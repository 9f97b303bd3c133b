"""Hand-built rows for the behaviours the data may not exercise.

All names, people and hashes below are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from dagpress import session
from dagpress.functions import dates as D
from dagpress.functions.text import display_utf8, file_extension
from dagpress.operators import graph as G
from dagpress.operators.branches import (
    FEW_ALIASES,
    alias_targets,
    remove_pull_requests,
    resolve_aliases,
    snapshot_branches,
    snapshot_edges,
)
from dagpress.operators.directories import directory_entries, drop_invalid_directories
from dagpress.operators.ordering import rank_in_order
from dagpress.operators.privacy import FULLNAME_LIMIT, person_table, truncate_person
from dagpress.sinks.compact import FILE_BYTES, compact_orc, file_count
from dagpress.sources.journal import keep_first, plan_cut

VDATE = (
    "struct<timestamp: struct<seconds: bigint, microseconds: int>, offset_bytes: binary, "
    "offset: int, negative_utc: boolean>"
)


def h(tag: str) -> bytes:
    return hashlib.sha1(tag.encode()).digest()


def test_date_normalisation(spark):
    rows = [
        (((1, 0), b"+0100", None, None),),
        (((1, 0), b"+0100", 120, None),),
        (((1, 0), None, 120, None),),
        (((1, 0), None, 0, True),),
        (((1, 0), None, -90, False),),
        (((1, 0), b"+051800", None, None),),
        (((1, 0), b"+02:00", None, None),),
        (((2**62, 5), b"-0330", None, None),),
        (None,),
    ]
    df = spark.createDataFrame(rows, f"d {VDATE}")
    out = df.select(*D.date_columns("d", "x")).collect()
    got = [(r.x_offset, None if r.x_raw_offset_bytes is None else bytes(r.x_raw_offset_bytes)) for r in out]
    assert got == [
        (60, b"+0100"), (60, b"+0100"), (120, b"+0200"), (0, b"-0000"), (-90, b"-0130"),
        (0, b"+051800"), (0, b"+02:00"), (-210, b"-0330"), (None, None),
    ]
    assert out[7].x.year == 1970 and out[7].x.timestamp() == 0
    assert out[8].x is None


def test_only_out_of_range_dates_reset(spark):
    df = spark.createDataFrame(
        [(((-62135596801, 0), None, 0, None),), (((253402300799, 0), None, 0, None),)], f"d {VDATE}"
    )
    flags = [r[0] for r in df.select(D.overflowing("d")).collect()]
    assert flags == [True, False]


def _branches(spark, rows):
    return spark.createDataFrame(
        [(1, name, target, ttype) for name, target, ttype in rows],
        "sid int, name binary, target binary, target_type string",
    )


def test_alias_chains_cycles_and_dangling(spark):
    rev = h("rev1")
    rows = [
        (b"refs/heads/main", rev, "revision"),
        (b"a1", b"refs/heads/main", "alias"),
        (b"a2", b"a1", "alias"),
        (b"a3", b"a2", "alias"),
        (b"dangling", b"nowhere", "alias"),
        (b"to-null", b"null", "alias"),
        (b"null", None, None),
        (b"c1", b"c2", "alias"),
        (b"c2", b"c1", "alias"),
        (b"tail", b"c1", "alias"),
    ]
    resolved = resolve_aliases(_branches(spark, rows), ["sid"])
    state = {bytes(r.name): (r.alias_state, r.final_target) for r in resolved.collect()}
    for name in (b"a1", b"a2", b"a3"):
        assert state[name] == ("resolved", rev)
    assert state[b"dangling"][0] == "dangling" and state[b"to-null"][0] == "dangling"
    assert {state[n][0] for n in (b"c1", b"c2", b"tail")} == {"cycle"}
    assert state[b"null"] == (None, None)
    edges = snapshot_edges(resolved.withColumn("_h", F.lit("00" * 20)), "_h").collect()
    assert len(edges) == 4
    assert {e.dst for e in edges} == {"swh:1:rev:" + rev.hex()}


def test_branches_are_never_broadcast(spark):
    rows = [(b"main", h("rev1"), "revision"), (b"HEAD", b"main", "alias")]
    resolved = resolve_aliases(_branches(spark, rows), ["sid"])
    assert "Broadcast" not in resolved._jdf.queryExecution().toString()


def test_alias_targets_hold_all_that_aliases_need(spark):
    plain = [(b"b%d" % i, h(f"rev{i}"), "revision") for i in range(2 * FEW_ALIASES)]
    few = [*plain, (b"HEAD", b"b7", "alias"), (b"next", b"HEAD", "alias"), (b"lost", b"none", "alias"), (b"null", None, None)]
    many = [*plain, *((b"a%d" % i, b"b%d" % i, "alias") for i in range(FEW_ALIASES + 1))]
    snapshots = spark.createDataFrame(
        [(0, 1, b"k1", h("s1"), few), (0, 2, b"k2", h("s2"), many), (0, 3, b"k3", h("s3"), [])],
        "log_partition int, log_offset bigint, msg_key binary, id binary, "
        "branches array<struct<name: binary, target: binary, target_type: string>>",
    )
    branches, targets, scope = snapshot_branches(snapshots), alias_targets(snapshots), ["log_partition", "log_offset"]
    assert sorted(bytes(r.name) for r in targets.where("log_offset = 1").collect()) == [b"HEAD", b"b7"]
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    assert rows(resolve_aliases(branches, scope, targets)) == rows(resolve_aliases(branches, scope))


def test_pull_request_removal(spark):
    rev = h("rev1")
    rows = [
        (b"refs/heads/main", rev, "revision"),
        (b"refs/pull/1", rev, "revision"),
        (b"refs/merge-requests/2", rev, "revision"),
        (b"refs/tags/v1", rev, "revision"),
        (b"refs/patch/3", rev, "revision"),
        (b"refs/headsup", rev, "revision"),
        (b"HEAD", b"refs/pull/1", "alias"),
    ]
    kept = remove_pull_requests(resolve_aliases(_branches(spark, rows), ["sid"]))
    assert sorted(bytes(r.name) for r in kept.collect()) == [
        b"refs/heads/main", b"refs/headsup", b"refs/tags/v1",
    ]


def _dirs(spark, entries_by_dir):
    rows = [(i, i, h(f"dir{i}"), entries) for i, entries in enumerate(entries_by_dir)]
    return spark.createDataFrame(
        rows,
        "log_partition int, log_offset bigint, id binary, "
        "entries array<struct<name: binary, type: string, target: binary, perms: int>>",
    )


def test_directory_repair(spark):
    t1, t2 = h("c1"), h("c2")
    dirs = _dirs(
        spark,
        [
            [(b"a/b", "file", t1, 33188)],
            [(b"x", "file", t1, 33188), (b"x", "file", t1, 33188), (b"x", "file", t2, 33188)],
            [],
        ],
    )
    valid = drop_invalid_directories(dirs)
    assert valid.count() == 2
    names = sorted(bytes(r.name) for r in directory_entries(valid).collect())
    assert names == [b"x", b"x_" + t2.hex().encode()]


def test_directory_edge_permissions(spark):
    dirs = _dirs(spark, [[(b"f", "file", h("c"), 420), (b"d", "dir", h("d"), 493), (b"s", "rev", h("r"), 57344)]])
    edges = G.directory_edges(directory_entries(dirs)).collect()
    assert sorted((e.dst[6:9], e.perms) for e in edges) == [("cnt", 420), ("dir", 493), ("rev", 57344)]


def test_full_names_cut_at_limit(spark):
    long_name = b"x" * (FULLNAME_LIMIT + 1)
    exact = b"y" * FULLNAME_LIMIT
    people = spark.createDataFrame(
        [((long_name, b"n", b"e"),), ((exact, b"n", b"e"),), (None,)],
        "p struct<fullname: binary, name: binary, email: binary>",
    )
    out = people.select(truncate_person("p").alias("q")).collect()
    assert len(out[0].q.fullname) == FULLNAME_LIMIT and out[0].q.name is None
    assert bytes(out[1].q.fullname) == exact and bytes(out[1].q.name) == b"n"
    assert out[2].q is None


def test_person_table_hashes_cut_names(spark):
    name = b"Z" * (FULLNAME_LIMIT + 4)
    revisions = spark.createDataFrame(
        [(h("r1"), (name, None, None), None)],
        "id binary, author struct<fullname: binary, name: binary, email: binary>, "
        "committer struct<fullname: binary, name: binary, email: binary>",
    )
    releases = spark.createDataFrame([], "id binary, author struct<fullname: binary, name: binary, email: binary>")
    rows = person_table(revisions, releases).collect()
    assert len(rows) == 1
    assert bytes(rows[0].sha256_fullname) == hashlib.sha256(name[:FULLNAME_LIMIT]).digest()


def test_names_shown_with_question_marks(spark):
    df = spark.createDataFrame([(b"caf\xe9",), ("é".encode(),)], "n binary")
    assert [r[0] for r in df.select(display_utf8("n")).collect()] == ["caf?", "é"]


def test_file_extensions(spark):
    names = [b"README", b".bashrc", b"x.", b"a.TXT", b"b.tar.GZ", b"c.\xc9X"]
    df = spark.createDataFrame([(n,) for n in names], "n binary")
    got = [bytes(r[0]) for r in df.select(file_extension("n")).collect()]
    assert got == [b"", b"", b"", b"txt", b"gz", b"\xc9x"]


def test_first_message_wins(spark):
    log = spark.createDataFrame(
        [(b"k", 0, 5, "second"), (b"k", 0, 2, "first"), (b"j", 1, 9, "only")],
        "msg_key binary, log_partition int, log_offset bigint, v string",
    )
    got = {bytes(r.msg_key): r.v for r in keep_first(log, ["v"]).collect()}
    assert got == {b"k": "first", b"j": "only"}
    assert keep_first(keep_first(log, ["v"]), ["v"]).count() == 2


def test_cut_margin_and_late_arrivals(spark):
    msgs = spark.createDataFrame(
        [("revision", 0, o) for o in range(90, 120)], "topic string, log_partition int, log_offset bigint"
    )
    committed = spark.createDataFrame([("revision", 0, 100)], "topic string, log_partition int, committed bigint")
    assert plan_cut(msgs, committed, 0.95).first().lo == 95
    assert plan_cut(msgs, committed, 0.0).first().lo == 0
    cut = plan_cut(msgs, committed).first()
    assert (cut.lo, cut.hi) == (100, 120)
    with pytest.raises(ValueError):
        plan_cut(msgs, committed, 1.5)


def test_rank_in_order_matches_sorting(spark):
    values = [f"swh:1:cnt:{hashlib.sha1(str(i).encode()).hexdigest()}" for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "node_id string").repartition(7)
    got = {r.node_id: r.pos for r in rank_in_order(df, "node_id").collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


def test_compaction_refuses_mixed_schemas(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed")
    spark.createDataFrame([(1,)], "a int").write.orc(folder + "/p1")
    spark.createDataFrame([("x",)], "a string").write.orc(folder + "/p2")
    with pytest.raises(ValueError):
        compact_orc(spark, folder, os.path.join(scratch_dir, "out"), 1)
    assert not os.path.exists(os.path.join(scratch_dir, "out"))


def test_messages_of_all_topics_are_decoded(spark):
    from dagpress.schemas import TOPIC_LOGS
    from dagpress.sources.payloads import decode_journal

    # Made-up payloads, one per topic and one of a topic without a schema.
    values = {t: '{"id": "AQI=", "raw_manifest": "Aw=="}' for t in TOPIC_LOGS} | {
        "origin": '{"url": "http://a/"}', "origin_visit": '{"visit": 2, "date": 1500000}',
        "content": '{"length": 7}', "skipped_content": '{"reason": "large"}', "other": "{}",
    }
    rows = [(t, 3, i, bytearray(b"k"), bytearray(v.encode())) for i, (t, v) in enumerate(values.items())]
    raw = spark.createDataFrame(rows, "topic string, log_partition int, log_offset long, msg_key binary, value binary")
    found = {r.topic: r for r in decode_journal(raw).collect()}
    assert [(t, found[t].log_partition, found[t].log_offset, bytes(found[t].msg_key)) for t in values] == [
        (t, 3, i, b"k") for i, t in enumerate(values)
    ]
    for topic, row in found.items():
        assert [t for t in TOPIC_LOGS if row[t] is not None] == [t for t in TOPIC_LOGS if t == topic]
    assert found["origin"].origin.url == "http://a/" and found["content"].content.length == 7
    assert found["origin_visit"].origin_visit.date.microsecond == 500000
    assert bytes(found["snapshot"].snapshot.id) == b"\x01\x02" and found["skipped_content"].skipped_content.reason == "large"


def test_compacted_files_follow_the_size_of_the_table(spark, scratch_dir, monkeypatch):
    from dagpress.session import list_files
    from dagpress.sinks import compact

    folder, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    spark.range(20_000).selectExpr("sha2(string(id), 256) AS id").repartition(8).write.orc(folder)
    size = sum(os.path.getsize(f.removeprefix("file:")) for f in list_files(spark, folder))
    monkeypatch.setattr(compact.file_count, "__defaults__", (size // 3 + 1,))
    compact_orc(spark, folder, out)
    assert len(list_files(spark, out, ".orc")) == 3 and spark.read.orc(out).distinct().count() == 20_000


def test_wide_rows_keep_more_partitions(spark, monkeypatch):
    wide = spark.range(0, 80, 1, 8).select(F.repeat(F.col("id").cast("string"), 10_000).alias("text")).persist()
    rows = wide.count()
    assert session.right_sized(wide, rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 400_000)
    assert 2 <= session.right_sized(wide, rows).rdd.getNumPartitions() <= 8
    wide.unpersist()


def test_tables_are_compacted_by_size(spark, scratch_dir):
    """A file, and so the task that writes it, holds a bounded part of the table."""
    spark.range(0, 100_000, 1, 4).write.orc(f"{scratch_dir}/many")
    size = sum(os.path.getsize(f"{scratch_dir}/many/{f}") for f in os.listdir(f"{scratch_dir}/many") if f.endswith(".orc"))
    assert file_count(spark, f"{scratch_dir}/many") == 1
    assert file_count(spark, f"{scratch_dir}/many", size // 3) >= 3
    assert FILE_BYTES <= 128 * 1024 * 1024
