"""The whole export: counts equal the table jobs on masked objects, a rerun
changes nothing, approximate reports stay within their bounds."""

from __future__ import annotations

import json
import os

import pytest

from pyspark.sql import functions as F

from dagpress.operators import tables as T
from dagpress.plans import reports
from dagpress.plans.archive import Archive
from dagpress.plans.export import export_dataset, output_counts
from dagpress.plans.graph import published_tables
from dagpress.schemas import TABLE_SCHEMAS
from dagpress.sources.dataset import read_dataset, register_dataset


def test_export_counts_rerun_and_registration(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    root = os.path.join(scratch_dir, "export")
    manifest = export_dataset(spark, data_dir, root)
    counts = {r.output: r.row_count for r in output_counts(spark, root).collect()}
    masked = published_tables(Archive(spark, data_dir, masked=True))
    for name in TABLE_SCHEMAS:
        assert counts[name] == masked[name].count(), name
    archive = Archive(spark, data_dir, masked=True)
    assert counts["edges"] == archive.edges.count()
    assert counts["nodes"] == archive.node_ids().count()
    assert set(manifest["exported_now"]) == set(manifest["object_types"])

    again = export_dataset(spark, data_dir, root)
    assert again["exported_now"] == []
    assert {r.output: r.row_count for r in output_counts(spark, root).collect()} == counts
    written = spark.read.text(os.path.join(root, "meta", "export.json")).first()[0]
    assert json.loads(written)["object_types"] == manifest["object_types"]

    views = read_dataset(spark, root)
    assert {n: views[n].count() for n in TABLE_SCHEMAS} == {n: counts[n] for n in TABLE_SCHEMAS}
    register_dataset(spark, "export_test", root)
    register_dataset(spark, "export_test", root, replace=True)
    assert spark.table("export_test.revision").count() == counts["revision"]


def test_no_clear_names_in_privileged_export(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    root = os.path.join(scratch_dir, "public")
    sensitive = os.path.join(scratch_dir, "sensitive")
    export_dataset(spark, data_dir, root, types=["revision", "release"], formats=("orc",),
                   privileged=True, sensitive_root=sensitive)
    revisions = spark.read.orc(os.path.join(root, "orc", "revision"))
    lengths = revisions.where(F.col("author").isNotNull()).select(F.octet_length("author")).distinct()
    assert [r[0] for r in lengths.collect()] == [32]
    people = spark.read.orc(os.path.join(sensitive, "orc", "person"))
    hashed = revisions.select(F.col("author").alias("sha256_fullname")).where(F.col("sha256_fullname").isNotNull())
    assert hashed.join(people, "sha256_fullname", "left_anti").count() == 0


def test_approximate_reports_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    entries = Archive(spark, data_dir).entries()
    exact = entries.select("name").distinct().count()
    estimate = reports.approx_distinct_file_names(spark, data_dir).first().estimate
    assert abs(estimate - exact) <= 0.05 * exact

    n = entries.count()
    counts = {bytes(r.name): r["count"] for r in entries.groupBy("name").count().collect()}
    heavy = {bytes(r.name): r.entries for r in reports.approx_top_file_names(spark, data_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in heavy.items())

    lengths = sorted(
        r.length for r in Archive(spark, data_dir).kept("content", ["status", "length"])
        .where(F.col("status") == "visible").collect()
    )
    for row in reports.content_length_quantiles(spark, data_dir).collect():
        lo, hi = (row.q - 0.01) * len(lengths), (row.q + 0.01) * len(lengths)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == row.length]
        assert any(lo <= r <= hi for r in ranks), row

    revs = Archive(spark, data_dir).kept("revision", ["author", "date"])
    from dagpress.functions.dates import instant

    truth = {
        r.year: r.n
        for r in revs.where(F.col("date").isNotNull() & F.col("author.fullname").isNotNull())
        .groupBy(F.year(instant("date")).alias("year"))
        .agg(F.countDistinct("author.fullname").alias("n"))
        .collect()
    }
    for r in reports.approx_distinct_authors_per_year(spark, data_dir).collect():
        assert abs(r.estimate - truth[r.year]) <= 0.05 * truth[r.year]


def test_table_projection_carries_columns(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    revisions = Archive(spark, data_dir).kept("revision").withColumn("shard", F.lit("s"))
    rows = T.revision_history_table(revisions, ("shard",))
    assert rows.columns[-1] == "shard"


def test_lookups_reach_the_orc_scan(spark, data_root, scratch_dir):
    from dagpress.sources.dataset import children_of, lookup

    data_dir = os.path.join(data_root, "odd")
    root = os.path.join(scratch_dir, "export")
    export_dataset(spark, data_dir, root, types=["origin_visit", "snapshot", "revision", "directory"], formats=("orc",))
    some = spark.read.orc(os.path.join(root, "orc", "revision")).select("id").first().id
    found = lookup(spark, root, "revision", "id", [some])
    plan = found._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert some in pushed, plan
    assert found.count() >= 1
    kinds = {r.kind for r in children_of(spark, root, [some]).collect()}
    assert "dir" in kinds


def test_rejects_written_apart(spark, data_root, scratch_dir):
    from dagpress.plans import cleaning

    data_dir = os.path.join(data_root, "odd")
    root = os.path.join(scratch_dir, "public")
    rejects = os.path.join(scratch_dir, "rejects")
    export_dataset(spark, data_dir, root, types=["origin_visit_status", "snapshot", "release"],
                   masked=False, rejects_root=rejects)
    got = spark.read.parquet(rejects + "/*").select("topic", "object_key", "branch_name", "reason")
    want = cleaning.split_rejects(spark, data_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_rerun_with_other_options_is_refused(spark, data_root, scratch_dir):
    data_dir, root = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "guarded")
    options = {"types": ["release"], "formats": ("orc",)}
    first = export_dataset(spark, data_dir, root, **options)
    again = export_dataset(spark, data_dir, root, **options)
    assert again["offsets"] == first["offsets"] and again["exported_now"] == []
    for other in ({"privileged": True}, {"masked": False}, {"exporters": {"own": {"release": lambda df: df}}}):
        with pytest.raises(ValueError, match=next(iter(other))):
            export_dataset(spark, data_dir, root, **options, **other)
    with pytest.raises(ValueError, match="source"):
        export_dataset(spark, os.path.join(data_root, "odd"), root, **options)


def _final_branches(branches):
    """(name, target, target_type) that each branch leads to, None where it leads nowhere."""
    by_name = {b.name: b for b in branches}
    found = {}
    for branch in branches:
        at, seen = branch, set()
        while at is not None and at.target_type == "alias" and at.name not in seen:
            seen.add(at.name)
            at = by_name.get(at.target)
        found[branch.name] = None if at is None or at.target_type in (None, "alias") else at
    return found


def test_pull_requests_leave_table_and_graph_and_children_follow_aliases(spark, data_root, scratch_dir):
    from dagpress.sources.dataset import children_of

    data_dir = os.path.join(data_root, "odd")
    snapshots = Archive(spark, data_dir, masked=True).kept("snapshot", ["id", "branches"]).collect()
    refs = (b"refs/heads", b"refs/tags")
    kept, aliased = set(), None
    for row in snapshots:
        final = _final_branches(row.branches or [])
        for branch in row.branches or []:
            end = final[branch.name]
            pull = end is not None and end.name.startswith(b"refs/") and not end.name.startswith(refs)
            if branch.target_type is not None and not pull:
                kept.add((row.id.hex(), bytes(branch.name)))
            if branch.target_type == "alias" and end is not None and not pull:
                aliased = row
    root = os.path.join(scratch_dir, "export")
    export_dataset(spark, data_dir, root, types=["snapshot", "release", "revision", "directory"], drop_pull_requests=True)
    table = spark.read.orc(os.path.join(root, "orc", "snapshot_branch"))
    assert {(r.snapshot_id, bytes(r.name)) for r in table.collect()} == kept

    labels = {bytes(b.name) for b in aliased.branches}
    ends = _final_branches(aliased.branches)
    wanted = {
        bytes(ends[n].target).hex() for n in labels if ends[n] is not None and (aliased.id.hex(), n) in kept
    }
    assert {r.child for r in children_of(spark, root, [aliased.id.hex()]).collect()} == wanted

    release = spark.read.orc(os.path.join(root, "orc", "release")).where("target is not null").first()
    assert [(r.child, r.kind) for r in children_of(spark, root, [release.id]).distinct().collect()] == [
        (release.target, release.target_type)
    ]


def test_valid_directories_without_their_entries(spark, data_root):
    archive = Archive(spark, os.path.join(data_root, "odd"))
    assert archive.valid_directories(["id"]).count() == archive.valid_directories().count()
