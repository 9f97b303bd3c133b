"""Snapshot branches: alias resolution and pull-request removal.

A branch with target type ``alias`` names another branch of the same
snapshot.  Resolution follows the chain to a non-alias branch.  A chain that
reaches a missing name or a null branch is *dangling*; one that loops is a
*cycle*; both resolve to nulls.

Resolution is a distributed self-join keyed on (snapshot, name) with pointer
doubling: every round each pending alias jumps to where its target pointed
after the previous round, so a chain of length L resolves in about log2(L)
rounds.  A round that resolves nothing leaves only aliases that loop.  Only
alias branches take part in the rounds; plain branches pass through untouched.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.functions.ids import lower_hex, object_id, target_node_type
from dagpress.operators.joins import each_side
from dagpress.session import right_sized

RESOLVED, DANGLING, CYCLE, PENDING = "resolved", "dangling", "cycle", "pending"


def snapshot_branches(snapshots: DataFrame) -> DataFrame:
    """One row per branch (null branches included) with the snapshot message
    identity ``(log_partition, log_offset)`` as the resolution scope."""
    return snapshots.select(
        "log_partition", "log_offset", "msg_key", "id", F.inline("branches")
    )


# Aliases of one snapshot up to which its other branches are checked one by one.
FEW_ALIASES = 64


def alias_targets(snapshots: DataFrame) -> DataFrame:
    """The rows of :func:`snapshot_branches` that an alias of the same snapshot may point to.

    Most snapshots have one alias and many branches, so this leaves out nearly all rows
    before anything is exchanged.  Snapshots with many aliases keep all theirs."""
    aliases = F.filter("branches", lambda b: b["target_type"] == "alias")
    pointed = F.transform(aliases, lambda b: F.xxhash64(b["target"]))
    return (
        snapshots.select("log_partition", "log_offset", "msg_key", "id", pointed.alias("_pointed"), "branches")
        .select("log_partition", "log_offset", "msg_key", "id", "_pointed", F.inline("branches"))
        .where((F.size("_pointed") > FEW_ALIASES) | F.array_contains("_pointed", F.xxhash64("name")))
        .drop("_pointed")
    )


def _finals(prefix: str = "") -> list[str]:
    return [f"{prefix}final_name", f"{prefix}final_target", f"{prefix}final_target_type"]


def resolve_aliases(branches: DataFrame, scope: list[str], targets: DataFrame | None = None) -> DataFrame:
    """Add ``final_name``, ``final_target``, ``final_target_type`` and
    ``alias_state`` to every branch row.

    ``branches`` has the ``scope`` columns (which identify one snapshot), plus
    ``name``, ``target`` (binary; for an alias the target branch name) and
    ``target_type``.  ``alias_state`` is null for a null branch, ``direct`` for
    a plain branch, else resolved, dangling or cycle.  ``targets`` has at least those
    branches that aliases point to (default: all).

    The joins are merge joins: a snapshot log compresses so well that Spark takes its
    branches for small enough to send to the driver and every executor.
    """
    spark = branches.sparkSession
    aliases = branches.where(F.col("target_type") == "alias").select(
        *scope, "name", F.col("target").alias("_p")
    )
    lookup = (branches if targets is None else targets).select(
        *scope,
        F.col("name").alias("_p"),
        F.col("target").alias("_t"),
        F.col("target_type").alias("_tt"),
    )
    first = aliases.join(lookup.hint("merge"), [*scope, "_p"], "left")
    state = (
        F.when(F.col("_tt") == "alias", F.lit(PENDING))
        .when(F.col("_tt").isNull(), F.lit(DANGLING))
        .otherwise(F.lit(RESOLVED))
    )
    done = F.col("_tt").isNotNull() & (F.col("_tt") != "alias")
    hops = first.select(
        *scope,
        "name",
        state.alias("state"),
        "_p",
        F.when(done, F.col("_p")).alias("final_name"),
        F.when(done, F.col("_t")).alias("final_target"),
        F.when(done, F.col("_tt")).alias("final_target_type"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    hops = right_sized(hops, hops.count())

    pending = hops.where(F.col("state") == PENDING).count()
    if pending:
        from dagpress.session import checkpoint_dir, durable

        checkpoint_dir(spark)
        while pending:
            nxt = hops.select(
                *scope,
                F.col("name").alias("_p"),
                F.col("state").alias("_s2"),
                F.col("_p").alias("_p2"),
                *[F.col(c).alias(f"_n_{c}") for c in _finals()],
            )
            moved = hops.where(F.col("state") == PENDING).drop(*_finals()).join(
                nxt.hint("merge"), [*scope, "_p"], "left"
            )
            moved = moved.select(
                *scope,
                "name",
                F.coalesce(F.col("_s2"), F.lit(DANGLING)).alias("state"),
                F.when(F.col("_s2") == PENDING, F.col("_p2")).otherwise(F.col("_p")).alias("_p"),
                *[
                    F.when(F.col("_s2") == RESOLVED, F.col(f"_n_{c}")).alias(c)
                    for c in _finals()
                ],
            )
            hops = hops.where(F.col("state") != PENDING).unionByName(moved).transform(durable)
            still = hops.where(F.col("state") == PENDING).count()
            if still >= pending:
                hops = hops.withColumn(
                    "state",
                    F.when(F.col("state") == PENDING, F.lit(CYCLE)).otherwise(F.col("state")),
                )
                break
            pending = still

    resolved_aliases = branches.where(F.col("target_type") == "alias").join(
        hops.select(*scope, "name", F.col("state").alias("alias_state"), *_finals()).hint("merge"),
        [*scope, "name"],
        "left",
    )
    plain = branches.where(
        F.col("target_type").isNull() | (F.col("target_type") != "alias")
    ).select(
        *branches.columns,
        F.when(F.col("target_type").isNotNull(), F.lit("direct")).alias("alias_state"),
        F.when(F.col("target_type").isNotNull(), F.col("name")).alias("final_name"),
        F.when(F.col("target_type").isNotNull(), F.col("target")).alias("final_target"),
        F.col("target_type").alias("final_target_type"),
    )
    return plain.unionByName(resolved_aliases)


def is_pull_request(final_name: str = "final_name"):
    """Final name under ``refs/`` but not ``refs/heads`` nor ``refs/tags``
    (prefix test without trailing slash, so ``refs/headsup`` is kept)."""
    n = F.col(final_name).cast("string")
    return F.coalesce(
        n.startswith("refs/") & ~n.startswith("refs/heads") & ~n.startswith("refs/tags"),
        F.lit(False),
    )


def remove_pull_requests(resolved: DataFrame) -> DataFrame:
    """Drop branches whose alias-resolved name is a pull or merge request or
    another ref outside heads and tags.  Null, dangling and looping branches
    stay; snapshot ids are unchanged."""
    return resolved.where(~is_pull_request())


def snapshot_edges(resolved: DataFrame, snapshot_hex: str = "_snp_hex") -> DataFrame:
    """``snp ->`` resolved target, labelled with the branch's own name."""
    dst_type = target_node_type("final_target_type")
    return resolved.select(
        object_id("snp", F.col(snapshot_hex)).alias("src"),
        object_id(dst_type, lower_hex("final_target")).alias("dst"),
        F.col("name").alias("label"),
        F.lit(None).cast("int").alias("perms"),
        F.col("final_name"),
    ).where(
        F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & (F.octet_length("final_name") > 0)
    ).drop("final_name")


def branch_rejects(resolved: DataFrame) -> DataFrame:
    """Branches the graph cannot represent: null, dangling or looping."""
    reason = (
        F.when(F.col("alias_state").isNull(), F.lit("null branch"))
        .when(F.col("alias_state") == DANGLING, F.lit("dangling alias"))
        .when(F.col("alias_state") == CYCLE, F.lit("alias cycle"))
    )
    return resolved.select(
        F.lit("snapshot").alias("topic"),
        lower_hex("msg_key").alias("object_key"),
        F.col("name").alias("branch_name"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def branch_changes(snapshots: DataFrame, pairs: DataFrame, parents: DataFrame) -> DataFrame:
    """``(old, new, name, change, old_target, new_target)``: branches that differ between the
    snapshots of each distinct pair (old, new).

    A branch is created or deleted when one side lacks it, advanced when both targets are
    revisions and the new one leads to the old one through ``parents`` (src, dst), and
    otherwise rewritten.  Null branches are missing; aliases are left out."""
    from dagpress.operators.traversal import ancestors_among
    from dagpress.session import durable

    branches = snapshots.dropDuplicates(["id"]).select(F.col("id").alias("snapshot"), "branches")
    changed = (
        # Whole snapshots are joined, and never broadcast: their branches take far more room than their files.
        each_side(pairs.distinct(), "snapshot")
        .join(branches.hint("merge"), "snapshot")
        .select("old", "new", "before", F.inline("branches"))
        .where(F.col("target").isNotNull() & (F.col("target_type") != "alias"))
        .select("old", "new", "before", "name", F.struct("target", "target_type").alias("to"))
        .groupBy("old", "new", "name")
        .agg(F.max(F.when(F.col("before"), F.col("to"))).alias("a"), F.max(F.when(~F.col("before"), F.col("to"))).alias("b"))
        .where(~F.col("a").eqNullSafe(F.col("b")))
        .transform(durable)
    )
    moved = changed.where("a.target_type = 'revision' and b.target_type = 'revision'")
    advanced = ancestors_among(parents, moved.select(F.col("b.target").alias("new"), F.col("a.target").alias("old")))
    advanced = advanced.select(F.struct("old", "new").alias("move"), F.lit(True).alias("advanced"))
    both_revisions = (F.col("a.target_type") == "revision") & (F.col("b.target_type") == "revision")
    move = F.when(both_revisions, F.struct(F.col("a.target").alias("old"), F.col("b.target").alias("new")))
    change = (
        F.when(F.col("a").isNull(), "created")
        .when(F.col("b").isNull(), "deleted")
        .when(F.col("advanced"), "advanced")
        .otherwise("rewritten")
    )
    return changed.withColumn("move", move).join(advanced, "move", "left").select(
        "old", "new", "name", change.alias("change"), F.col("a.target").alias("old_target"), F.col("b.target").alias("new_target")
    )
