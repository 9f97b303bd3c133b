"""Graph traversals as iterative DataFrame jobs.

Every loop keeps its state in reliably checkpointed DataFrames (so lineage
stays short and a lost executor only recomputes one round), and reuses an
adjacency table hash-partitioned by source, so a round shuffles only its
frontier.  Loops stop on convergence; none caps its result.

Sides that grow with the graph are joined by merging, never sent to the driver: Spark
judges a checkpoint by the compressed logs it came from, which are many times smaller.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dagpress.functions.ids import id_type
from dagpress.operators.spread import condense, spread_minimum
from dagpress.session import ROWS_PER_PARTITION, checkpoint_dir, durable


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


_ADAPTIVE = "spark.sql.adaptive.enabled"
_PIN_LOCK = threading.Lock()




def pinned_checkpoint(
    df: DataFrame, *keys: str, dedup: list[str] | None = None, partitions: int | None = None
) -> DataFrame:
    return _pin(df, keys, dedup, partitions)[0]


def width(df: DataFrame) -> int:
    """Partition count of a pinned table (pieces joined with it share it)."""
    return df.rdd.getNumPartitions()


def _pin(df: DataFrame, keys, dedup=None, partitions: int | None = None) -> tuple[DataFrame, int | None]:
    """Checkpoint ``df`` hash-partitioned by ``keys`` so that later joins on
    those keys shuffle only their other side.  Without ``keys`` the existing
    partitioning of ``df`` (for instance a union of such checkpoints) is kept
    as it is, without a shuffle.

    A checkpoint remembers the partitioning of the plan that produced it, but
    under adaptive execution that plan reports an unknown partitioning.  So
    ``df`` is first computed with adaptive execution (persisted, so a lost
    executor recomputes it from lineage), and only the final repartition and
    write are planned without it."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    staged = None
    rows = None
    if keys:
        if dedup:
            df = df.dropDuplicates(dedup)
        staged = df.persist(StorageLevel.MEMORY_AND_DISK)
        rows = staged.count()
        if rows == 0:
            return staged, 0
        if partitions is None:
            partitions = max(1, min(_partitions(staged), -(-rows // ROWS_PER_PARTITION)))
        df = staged.repartition(partitions, *keys)
    with _PIN_LOCK:
        previous = spark.conf.get(_ADAPTIVE)
        spark.conf.set(_ADAPTIVE, "false")
        try:
            pinned = df.checkpoint()
        finally:
            spark.conf.set(_ADAPTIVE, previous)
    if staged is not None:
        staged.unpersist()
    return pinned, rows


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(src, dst)`` pairs, hash-partitioned by ``src`` and
    checkpointed.  The de-duplication reuses that partitioning, and every
    traversal round then shuffles only its frontier, never the edges."""
    pairs = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return pinned_checkpoint(pairs, "src", dedup=["src", "dst"])


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _search(adj: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct ``node_id`` reachable from ``seeds``, seeds included.

    Frontier search: each round joins only the newly reached nodes with the
    adjacency, and the visited set is kept as a union of checkpointed rounds,
    so no round rewrites what earlier rounds found."""
    n = width(adj)
    start = pinned_checkpoint(seeds.select("node_id"), "node_id", dedup=["node_id"], partitions=n)
    found = [start]
    frontier = start
    while True:
        # The frontier is hashed and the partitioned adjacency streamed past
        # it: no shuffle and no sort of the edges.
        step = (
            frontier.hint("shuffle_hash")
            .join(adj, frontier["node_id"] == adj["src"])
            .select(F.col("dst").alias("node_id"))
            .distinct()
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # The step is materialised first: otherwise the optimizer pushes the
        # anti-join below the join, onto the whole adjacency.  The visited
        # pieces share one partitioning, so their union is read partition by
        # partition and only the candidates are shuffled.
        new, rows = _pin(step.join(_union(found).hint("merge"), "node_id", "left_anti"), ["node_id"])
        step.unpersist()
        if rows == 0:
            return _union(found)
        found.append(new)
        frontier = new


def condense_history(adj: DataFrame, seeds: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``adj`` with revisions merged into the only node that leads to them, and which
    went where (see :func:`dagpress.operators.spread.condense`).  Links between other
    objects are neither changed nor shuffled."""
    is_revision = lambda node: id_type(node) == "rev"
    history = is_revision(F.col("src")) | is_revision(F.col("dst"))
    links, members = condense(adj.where(history), seeds, is_revision)
    if members is None:
        return adj, None
    links = pinned_checkpoint(links, "src", partitions=width(adj))
    return _pin(_union([adj.where(~history), links]), [])[0], members


def expand(found: DataFrame, members: DataFrame | None, node: str = "node_id") -> DataFrame:
    """``found`` and a like row for each node merged into one of its nodes."""
    if members is None:
        return found
    inner = found.join(members.select("node", F.col("head").alias(node)).hint("merge"), node)
    return found.unionByName(inner.drop(node).withColumnRenamed("node", node))


def reachable(adj: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct ``node_id`` reachable from ``seeds`` (seeds included) by
    following ``adj`` forward any number of times.

    Commit chains are merged first, so rounds follow the depth of trees and the
    history that several branches share, not the number of commits."""
    condensed, members = condense_history(adj, seeds)
    return expand(_search(condensed, seeds), members)


def referrers(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct ``(referent, referrer)`` for each listed id with an edge to it."""
    pairs = edges.select(F.col("dst").alias("referent"), F.col("src").alias("referrer"))
    listed = ids.select(F.col("node_id").alias("referent")).distinct()
    return pairs.join(listed, "referent", "left_semi").distinct()


def _relax_longest(best: DataFrame, links: DataFrame, limit: int) -> DataFrame:
    """Longest-path relaxation: ``best(id, generation)`` grows along weighted
    ``links(parent, child, weight)`` until nothing grows.  Each round pushes
    only the values that grew in the previous round."""
    changed = best
    rounds = 0
    while True:
        proposals = (
            changed.join(links.hint("merge"), changed["id"] == links["parent"])
            .groupBy(F.col("child").alias("id"))
            .agg(F.max(F.col("generation") + F.col("weight")).alias("generation"))
        )
        grown = (
            proposals.join(best.withColumnRenamed("generation", "_old").hint("merge"), "id")
            .where(F.col("generation") > F.col("_old"))
            .drop("_old")
            .transform(durable)
        )
        if grown.isEmpty():
            return best
        rounds += 1
        if rounds > limit:
            raise ValueError("revision history contains a cycle")
        best = best.join(grown.hint("merge"), "id", "left_anti").unionByName(grown).transform(durable)
        changed = grown


def _chain_ends(jump: DataFrame, limit: int) -> DataFrame:
    """``jump(id, ptr, dist)`` followed by pointer doubling until no ``ptr`` is an ``id``.
    ``limit`` is the number of ids that a chain can have."""
    for _ in range(limit.bit_length() + 1):
        nxt = jump.select(F.col("id").alias("ptr"), F.col("ptr").alias("_ptr2"), F.col("dist").alias("_dist2"))
        moved = jump.join(nxt.hint("merge"), "ptr", "left").select(
            "id",
            F.coalesce(F.col("_ptr2"), F.col("ptr")).alias("ptr"),
            (F.col("dist") + F.coalesce(F.col("_dist2"), F.lit(0))).alias("dist"),
            F.col("_ptr2").isNotNull().alias("_moved"),
        ).transform(durable)
        if moved.where("_moved").isEmpty():
            return jump
        jump = moved.drop("_moved")
    raise ValueError("revision history contains a cycle")


def generation_numbers(revisions: DataFrame) -> DataFrame:
    """``(id, generation)`` for binary revision ids with ``parents``.

    A revision none of whose parents is a known revision has generation 1;
    otherwise 1 + the largest generation of its known parents.

    Histories are mostly long single-parent chains joined by merges, so chains
    are contracted first: every revision with exactly one known parent jumps, by
    pointer doubling, to its nearest ancestor that is a root or a merge (an
    "anchor"), accumulating the distance.  A merge whose parents now lead to the
    same anchor, such as that of a branch into the line it came from, keeps the
    longest way and so has one parent itself.  Contraction is repeated until no
    such merge is left; rounds follow how deep branches nest, not the number of
    merges on a path.  Longest paths are relaxed over what remains.  Raises if the
    history has a cycle.

    Every round joins by merging: many small broadcasts would add up in the driver.
    """
    spark = revisions.sparkSession
    checkpoint_dir(spark)
    known = revisions.select("id").distinct().transform(durable)
    links = (
        revisions.select(F.col("id").alias("child"), F.explode("parents").alias("parent"))
        .join(known.select(F.col("id").alias("parent")).hint("merge"), "parent", "left_semi")
        .dropDuplicates(["child", "parent"])
        .select("parent", "child", F.lit(1).cast("bigint").alias("weight"))
        .transform(durable)
    )
    limit = known.count() + 1
    anchors = known
    contracted = []
    while True:
        fan_in = links.groupBy("child").agg(
            F.count(F.lit(1)).alias("_k"), F.min(F.struct("parent", "weight")).alias("_only")
        )
        jump = (
            fan_in.where(F.col("_k") == 1)
            .select(F.col("child").alias("id"), F.col("_only.parent").alias("ptr"), F.col("_only.weight").alias("dist"))
            .transform(durable)
        )
        if jump.isEmpty():
            break
        jump = _chain_ends(jump, limit)
        contracted.append(jump)
        anchors = anchors.join(jump.select("id").hint("merge"), "id", "left_anti").transform(durable)
        ends = jump.select(F.col("id").alias("parent"), F.col("ptr").alias("_a"), F.col("dist").alias("_d"))
        links = (
            links.join(jump.select(F.col("id").alias("child")).hint("merge"), "child", "left_anti")
            .join(ends.hint("merge"), "parent", "left")
            .select(
                F.coalesce(F.col("_a"), F.col("parent")).alias("parent"),
                "child",
                (F.coalesce(F.col("_d"), F.lit(0)) + F.col("weight")).alias("weight"),
            )
            .groupBy("parent", "child")
            .agg(F.max("weight").alias("weight"))
            .transform(durable)
        )
        if not links.where(F.col("parent") == F.col("child")).isEmpty():
            raise ValueError("revision history contains a cycle")
    start = anchors.select("id", F.lit(1).cast("bigint").alias("generation"))
    best = start if links.isEmpty() else _relax_longest(start, links, limit)
    for jump in reversed(contracted):
        chained = jump.join(best.withColumnRenamed("id", "ptr").hint("merge"), "ptr").select(
            "id", (F.col("generation") + F.col("dist")).alias("generation")
        )
        best = best.unionByName(chained).transform(durable)
    return best


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its
    connected component; ``edges`` are undirected ``(a, b)`` pairs.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) contract every component
    into a star around its smallest node in O(log^2 n) rounds, independent of
    the component's diameter (long commit chains do not mean many rounds).
    """
    checkpoint_dir(edges.sparkSession)
    e = (
        edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
        .where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
        .transform(durable)
    )

    def both_ways(df: DataFrame) -> DataFrame:
        return df.unionByName(df.select(F.col("v").alias("u"), F.col("u").alias("v")))

    while True:
        # Large star: link every larger neighbour of u to the minimum of u's
        # closed neighbourhood.
        d = both_ways(e)
        mins = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            d.where(F.col("v") > F.col("u"))
            .join(mins.hint("merge"), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct()
            .transform(durable)
        )
        # Small star: link u and its smaller neighbours to the minimum of them.
        d = both_ways(large).where(F.col("v") <= F.col("u"))
        mins = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        small = _union(
            [
                d.join(mins.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")),
                mins.select("u", F.col("m").alias("v")),
            ]
        ).where(F.col("u") != F.col("v")).distinct().transform(durable)
        e = small
        centers = e.select(F.col("v").alias("x")).distinct()
        leaves = e.select(F.col("u").alias("x"))
        nested = centers.join(leaves.hint("merge"), "x", "left_semi")
        multi = e.groupBy("u").count().where(F.col("count") > 1)
        if nested.isEmpty() and multi.isEmpty():
            break
    labelled = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    loners = nodes.select(F.col("node")).distinct().join(labelled.hint("merge"), "node", "left_anti")
    centers = e.select(F.col("v").alias("node")).distinct().join(labelled.hint("merge"), "node", "left_anti")
    return _union(
        [
            labelled,
            centers.select("node", F.col("node").alias("component")),
            loners.join(centers.hint("merge"), "node", "left_anti").select("node", F.col("node").alias("component")),
        ]
    )


def reverse_reachable(adj: DataFrame, targets: DataFrame) -> DataFrame:
    """Nodes from which some target can be reached (targets included)."""
    reverse = adjacency(adj, src="dst", dst="src")
    return reachable(reverse, targets)


def shared_history(edges: DataFrame, origin_snapshots: DataFrame) -> DataFrame:
    """Clusters of origins that reach a common revision.

    ``origin_snapshots`` is ``(origin, node_id)``: each origin url with the
    snapshot ids its statuses recorded.  Two origins are linked when they
    reach a common revision; clusters are the connected groups of links.

    Only nodes that lead to a revision ("productive") and that some origin
    reaches can witness a shared revision; along any edge between such nodes
    every origin reaching the source also reaches the target, so the clusters
    are the connected components of origins plus those nodes.  Returns
    ``(origin, cluster, size)`` with the smallest url of the cluster.
    """
    adj = adjacency(edges)
    revisions = (
        edges.select(F.col("src").alias("node_id"))
        .unionByName(edges.select(F.col("dst").alias("node_id")))
        .where(id_type("node_id") == "rev")
        .distinct()
    )
    productive = reverse_reachable(adj, revisions).transform(durable)
    prod_adj = adjacency(
        adj.join(productive.select(F.col("node_id").alias("src")).hint("merge"), "src", "left_semi").join(
            productive.select(F.col("node_id").alias("dst")).hint("merge"), "dst", "left_semi"
        )
    )
    starts = origin_snapshots.join(productive.hint("merge"), "node_id", "left_semi")
    reached = reachable(prod_adj, starts.select("node_id")).transform(durable)
    inner = prod_adj.join(reached.select(F.col("node_id").alias("src")).hint("merge"), "src", "left_semi")
    origin_node = F.concat(F.lit("url:"), F.col("origin"))
    links = _union(
        [
            starts.select(origin_node.alias("a"), F.col("node_id").alias("b")),
            inner.select(F.col("src").alias("a"), F.col("dst").alias("b")),
        ]
    )
    origins = origin_snapshots.select("origin").distinct()
    comp = connected_components(links, origins.select(origin_node.alias("node")))
    per_origin = comp.where(F.col("node").startswith("url:")).select(
        F.expr("substring(node, 5)").alias("origin"), "component"
    )
    clusters = per_origin.groupBy("component").agg(
        F.min("origin").alias("cluster"), F.count(F.lit(1)).alias("size")
    )
    return per_origin.join(clusters.hint("merge"), "component").select("origin", "cluster", "size")


def reachable_per_root(
    adj: DataFrame, roots: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda pairs: pairs
) -> DataFrame:
    """Distinct ``(root, node_id)`` for every node reachable from each root
    (the root included), by a frontier search over pairs.  The search goes on
    only from the pairs that ``keep`` leaves."""
    n = width(adj)
    start = pinned_checkpoint(
        roots.select("root", F.col("root").alias("node_id")),
        "node_id",
        dedup=["root", "node_id"],
        partitions=n,
    )
    found = [start]
    frontier = start
    while True:
        step = (
            frontier.hint("shuffle_hash")
            .join(adj, frontier["node_id"] == adj["src"])
            .select("root", F.col("dst").alias("node_id"))
            .distinct()
            .transform(keep)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        new, rows = _pin(
            step.join(_union(found).hint("merge"), ["root", "node_id"], "left_anti"), ["node_id"], partitions=n
        )
        step.unpersist()
        if rows == 0:
            return _union(found)
        found.append(new)
        frontier = new


def totals_per_root(edges: DataFrame, roots: DataFrame, values: DataFrame) -> DataFrame:
    """``root`` with the sums of the columns of ``values`` over the distinct nodes that each
    root (column ``root``) leads to, itself included.  Roots without such nodes are left out.

    Nodes that only one other node leads to are merged into it, with their values, before
    the search.  What one root alone leads to becomes a single node, so pairs are formed
    only for the parts of the graph that roots share, and never of a root and each node."""
    sums = [c for c in values.columns if c != "node_id"]
    links, members = condense(edges, roots.select(F.col("root").alias("node_id")))
    if members is not None:
        home = F.coalesce("head", "node_id").alias("node_id")
        values = values.join(members.withColumnRenamed("node", "node_id").hint("merge"), "node_id", "left").select(home, *sums)
    values = values.groupBy("node_id").agg(*(F.sum(c).alias(c) for c in sums))
    reached = reachable_per_root(adjacency(links), roots)
    return reached.join(values.hint("merge"), "node_id").groupBy("root").agg(*(F.sum(c).alias(c) for c in sums))


def ancestors_among(parents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (new, old) where ``new`` leads to ``old`` through ``parents``
    (src, dst), any number of steps.

    All pairs are answered together, on a history condensed around their revisions.  A search
    leaves out revisions with a smaller height than the lowest one it looks for."""
    pairs = pairs.select("new", "old").distinct().transform(durable)
    ends = pairs.select(F.col("new").alias("node_id")).unionByName(pairs.select(F.col("old").alias("node_id")))
    adj = adjacency(condense(parents, ends)[0])
    upward = adjacency(adj, src="dst", dst="src")
    first = upward.select(F.col("src").alias("node"), F.lit(0).cast("bigint").alias("value")).distinct()
    heights = spread_minimum(upward, first, lambda value: value - 1).select(
        F.col("node").alias("node_id"), (-F.col("value")).alias("height")
    ).transform(durable)
    lowest = (
        pairs.join(heights.withColumnRenamed("node_id", "old").hint("merge"), "old")
        .groupBy(F.col("new").alias("root"))
        .agg(F.min("height").alias("lowest"))
        .transform(durable)
    )

    def worthwhile(found: DataFrame) -> DataFrame:
        known = found.join(heights.hint("merge"), "node_id").join(lowest.hint("merge"), "root")
        return known.where(F.col("height") >= F.col("lowest")).select("root", "node_id")

    reached = reachable_per_root(adj, lowest.select("root"), worthwhile)
    return pairs.join(reached.select(F.col("root").alias("new"), F.col("node_id").alias("old")).hint("merge"), ["new", "old"], "left_semi")
