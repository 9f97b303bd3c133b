"""Traversals against brute-force versions on small random graphs and on the
test tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from dagpress.operators import graph as graph_operators
from dagpress.operators import traversal as Tr
from dagpress.plans.sql_snippets import kept
from tests.brute import reach


def _components(edges, nodes):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    out = {}
    for n in nodes:
        if n not in out:
            comp = reach(adj, n)
            m = min(comp)
            for x in comp:
                out[x] = m
    return out


def test_connected_components_random(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    # a long chain, which label propagation would need many rounds for
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    nodes += [f"c{i:03d}" for i in range(61)]
    e = spark.createDataFrame(edges, "a string, b string")
    n = spark.createDataFrame([(x,) for x in nodes], "node string")
    got = {r.node: r.component for r in Tr.connected_components(e, n).collect()}
    assert got == _components(edges, nodes)


def _generations(revs):
    known = set(revs)
    memo = {}

    def gen(r):
        if r not in memo:
            ps = [p for p in revs[r] if p in known]
            memo[r] = 1 + max((gen(p) for p in ps), default=0)
        return memo[r]

    return {r: gen(r) for r in revs}


def test_generation_numbers_random_dag(spark):
    rng = random.Random(3)
    ids = [bytes([i // 256, i % 256]) for i in range(300)]
    revs = {}
    for i, r in enumerate(ids):
        k = rng.choice([0, 1, 1, 1, 2, 3]) if i else 0
        parents = [ids[rng.randrange(i)] for _ in range(k)] if i else []
        if rng.random() < 0.05:
            parents.append(b"\xff\xff")  # a parent no message declares
        revs[r] = parents
    df = spark.createDataFrame(list(revs.items()), "id binary, parents array<binary>")
    got = {bytes(r.id): r.generation for r in Tr.generation_numbers(df).collect()}
    assert got == _generations(revs)


def test_generation_numbers_of_merged_branches_need_no_relaxation(spark, monkeypatch):
    """Made-up history: 30 branches merged one after the other, every fifth with a branch of its own."""
    revs = {b"m0": []}
    for i in range(30):
        revs[b"a%d" % i] = [b"m%d" % i]
        revs[b"b%d" % i] = [b"a%d" % i]
        if i % 5 == 0:
            revs[b"c%d" % i] = [b"a%d" % i]
            revs[b"d%d" % i] = [b"b%d" % i, b"c%d" % i]
        revs[b"m%d" % (i + 1)] = [b"m%d" % i, b"d%d" % i if i % 5 == 0 else b"b%d" % i]
    monkeypatch.setattr(Tr, "_relax_longest", lambda *_: pytest.fail("a round for every merge"))
    df = spark.createDataFrame(list(revs.items()), "id binary, parents array<binary>")
    assert {bytes(r.id): r.generation for r in Tr.generation_numbers(df).collect()} == _generations(revs)


@pytest.mark.parametrize("first", [[b"c"], [b"c", b"root"]])
def test_generation_numbers_refuse_cycles(spark, first):
    revs = [(b"root", []), (b"a", first), (b"b", [b"a"]), (b"c", [b"b"])]
    with pytest.raises(ValueError, match="cycle"):
        Tr.generation_numbers(spark.createDataFrame(revs, "id binary, parents array<binary>"))


def test_reachable_includes_isolated_seeds(spark):
    adj = Tr.adjacency(spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string"))
    seeds = spark.createDataFrame([("a",), ("z",)], "node_id string")
    assert sorted(r.node_id for r in Tr.reachable(adj, seeds).collect()) == ["a", "b", "c", "z"]


def test_reachable_per_root(spark):
    adj = Tr.adjacency(spark.createDataFrame([("r1", "x"), ("x", "y"), ("r2", "y")], "src string, dst string"))
    roots = spark.createDataFrame([("r1",), ("r2",)], "root string")
    got = sorted((r.root, r.node_id) for r in Tr.reachable_per_root(adj, roots).collect())
    assert got == [("r1", "r1"), ("r1", "x"), ("r1", "y"), ("r2", "r2"), ("r2", "y")]


@pytest.fixture()
def plans(spark, monkeypatch):
    """The plans of all tables that are persisted or checkpointed."""
    noted = []
    frames = type(spark.range(1))
    for name in ("persist", "checkpoint"):
        def note(df, *args, _run=getattr(frames, name), **kwargs):
            noted.append(df._jdf.queryExecution().executedPlan().toString())
            return _run(df, *args, **kwargs)

        monkeypatch.setattr(frames, name, note)
    return noted


def _small_graph(spark):
    # Values in a query have a known size, small enough to broadcast.
    edges = spark.sql(
        "SELECT * FROM VALUES ('o1', 's1'), ('s1', 'a'), ('a', 'b'), ('b', 'c'), ('o2', 's2'), ('s2', 'b'), ('c', 'x') AS e(src, dst)"
    )
    return edges, spark.sql("SELECT * FROM VALUES ('o1'), ('o2'), ('a'), ('b') AS n(node_id)")


def test_declared_nodes_are_not_sent_to_the_driver(spark, plans):
    missing = graph_operators.undeclared(*_small_graph(spark)).persist()
    assert {(r.node_id, r.edges) for r in missing.collect()} == {("s1", 1), ("s2", 1), ("c", 1), ("x", 1)}
    assert len(plans) == 1 and "BroadcastExchange" not in plans[0]
