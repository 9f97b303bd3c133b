"""Tree comparison, condensed histories and values spread over graphs, on small made-up graphs."""

from __future__ import annotations

import random

import pytest

from dagpress.operators import traversal, trees
from dagpress.operators.branches import branch_changes
from dagpress.operators.mask import masked_only
from dagpress.operators.quantiles import exact_quantiles


def rev(i) -> str:
    return f"swh:1:rev:{i:040x}"


def links(spark, pairs):
    return spark.createDataFrame(list(pairs), "src string, dst string")


def nodes(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "node_id string")


def reached(pairs, start) -> set:
    found, todo = {start}, [start]
    while todo:
        at = todo.pop()
        for src, dst in pairs:
            if src == at and dst not in found:
                found.add(dst)
                todo.append(dst)
    return found


def random_history(seed, n=60):
    """Commits with one to three earlier parents, as pairs of ids."""
    draw = random.Random(seed)
    return {(rev(i), rev(draw.randrange(max(0, i - 6), i))) for i in range(1, n) for _ in range(draw.choice([1, 1, 1, 2, 3]))}


@pytest.mark.parametrize("seed", range(2))
def test_searches_equal_plain_ones(spark, seed):
    history = random_history(seed)
    starts = [rev(59), rev(50), rev(31), "swh:1:rev:unknown"]
    found = traversal.reachable(traversal.adjacency(links(spark, history)), nodes(spark, starts))
    assert sorted(r.node_id for r in found.collect()) == sorted(set().union(*(reached(history, s) for s in starts)))

    roots = spark.createDataFrame([(s,) for s in starts], "root string")
    values = spark.createDataFrame([(rev(i), i) for i in range(60)], "node_id string, total int")
    got = {r.root: r.total for r in traversal.totals_per_root(links(spark, history), roots, values).collect()}
    assert got == {s: sum(int(i[10:], 16) for i in reached(history, s)) for s in starts[:3]}

    pairs = [(rev(a), rev(b)) for a in range(0, 60, 7) for b in range(0, 60, 5) if a != b]
    asked = spark.createDataFrame(pairs, "new string, old string")
    answered = traversal.ancestors_among(links(spark, history), asked)
    assert {tuple(r) for r in answered.select("new", "old").collect()} == {(a, b) for a, b in pairs if b in reached(history, a)}


def test_masked_only_with_cycles_and_undeclared_ids(spark):
    pairs = [("m", "a"), ("a", "b"), ("b", "a"), ("p", "c"), ("m", "c"), ("c", rev(1)), ("b", rev(2)), (rev(2), rev(3)), (rev(3), rev(2)), ("x", "y")]
    found = masked_only(traversal.adjacency(links(spark, pairs)), nodes(spark, ["m", "p", "m2"]), nodes(spark, ["m", "m2", "m2", "other"]))
    assert sorted(r.node_id for r in found.collect()) == sorted(["m", "m2", "a", "b", rev(2), rev(3)])


ENTRIES = "id binary, name binary, type string, target binary, perms int"


def random_trees(seed):
    """Directories of three levels that share subdirectories and files."""
    draw = random.Random(seed)
    made = {b"empty": {}}
    for level in range(3):
        below = list(made)
        for i in range(6):
            made[b"%d-%d" % (level, i)] = {
                name: draw.choice([("dir", draw.choice(below), 16384), ("file", draw.choice([b"f", b"g"]), draw.choice([33188, 33261])), ("rev", b"s", 57344)])
                for name in draw.sample([b"a", b"b", b"c", b"\xff", b"e"], draw.randint(0, 5))
            }
    return made


def files_of(made, tree, prefix=b""):
    found = {}
    for name, (kind, target, perms) in made.get(tree, {}).items():
        if kind == "dir":
            found |= files_of(made, target, prefix + name + b"/")
        else:
            found[prefix + name] = kind, target, perms
    return found


@pytest.mark.parametrize("seed", range(2))
def test_trees_equal_comparing_all_files(spark, seed):
    made = random_trees(seed)
    entries = spark.createDataFrame([(tree, name, *entry) for tree, own in made.items() for name, entry in own.items()], ENTRIES)
    draw = random.Random(seed)
    ids = [*made, b""]
    pairs = [(i, draw.choice(ids), draw.choice(ids)) for i in range(30)] + [(30, b"", b"2-1"), (31, b"2-1", b"2-1"), (32, b"", b"unknown")]
    want = set()
    for i, old, new in pairs:
        before, after = files_of(made, old), files_of(made, new)
        for path in before.keys() | after.keys():
            a, b = before.get(path), after.get(path)
            if a != b:
                change = "added" if a is None else "deleted" if b is None else "modified"
                want.add((i, path, change, a and a[1], b and b[1]))
    found = trees.changed_paths(entries, spark.createDataFrame(pairs, "id int, old binary, new binary")).collect()
    binary = lambda value: None if value is None else bytes(value)
    assert len(found) == len(want)
    assert {(r.id, bytes(r.path), r.change, binary(r.old_target), binary(r.new_target)) for r in found} == want

    roots = [(b"2-0", 5), (b"2-1", 3), (b"1-0", 3), (b"2-0", 9)]
    earliest = trees.earliest_containing(entries, spark.createDataFrame(roots, "node binary, value int"))
    want = {}
    for tree, value in roots:
        for kind, target, _ in files_of(made, tree).values():
            if kind == "file":
                want[target] = min(value, want.get(target, value))
    assert {bytes(r.target): r.value for r in earliest.collect()} == want

    def height(tree):
        return max((1 + height(target) for kind, target, _ in made[tree].values() if kind == "dir"), default=0)

    heights = {bytes(r.node): r.height for r in trees.tree_heights(entries).collect()}
    assert {tree: heights.get(tree, 0) for tree in made} == {tree: height(tree) for tree in made}


def test_force_pushes_and_merges(spark):
    """a - b - d (a merge with c) and the unrelated x."""
    parents = spark.createDataFrame([(b"b", b"a"), (b"c", b"a"), (b"d", b"b"), (b"d", b"c")], "src binary, dst binary")
    to = lambda target, kind="revision": (target, kind)
    old = {b"merged": to(b"c"), b"pushed": to(b"b"), b"back": to(b"d"), b"same": to(b"x"), b"gone": to(b"a"), b"retagged": to(b"a"), b"null": (None, None)}
    new = {b"merged": to(b"d"), b"pushed": to(b"x"), b"back": to(b"a"), b"same": to(b"x"), b"null": to(b"a"), b"retagged": to(b"a", "release"), b"alias": (b"same", "alias")}
    snapshots = spark.createDataFrame(
        [(key, [(name, *target) for name, target in own.items()]) for key, own in ((b"1", old), (b"2", new))],
        "id binary, branches array<struct<name:binary,target:binary,target_type:string>>",
    )
    pairs = spark.createDataFrame([(b"1", b"2"), (b"1", b"2")], "old binary, new binary")
    found = {bytes(r.name): r.change for r in branch_changes(snapshots, pairs, parents).collect()}
    assert found == {
        b"merged": "advanced", b"pushed": "rewritten", b"back": "rewritten", b"gone": "deleted",
        b"retagged": "rewritten", b"null": "created",
    }


def test_quantiles_equal_sorting(spark):
    draw = random.Random(4)
    values = [draw.randrange(40) for _ in range(1000)]
    rows = spark.createDataFrame([("m", v) for v in values] + [("one", 7)], "measure string, value long")
    got = {(r.measure, r.q): r.value for r in exact_quantiles(rows, ["0.5", "0.9", "0.99", "1"]).collect()}
    ordered = sorted(values)
    want = {("m", q): ordered[k - 1] for q, k in ((0.5, 500), (0.9, 900), (0.99, 990), (1.0, 1000))}
    assert got == want | {("one", q): 7 for q in (0.5, 0.9, 0.99, 1.0)}
