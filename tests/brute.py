"""Brute-force versions of graph jobs, in plain Python over small inputs."""

from __future__ import annotations

from collections import defaultdict


def reach(adj: dict, start: str) -> set:
    seen, todo = {start}, [start]
    while todo:
        n = todo.pop()
        for m in adj.get(n, ()):
            if m not in seen:
                seen.add(m)
                todo.append(m)
    return seen


def shared_history(edges: list[tuple[str, str]], origin_snapshots: list[tuple[str, str]]) -> dict:
    """origin -> (cluster, size) by per-origin reachability and union-find."""
    adj = defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    snaps = defaultdict(set)
    for o, s in origin_snapshots:
        snaps[o].add(s)
    revs = {}
    for o, ss in snaps.items():
        r = set()
        for s in ss:
            r |= {n for n in reach(adj, s) if n[6:9] == "rev"}
        revs[o] = r
    parent = {o: o for o in snaps}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for o, r in revs.items():
        for v in r:
            if v in owner:
                a, b = find(o), find(owner[v])
                if a != b:
                    parent[a] = b
            else:
                owner[v] = o
    groups = defaultdict(list)
    for o in snaps:
        groups[find(o)].append(o)
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda u: u.encode("utf-8"))
        for o in members:
            out[o] = (smallest, len(members))
    return out
