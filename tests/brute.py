"""Plain-Python computations for queries that SQL cannot state.

They load current rows with DuckDB and compute the answer with simple loops,
so they are only meant for the small test scales.
"""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

CURRENT = ("SELECT * FROM read_parquet('{path}') QUALIFY row_number() OVER "
           "(PARTITION BY id ORDER BY updated_at DESC) = 1")

RELATIONS = ("dlcs", "expansions", "remakes", "remasters")


def current(root: str, table: str) -> list[dict]:
    con = duckdb.connect()
    rel = con.execute(CURRENT.format(path=f"{root}/{table}.parquet"))
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, row)) for row in rel.fetchall()]


def game_components(root: str) -> dict[int, tuple[int, int]]:
    games = current(root, "games")
    ids = {g["id"] for g in games}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for g in games:
        for col in RELATIONS:
            for r in g[col] or []:
                if r in ids:
                    union(g["id"], r)
    for f in current(root, "franchises"):
        known = [x for x in (f["games"] or []) if x in ids]
        for a, b in zip(known, known[1:]):
            union(a, b)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    out = {}
    for group in members.values():
        low = min(group)
        for i in group:
            out[i] = (low, len(group))
    return out


def ultimate_parents(root: str) -> dict[int, tuple[int, int]]:
    comps = current(root, "companies")
    ids = {c["id"] for c in comps}
    parent = {c["id"]: c["parent"] for c in comps}
    out = {}
    for start in ids:
        path = [start]
        seen = {start: 0}
        node = start
        while True:
            p = parent[node]
            if p is None or p not in ids or p == node:
                out[start] = (node, len(path) - 1)
                break
            if p in seen:
                cycle = path[seen[p]:]
                low = min(cycle)
                out[start] = (low, path.index(low))
                break
            seen[p] = len(path)
            path.append(p)
            node = p
    return out


def pagerank(root: str, damping: float = 0.85, tol: float = 1e-12) -> dict[int, float]:
    games = current(root, "games")
    ids = sorted(g["id"] for g in games)
    known = set(ids)
    out_links = {}
    for g in games:
        targets = set()
        for col in RELATIONS:
            for r in g[col] or []:
                if r in known and r != g["id"]:
                    targets.add(r)
        out_links[g["id"]] = sorted(targets)
    n = len(ids)
    rank = {i: 1.0 / n for i in ids}
    for _ in range(10000):
        dangling = sum(rank[i] for i in ids if not out_links[i])
        new = {i: (1 - damping) / n + damping * dangling / n for i in ids}
        for i in ids:
            links = out_links[i]
            if links:
                share = damping * rank[i] / len(links)
                for t in links:
                    new[t] += share
        diff = sum(abs(new[i] - rank[i]) for i in ids)
        rank = new
        if diff < tol:
            break
    return rank


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else math.nan


def normalized(name: str | None) -> str | None:
    """NFKC, simple lower-case, trimmed, inner runs of spaces and tabs made one space."""
    if name is None:
        return None
    import re
    import unicodedata
    text = unicodedata.normalize("NFKC", name).lower()
    return re.sub(r"[ \t]+", " ", text.strip(" \t\n\r\f\v"))


def name_groups(root: str, table: str) -> dict[str, list[int]]:
    groups = defaultdict(set)
    for row in current(root, table):
        key = normalized(row["name"])
        if key is not None:
            groups[key].add(row["id"])
    return {k: sorted(v) for k, v in groups.items() if len(v) >= 2}


def late_versions(root: str) -> list[tuple[int, int, int, int]]:
    con = duckdb.connect()
    rows = con.execute(f"SELECT id, updated_at, file_row_number FROM read_parquet("
                       f"'{root}/games.parquet', file_row_number = true) "
                       f"ORDER BY file_row_number").fetchall()
    newest = {}
    out = []
    for gid, updated, pos in rows:
        seen = newest.get(gid)
        if seen is not None and updated is not None and seen > updated:
            out.append((gid, updated, seen, pos))
        if updated is not None and (seen is None or updated > seen):
            newest[gid] = updated
    return out


def shingle_set(text: str | None, k: int = 5) -> frozenset | None:
    if text is None:
        return None
    words = text.lower().split()
    if len(words) < k:
        return None
    return frozenset(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))


def near_duplicates(root: str, threshold: float = 0.8) -> dict[tuple[int, int], float]:
    docs = [(g["id"], shingle_set(g["summary"])) for g in current(root, "games")]
    docs = sorted((i, s) for i, s in docs if s)
    out = {}
    for x in range(len(docs)):
        ia, sa = docs[x]
        for y in range(x + 1, len(docs)):
            ib, sb = docs[y]
            j = jaccard(sa, sb)
            if j >= threshold:
                out[(min(ia, ib), max(ia, ib))] = j
    return out
