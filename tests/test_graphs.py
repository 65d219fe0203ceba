"""Multi-level BOM reports and merge clusters, checked against plain-Python brute force."""

from __future__ import annotations

from collections import deque

import pandas as pd
import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir

from invlint.functions.text import normalize_text
from invlint.operators import graph
from invlint.plans import duplicates
from invlint.sources.tables import ENTITY_COLUMNS, ddl, empty_tables, load_tables


def _edges(root: str) -> dict[str, set[str]]:
    df = pd.read_parquet(f"{root}/item_boms.parquet")
    df = df[df.product_id.notna() & df.child_product_id.notna()]
    out: dict[str, set[str]] = {}
    for p, c in zip(df.product_id, df.child_product_id):
        out.setdefault(p, set()).add(c)
    return out


def _bfs(edges: dict[str, set[str]], root: str) -> dict[str, int]:
    depth: dict[str, int] = {}
    queue = deque((c, 1) for c in edges.get(root, ()))
    while queue:
        node, d = queue.popleft()
        if node in depth:
            continue
        depth[node] = d
        queue.extend((c, d + 1) for c in edges.get(node, ()) if c not in depth)
    return depth


def _longest(edges, node, memo):
    if node not in memo:
        memo[node] = max((1 + _longest(edges, c, memo) for c in edges.get(node, ())), default=0)
    return memo[node]


def _union_find(pairs_by_key: dict[str, list[str]], ids: list[str]) -> dict[str, str]:
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in pairs_by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_entity_clusters_match_union_find(spark, scale):
    root = data_dir(scale)
    p = pd.read_parquet(f"{root}/products.parquet")
    groups: dict[str, list[str]] = {}
    for col in ("name", "sku"):
        for pid, v in zip(p.product_id, p[col]):
            if v is not None and v != "":
                groups.setdefault(f"{col}:{v}", []).append(pid)
    root_of = _union_find(groups, list(p.product_id))
    sizes = pd.Series(list(root_of.values())).value_counts()
    want = [(i, r, int(sizes[r])) for i, r in root_of.items() if sizes[r] > 1]
    got = spark_rows(duplicates.duplicate_entity_clusters(spark, load_tables(spark, root, ["products"])))
    assert_same_rows(got, want)


# Made-up product names for the similarity search.
NEAR_NAMES = [
    ("p1", "Steel Bolt M8 x 40"),
    ("p2", "steel bolt m8 x 40mm"),
    ("p3", "Steel Bolt M8 x 45"),
    ("p4", "STEEL  BOLT M8 X 40"),
    ("p5", "Copper Pipe 15mm"),
    ("p6", "Copper Pipe 15 mm"),
    ("p7", "ab"),
    ("p8", None),
    ("p9", ""),
    ("p10", "Completely different thing"),
]


def _brute_near(rows, threshold=0.8):
    def grams(s):
        return {s[i : i + 3] for i in range(len(s) - 2)} if s else set()

    norm = {pid: normalize_text(n) for pid, n in rows if n is not None}
    out = []
    for a, na in norm.items():
        ga = grams(na)
        if not ga:
            continue
        best, bid = -1.0, None
        for b, nb in norm.items():
            gb = grams(nb)
            if nb == na or not gb:
                continue
            j = len(ga & gb) / len(ga | gb)
            if j > best or (j == best and b < bid):
                best, bid = j, b
        if best >= threshold:
            out.append((a, bid, round(best, 6)))
    return out


def test_near_duplicate_names_match_brute_force(spark):
    rows = [(pid, name, None, None, 1, None, None) for pid, name in NEAR_NAMES]
    tables = empty_tables(spark)
    tables["products"] = spark.createDataFrame(rows, ddl(ENTITY_COLUMNS["products"]))
    got = spark_rows(duplicates.near_duplicate_names(tables))
    want = _brute_near(NEAR_NAMES)
    assert want, "the made-up names should hold near pairs"
    assert_same_rows(got, want)


def test_normalized_duplicates_cover_exact_ones(spark):
    tables = load_tables(spark, data_dir("odd"), ["products", "vendor_accounts", "customers"])
    found = duplicates.normalized_duplicate_names(tables).where("table_name = 'products'")
    p = pd.read_parquet(f"{data_dir('odd')}/products.parquet")
    p = p[p.name.notna()]
    p["norm"] = p.name.map(normalize_text)
    p = p[p.norm != ""]
    size = p.groupby("norm").product_id.transform("count")
    want = [(i, n, m, int(s)) for i, n, m, s in zip(p.product_id, p.name, p.norm, size) if s > 1]
    assert_same_rows(spark_rows(found.select("record_id", "name", "normalized_name", "group_size")), want)


def _lenient(text):
    import re

    if text is None:
        return None
    m = re.match(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", text)
    return float(m.group(1)) if m else 0.0


def _brute_rollup(edges: dict[str, set[str]], products: pd.DataFrame, links: pd.DataFrame):
    costs: dict[str, float] = {}
    for pid, text in zip(links.product_id, links.cost):
        v = _lenient(text)
        if pid is not None and v is not None:
            costs[pid] = max(costs.get(pid, v), v)
    reach = {r: _bfs(edges, r) for r in edges}
    looping = {r for r in edges if any(n in reach.get(n, {}) for n in reach[r])}
    memo: dict[str, tuple[float, int]] = {}

    def parts(node):
        if node not in edges:
            c = costs.get(node)
            return (c, 0) if c is not None and c > 0 else (0.0, 1)
        if node not in memo:
            sub = [parts(c) for c in edges[node]]
            memo[node] = (sum(s[0] for s in sub), sum(s[1] for s in sub))
        return memo[node]

    info = {
        pid: (n, None if pd.isna(a) else int(a))
        for pid, n, a in zip(products.product_id, products.name, products.is_active)
    }
    out = []
    for r in edges:
        name, active = info.get(r, (None, None))
        own = costs.get(r)
        if r in looping:
            cost, missing, below = None, None, False
        else:
            cost, missing = parts(r)
            below = own is not None and own > 0 and missing == 0 and own < cost
        out.append((r, name, active, len(edges[r]), cost, missing, own, r in looping, below))
    return out


def test_edges_to_loops(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("f", "f"), ("e", "f"), ("f", "g"), ("x", "y"), ("x", "y"), (None, "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    leading = graph.edges_to_loops(spark, df)
    assert sorted(map(tuple, leading.collect())) == [("a", "b"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "f")]
    within = graph.edges_to_loops(spark, leading, "dst", "src")
    assert sorted(map(tuple, within.collect())) == [("b", "c"), ("c", "b"), ("c", "d"), ("d", "e"), ("e", "f"), ("f", "f")]
    assert graph.edges_to_loops(spark, df.where("false")).isEmpty()


def _nested_kits(spark):
    """Ten kits, each in the one before, with thirty parts of their own; the last kit's first part is inactive."""
    rows = [(f"K{k}", f"K{k + 1}") for k in range(9)] + [(f"K{k}", f"P{k}-{n}") for k in range(10) for n in range(30)]
    ids = sorted({end for row in rows for end in row})
    return {
        "item_boms": spark.createDataFrame(rows, "product_id string, child_product_id string"),
        "products": spark.createDataFrame([(i, i, int(i != "P9-0")) for i in ids], "product_id string, name string, is_active int"),
    }
