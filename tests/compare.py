"""Order-insensitive comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from invlint.sources.tables import ENTITY_TABLES


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def duck_rows(root: str, sql: str, tables=None) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or ENTITY_TABLES + ["record_changes"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple]):
    g, w = Counter(got), Counter(want)
    extra, missing = g - w, w - g
    assert not extra and not missing, (
        f"{len(got)} vs {len(want)} rows; extra {list(extra.items())[:5]}; missing {list(missing.items())[:5]}"
    )
