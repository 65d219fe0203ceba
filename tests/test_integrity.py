"""Integrity reports against reference SQL and, for the column profile, against pandas."""

from __future__ import annotations

import pandas as pd
import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir

from invlint.plans import jobs
from invlint.sources.tables import ENTITY_COLUMNS

WITH_SQL = [
    "referential_integrity_report",
    "orders_missing_counterparty",
    "orders_headerless_lines",
    "inventory_unmatched_lines",
    "vendor_items_dangling",
    "unparsable_order_dates",
    "future_dated_orders",
    "nonplain_numeric_text",
    "duplicate_name_groups",
    "products_duplicate_skus",
    "duplicate_party_codes",
    "duplicate_vendor_links",
    "duplicate_order_numbers",
    "bom_self_references",
    "boms_missing_parent",
]


def test_referential_report_has_twelve_keys(spark):
    rows = jobs.referential_integrity_report(spark, data_dir("odd")).collect()
    assert len(rows) == 12
    assert all(r["null_refs"] + r["dangling_refs"] <= r["row_count"] for r in rows)


def test_column_null_profile_matches_pandas(spark):
    root = data_dir("odd")
    want = []
    for table, columns in ENTITY_COLUMNS.items():
        df = pd.read_parquet(f"{root}/{table}.parquet")
        for name, kind in columns:
            s = df[name]
            text = s.dropna().astype(str) if kind == "string" else pd.Series([], dtype=str)
            want.append(
                (
                    table,
                    name,
                    len(s),
                    int(s.isna().sum()),
                    int((text == "").sum()),
                    int(text.str.fullmatch(r"[ \t\n\r\f\v]+").sum()),
                    int(s.dropna().nunique()),
                )
            )
    assert_same_rows(spark_rows(jobs.column_null_profile(spark, root)), want)
