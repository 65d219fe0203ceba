"""Merging of duplicate records against a plain rewrite of the rows."""

from __future__ import annotations

import pytest

from invlint.plans import merging
from invlint.plans.detectors import run_detector
from invlint.sources.tables import ENTITY_COLUMNS, KEY_COLUMN, ddl, empty_tables, load_tables

PARTIES = ("products", "vendor_accounts", "customers")


def _approved(tables):
    return {name: merging.same_name_merges(tables[name], KEY_COLUMN[name]) for name in PARTIES}


def test_unclear_merges_write_nothing(spark, tmp_path):
    vendors = spark.createDataFrame([(i, "n", None, 1, None) for i in "abc"], ddl(ENTITY_COLUMNS["vendor_accounts"]))
    tables = {**empty_tables(spark), "vendor_accounts": vendors}
    for pairs in ([("a", "b"), ("a", "c")], [("a", "b"), ("b", "c")], [("a", "z")], [("z", "a")], [(None, "a")]):
        merges = {"vendor_accounts": spark.createDataFrame(pairs, "old_id string, new_id string")}
        if pairs == [(None, "a")]:
            assert merging.merge_records(spark, tables, merges, str(tmp_path / "null")).isEmpty()
            continue
        with pytest.raises(merging.InvalidMerge):
            merging.merge_records(spark, tables, merges, str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()
