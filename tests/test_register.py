"""The register of findings over several runs, and rules held as data."""

from __future__ import annotations

import pytest
from conftest import data_dir

from invlint.plans import register, rules
from invlint.plans.detectors import Options, run_detector
from invlint.plans.snapshot import snapshot_findings, write_snapshots
from invlint.sources.store import is_file, read_stored, source_store
from invlint.sources.tables import load_tables

RUNS = {"2026-06-01T00:00:00Z": "ab", "2026-06-02T00:00:00Z": "bc", "2026-06-03T00:00:00Z": "ac", "2026-06-04T00:00:00Z": ""}


def _run(spark, store, as_of):
    findings = spark.createDataFrame([("v", r) for r in RUNS[as_of]], "view_name string, record_id string")
    return {r.record_id: (r.first_seen[8:10], r.last_seen[8:10], r.status, r.times_opened) for r in register.update_register(spark, findings, store, as_of).collect()}


def test_register_follows_findings_and_repeats_change_nothing(spark, tmp_path):
    first, second, third, last = RUNS
    store = str(tmp_path)
    assert _run(spark, store, first) == {"a": ("01", "01", "open", 1), "b": ("01", "01", "open", 1)}
    after = {"a": ("01", "01", "resolved", 1), "b": ("01", "02", "open", 1), "c": ("02", "02", "open", 1)}
    assert _run(spark, store, second) == after
    assert _run(spark, store, second) == after
    end = {"a": ("01", "03", "open", 2), "b": ("01", "02", "resolved", 1), "c": ("02", "03", "open", 1)}
    assert _run(spark, store, third) == end
    assert _run(spark, store, second) == after
    assert _run(spark, store, third) == end
    assert {s[2] for s in _run(spark, store, last).values()} == {"resolved"}


def test_distinct_findings_are_those_of_the_snapshots(spark, tmp_path):
    tables, options = load_tables(spark, data_dir("odd")), Options()
    write_snapshots(tables, str(tmp_path), options)
    want = snapshot_findings(spark, str(tmp_path)).select("view_name", "record_id").distinct()
    assert sorted(register.distinct_findings(tables, options).collect()) == sorted(want.collect())


def _rule(*conditions, table="products", name="own_rule"):
    return {"view_name": name, "issue_description": "text", "table": table, "where": list(conditions)}


def test_a_rule_can_restate_a_detector(spark, tmp_path):
    tables = load_tables(spark, data_dir("sf0.001"))
    types = ["Stocked", "Serialized", "Lot Tracked", "Non-Stocked"]
    no_vendor = _rule(
        {"test": "equals", "column": "is_active", "value": 1},
        {"test": "one_of", "column": "item_type", "values": types},
        {"test": "not_linked", "on": "product_id", "table": "vendor_items", "column": "product_id"},
    )
    nameless = _rule({"test": "missing", "column": "name"}, name="nameless")
    for _ in range(2):
        found = rules.run_rules(spark, [no_vendor, nameless], tables, str(tmp_path))
    want = run_detector("products_no_vendor", tables).select("product_id").collect()
    assert sorted(found.where("view_name = 'own_rule'").select("record_id").collect()) == sorted(want)
    assert found.where("view_name = 'nameless'").count() == tables["products"].where("name is null").count()
    assert read_stored(spark, str(tmp_path), "issues_own_rule").count() == len(want)
    assert rules.run_rules(spark, [], tables, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "rule",
    [
        _rule(name="products_no_vendor"),
        _rule(name="../x"),
        _rule(table="nowhere"),
        _rule({"test": "equals", "column": "nothing", "value": 1}),
        _rule({"test": "sql", "column": "name", "value": "1=1"}),
        _rule({"test": "below", "column": "name", "value": "0"}),
        _rule({"test": "equals", "column": "name"}),
        _rule({"test": "linked", "on": "product_id", "table": "vendor_items", "column": "nothing"}),
        _rule({"test": "linked", "on": "product_id", "table": "vendor_items", "column": "cost", "where": [{"test": "x"}]}),
        {"view_name": "short"},
    ],
)
def test_bad_rules_are_refused(rule):
    with pytest.raises(rules.InvalidRule):
        rules.check_rules([rule])


def test_folders_of_one_name_have_their_own_stores(spark, tmp_path):
    (tmp_path / "a" / "data").mkdir(parents=True)
    stores = [source_store(spark, "feed", f"{tmp_path}/{name}/data") for name in "ab"]
    assert stores[0] != stores[1]
    assert {source_store(spark, "feed", f"{p}{tmp_path}/a/data{end}") for p in ("", "file://") for end in ("", "/")} == {stores[0]}
    (tmp_path / "one").write_text("x")
    assert is_file(spark, f"file://{tmp_path}/one") and not is_file(spark, str(tmp_path)) and not is_file(spark, f"{tmp_path}/none")
