"""Views, snapshots, the summary, the ranking and the resolve stage."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from invlint.plans import jobs, remediation, snapshot
from invlint.plans.detectors import DETECTOR_NAMES, Options, run_detector
from invlint.sources.store import read_stored
from invlint.sources.tables import ENTITY_COLUMNS, ddl, empty_tables, load_tables

AS_OF = "2026-07-01T00:00:00Z"


def new_store() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_views_are_registered_and_replaced(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    snapshot.register_views(spark, tables)
    snapshot.register_views(spark, tables)
    counts = {r["view_name"]: r["issue_count"] for r in snapshot.view_counts(spark, list(DETECTOR_NAMES)).collect()}
    for name in DETECTOR_NAMES:
        assert counts[name] == run_detector(name, tables).count()


def test_empty_tables_give_fourteen_zero_rows(spark):
    store = new_store()
    ranking = snapshot.release(spark, empty_tables(spark), store, AS_OF).collect()
    assert [r["view_name"] for r in ranking] == sorted(DETECTOR_NAMES)
    assert {r["issue_count"] for r in ranking} == {0}
    for name in DETECTOR_NAMES:
        snap = snapshot.read_snapshot(spark, store, name)
        assert snap.columns[-2:] == ["issue_description", "captured_at"]


def test_snapshot_counts_match_detectors_and_rerun_replaces(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    store = new_store()
    snapshot.release(spark, tables, store, AS_OF)
    snapshot.release(spark, tables, store, AS_OF)
    summary = {r["view_name"]: r for r in snapshot.read_summary(spark, store).collect()}
    assert len(summary) == 14
    for name in DETECTOR_NAMES:
        assert summary[name]["issue_count"] == run_detector(name, tables).count()
        assert summary[name]["captured_at"] == "2026-07-01 00:00:00"
        stamps = snapshot.read_snapshot(spark, store, name).select("captured_at").distinct().collect()
        assert [r[0] for r in stamps] in ([], ["2026-07-01 00:00:00"])


def test_interrupted_release_shows_and_a_rerun_completes_it(spark, monkeypatch):
    tables, store = empty_tables(spark), new_store()
    snapshot.release(spark, tables, store, AS_OF)
    run = snapshot.run_detector

    def stop(name, *args, **kwargs):
        if name == DETECTOR_NAMES[7]:
            raise RuntimeError("stopped")
        return run(name, *args, **kwargs)

    monkeypatch.setattr(snapshot, "run_detector", stop)
    with pytest.raises(RuntimeError):
        snapshot.release(spark, tables, store, AS_OF)
    assert snapshot.read_summary(spark, store).count() == 0
    monkeypatch.undo()
    snapshot.release(spark, tables, store, AS_OF)
    assert snapshot.read_summary(spark, store).count() == 14


def test_history_keeps_other_runs_and_replaces_a_repeated_one(spark):
    store = new_store()
    for count, stamp in ((3, "2026-06-01 00:00:00"), (4, "2026-06-15 00:00:00"), (5, "2026-06-15 00:00:00")):
        summary = spark.createDataFrame([("v", count, stamp)], snapshot.SUMMARY_SCHEMA)
        history = snapshot.append_history(spark, summary, store)
    assert sorted(map(tuple, history.collect())) == [("v", 3, "2026-06-01 00:00:00"), ("v", 5, "2026-06-15 00:00:00")]


def test_ranking_is_largest_first_with_ties_by_name(spark):
    summary = spark.createDataFrame(
        [("b", 3, "t"), ("a", 3, "t"), ("c", 10, "t"), ("d", 0, "t")], "view_name string, issue_count long, captured_at string"
    )
    assert [r[0] for r in snapshot.ranking(summary).collect()] == ["c", "a", "b", "d"]


def test_orders_findings_are_keyed_by_type(spark):
    store = new_store()
    tables = load_tables(spark, data_dir("sf0.001"))
    snapshot.write_snapshots(tables, store, Options(as_of=AS_OF))
    ids = snapshot.snapshot_findings(spark, store).where(F.col("view_name") == "orders_orphaned_lines")
    assert ids.where(~F.col("record_id").rlike("^(PO|SO):")).count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(rows, ddl(ENTITY_COLUMNS["inventory_lines"]))


FIXES = "record_id string, field string, new_value string"


def test_apply_fixes_sets_and_clears_cells(spark):
    lines = _lines(spark, [("a", "p", "l", "-3"), ("b", "p", "l", "4"), ("c", None, "l", "1")])
    fixes = spark.createDataFrame([("a", "quantity_on_hand", "0"), ("b", "product_id", None)], FIXES)
    got = {r[0]: tuple(r) for r in remediation.apply_fixes(lines, "inventory_line_id", fixes).collect()}
    assert got == {"a": ("a", "p", "l", "0"), "b": ("b", None, "l", "4"), "c": ("c", None, "l", "1")}


def test_invalid_batch_fails_with_reasons(spark):
    lines = _lines(spark, [("a", "p", "l", "-3"), ("b", "p", "l", "4")])
    fixes = spark.createDataFrame(
        [
            ("a", "quantity_on_hand", "0"),
            ("a", "quantity_on_hand", "1"),
            ("a", "inventory_line_id", "z"),
            ("a", "Quantity_On_Hand", "0"),
            ("zz", "quantity_on_hand", "0"),
            ("b", "location_id", "m"),
        ],
        FIXES,
    )
    reasons = sorted(tuple(r) for r in remediation.fix_rejections(lines, "inventory_line_id", fixes).collect())
    assert reasons == [
        ("a", "Quantity_On_Hand", "0", "unknown_field"),
        ("a", "inventory_line_id", "z", "key_field"),
        ("a", "quantity_on_hand", "0", "repeated_cell"),
        ("a", "quantity_on_hand", "1", "repeated_cell"),
        ("zz", "quantity_on_hand", "0", "unknown_record"),
    ]
    with pytest.raises(remediation.InvalidFixes):
        remediation.apply_fixes(lines, "inventory_line_id", fixes)


def test_changelog_insert_update_delete(spark):
    before = _lines(spark, [("a", "p", "l", "-3"), ("b", "p", None, "4"), ("d", "p", None, None)])
    after = _lines(spark, [("a", "p", "l", "0"), ("b", "p", "m", "4"), ("n", None, None, "5")])
    rows = sorted(
        tuple(r)[:5] for r in remediation.changelog(before, after, "inventory_line_id", AS_OF).collect()
    )
    assert rows == [
        ("a", "quantity_on_hand", "update", "-3", "0"),
        ("b", "location_id", "update", None, "m"),
        ("d", "inventory_line_id", "delete", "d", None),
        ("d", "product_id", "delete", "p", None),
        ("n", "inventory_line_id", "insert", None, "n"),
        ("n", "quantity_on_hand", "insert", None, "5"),
    ]


def test_resolve_cycle_clears_negative_stock_only(spark):
    store = new_store()
    tables = load_tables(spark, data_dir("odd"))
    counts = remediation.resolve_cycle(spark, tables, store, AS_OF).collect()
    assert len(counts) == 14
    for r in counts:
        if r["view_name"] == "inventory_negative_stock":
            assert r["issue_count_before"] > 0 and r["issue_count_after"] == 0
        else:
            assert r["issue_count_before"] == r["issue_count_after"], r["view_name"]
    log = read_stored(spark, store, remediation.CHANGELOG_TABLE)
    assert log.where(F.col("change_type") != "update").count() == 0
    assert log.count() == [r for r in counts if r["view_name"] == "inventory_negative_stock"][0]["issue_count_before"]
    assert os.path.isdir(os.path.join(store, "inventory_lines_corrected"))


def test_snapshot_delta_classifies_findings(spark):
    schema = "view_name string, record_id string"
    a = spark.createDataFrame([("v", "1"), ("v", "2"), ("v", "2")], schema)
    b = spark.createDataFrame([("v", "2"), ("v", "3"), ("w", "1")], schema)
    got = sorted(tuple(r) for r in snapshot.snapshot_delta(a, b).collect())
    assert got == [("v", "1", "resolved"), ("v", "2", "persisting"), ("v", "3", "new"), ("w", "1", "new")]


def test_snapshots_are_joined_with_filtered_keys_and_settings_come_back(spark, monkeypatch):
    name = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before, seen, run = spark.conf.get(name), set(), snapshot.run_detector
    monkeypatch.setattr(snapshot, "run_detector", lambda *a, **b: seen.add(spark.conf.get(name)) or run(*a, **b))
    snapshot.write_snapshots(empty_tables(spark), new_store())
    assert seen == {"64MB"}
    assert spark.conf.get(name) == before


def test_delta_makes_one_release_run_before_the_fixes_and_one_after(spark, monkeypatch):
    runs, write = [], snapshot.write_snapshots
    monkeypatch.setattr(snapshot, "write_snapshots", lambda *a, **b: runs.append(a[1]) or write(*a, **b))
    found = jobs.issues_delta(spark, data_dir("sf0.001")).groupBy("view_name", "status").count().collect()
    assert len(runs) == len(set(runs)) == 2
    assert {r.view_name for r in found if r.status == "resolved"} == {"inventory_negative_stock"}
    assert {r.status for r in found} == {"resolved", "persisting"}
