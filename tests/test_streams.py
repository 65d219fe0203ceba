"""Feed streams split into micro-batches and restarted half-way, against plain-Python answers."""

from __future__ import annotations

import json
import os
import re
import tempfile
import time

import pandas as pd
import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from invlint.plans import feed
from invlint.sources.tables import ENTITY_COLUMNS, KEY_COLUMN, load_tables, read_table
from invlint.streaming import feed_stream

NUMBER = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")
PARTS = 4


def _lenient(text):
    if text is None:
        return None
    m = NUMBER.match(text)
    return float(m.group(1)) if m else 0.0


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _valid_image(r):
    if r["entity"] not in feed.FEED_ENTITIES or r["op"] not in feed.FEED_OPS:
        return False, None
    if r["op"] == "delete":
        return True, None
    try:
        image = json.loads(r["payload"]) if r["payload"] is not None else None
    except ValueError:
        return False, None
    if not isinstance(image, dict) or image.get(KEY_COLUMN[r["entity"]]) != r["record_id"]:
        return False, None
    return True, image


@pytest.fixture(scope="module")
def streamed(spark):
    """Run every stream over the first half of the feed files, then again over all of them."""
    root = data_dir("sf0.01")
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = pd.read_parquet(f"{root}/record_changes.parquet")
    chunks = [raw.iloc[i * len(raw) // PARTS : (i + 1) * len(raw) // PARTS] for i in range(PARTS)]
    locations = read_table(spark, root, "locations")
    base = read_table(spark, root, "inventory_lines")

    def run_all():
        feed_stream.dedup_feed(spark, source, store, max_files=1)
        results = {
            "negative": feed_stream.stock_alerts(spark, store, locations, "negative"),
            "phantom": feed_stream.stock_alerts(spark, store, locations, "phantom"),
            "windows": feed_stream.change_counts_windowed(spark, store),
            "late": feed_stream.late_changes(spark, store),
            "merged": feed_stream.merge_stream(spark, store, base),
        }
        results["dedup"] = feed_stream.dedup_feed(spark, source, store, max_files=1)
        return results

    for i, chunk in enumerate(chunks[:2]):
        chunk.to_parquet(os.path.join(source, f"part-{i}.parquet"), index=False)
        time.sleep(0.05)
    run_all()
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.to_parquet(os.path.join(source, f"part-{i}.parquet"), index=False)
        time.sleep(0.05)
    results = run_all()
    distinct = raw.drop_duplicates("seq").to_dict("records")
    return root, results, distinct


def test_dedup_keeps_each_seq_once(streamed):
    root, results, distinct = streamed
    got = spark_rows(results["dedup"].select("seq", "entity", "record_id", "op", F.unix_micros("changed_at"), "payload"))
    want = [(r["seq"], r["entity"], r["record_id"], r["op"], _micros(r["changed_at"]), r["payload"]) for r in distinct]
    assert_same_rows(got, want)


@pytest.mark.parametrize("kind", ["negative", "phantom"])
def test_stock_alerts(streamed, kind):
    root, results, distinct = streamed
    places = {r["location_id"]: r for r in pd.read_parquet(f"{root}/locations.parquet").to_dict("records")}
    want = []
    for r in distinct:
        ok, image = _valid_image(r)
        if not ok or r["entity"] != "inventory_lines" or r["op"] != "upsert":
            continue
        q = _lenient(image.get("quantity_on_hand") if isinstance(image.get("quantity_on_hand"), str) else
                     (None if image.get("quantity_on_hand") is None else json.dumps(image.get("quantity_on_hand"))))
        loc = image.get("location_id")
        place = places.get(loc)
        if q is None:
            continue
        if kind == "negative" and q < 0:
            want.append((r["seq"], r["record_id"], loc, place["name"] if place else None, q, _micros(r["changed_at"])))
        if kind == "phantom" and q > 0 and place is not None and place["is_active"] == 0:
            want.append((r["seq"], r["record_id"], loc, place["name"], q, _micros(r["changed_at"])))
    got = spark_rows(results[kind].withColumn("changed_at", F.unix_micros("changed_at")))
    assert want
    assert_same_rows(got, want)


def test_hourly_window_counts(streamed):
    root, results, distinct = streamed
    df = pd.DataFrame(distinct)
    df["start"] = df["changed_at"].dt.floor("h")
    want = [
        (e, _micros(s), _micros(s + pd.Timedelta(hours=1)), len(g), int((g.op == "upsert").sum()), int((g.op == "delete").sum()))
        for (e, s), g in df.groupby(["entity", "start"])
    ]
    got = spark_rows(
        results["windows"].select(
            "entity", F.unix_micros("window_start"), F.unix_micros("window_end"), "changes", "upserts", "deletes"
        )
    )
    assert_same_rows(got, want)


def test_late_changes(streamed):
    root, results, distinct = streamed
    newest: dict = {}
    want = []
    for r in sorted(distinct, key=lambda r: r["seq"]):
        key = (r["entity"], r["record_id"])
        seen = newest.get(key)
        if seen is not None and r["changed_at"] < seen:
            want.append((r["seq"], r["entity"], r["record_id"], _micros(r["changed_at"]), _micros(seen),
                         int((seen - r["changed_at"]).total_seconds())))
        newest[key] = r["changed_at"] if seen is None or r["changed_at"] > seen else seen
    got = spark_rows(
        results["late"].select(
            "seq", "entity", "record_id", F.unix_micros("changed_at"), F.unix_micros("newest_seen_at"), "lateness_seconds"
        )
    )
    assert want
    assert_same_rows(got, want)


def test_streamed_merge_equals_batch_merge(spark, streamed):
    root, results, distinct = streamed
    tables = load_tables(spark, root, list(feed.FEED_ENTITIES))
    batch = feed.merge_feed(tables, read_table(spark, root, "record_changes"))["inventory_lines"]
    assert results["merged"].columns == [c for c, _ in ENTITY_COLUMNS["inventory_lines"]]
    assert_same_rows(spark_rows(results["merged"]), spark_rows(batch))


def test_late_changes_survive_dedup(spark, tmp_path):
    """Made-up changes: one arrives weeks late, one is delivered again in a later batch."""
    day = lambda n: f"timestamp'2026-06-{n:02d} 00:00:00'"
    deliveries = [[(1, 20)], [(2, 28), (1, 20)], [(3, 2), (2, 28)], [(4, 29), (3, 2)]]
    for k, rows in enumerate(deliveries):
        values = ", ".join(f"({seq}L, {day(at)})" for seq, at in rows)
        changes = spark.sql(f"SELECT seq, 'products' entity, 'r' record_id, 'delete' op, at changed_at, string(null) payload FROM VALUES {values} t(seq, at)")
        changes.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        table = feed_stream.dedup_feed(spark, str(tmp_path / "feed"), str(tmp_path / "store"))
    assert sorted(r.seq for r in table.collect()) == [1, 2, 3, 4]


def test_changes_with_lower_seqs_in_later_runs(spark, tmp_path):
    """Made-up changes: later runs bring lower seqs, which are late or make known changes late."""
    deliveries = [[(5000, 10), (9000, 12)], [(4000, 11), (6000, 9)], [(1, 20), (9001, 21)]]
    for rows in deliveries:
        values = ", ".join(f"({seq}L, timestamp'2026-06-{day:02d} 00:00:00')" for seq, day in rows)
        changes = spark.sql(f"SELECT seq, 'products' entity, 'r' record_id, 'delete' op, at changed_at, string(null) payload FROM VALUES {values} t(seq, at)")
        changes.coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed_stream.dedup_feed(spark, str(tmp_path / "feed"), str(tmp_path / "store"))
        late = feed_stream.late_changes(spark, str(tmp_path / "store"))
        got = sorted((r.seq, r.newest_seen_at.day, r.lateness_seconds // 86400) for r in late.collect())
        if rows == deliveries[1]:
            assert got == [(5000, 11, 1), (6000, 11, 2)]
    assert got == [(4000, 20, 9), (5000, 20, 10), (6000, 20, 11), (9000, 20, 8)]
