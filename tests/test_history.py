"""Record versions against a plain replay of the changes; the feed rows are made up for these tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from conftest import data_dir
from pyspark.sql import functions as F

from invlint.operators.timeline import neighbour
from invlint.plans import feed, history
from invlint.sources.tables import ENTITY_COLUMNS, FEED_COLUMNS, ddl, load_tables, read_table

COLUMNS = [c for c, _ in ENTITY_COLUMNS["inventory_lines"]]


def _replayed(lines: list[tuple], changes: list[tuple]) -> list[tuple]:
    """(cells, valid_from, valid_to) of each version, change by change."""
    last = {}
    for seq, entity, record, op, at, payload in changes:
        if entity == "inventory_lines" and seq > last.get((record, at), (-1,))[0]:
            last[record, at] = (seq, op, payload)
    versions = [[line, None, None] for line in lines]
    current = {line[0]: version for line, version in zip(lines, versions)}
    for (record, at), (_, op, payload) in sorted(last.items(), key=lambda x: x[0][1]):
        image = tuple(json.loads(payload).get(c) for c in COLUMNS) if op == "upsert" else None
        if record in current and current[record][0] == image:
            continue
        if record in current:
            current.pop(record)[2] = at
        if image:
            current[record] = [image, at, None]
            versions.append(current[record])
    return sorted(((*cells, start, end) for cells, start, end in versions), key=str)


def test_versions_are_those_of_a_replay(spark):
    rng = random.Random(2)
    start = datetime(2026, 6, 1)
    lines = [(f"r{i}", "p", None, str(i)) for i in range(6)]
    changes = []
    for seq in range(900):
        record = rng.choice(["r0", "r0", "r0", "r1", "r2", "r3", "new", "new2"])
        at = start + timedelta(minutes=10 * rng.randrange(400))
        image = {"inventory_line_id": record, "product_id": rng.choice(["p", None]), "quantity_on_hand": rng.choice("12")}
        op = rng.choice(["upsert", "upsert", "delete"])
        changes.append((seq, "inventory_lines", record, op, at, json.dumps(image) if op == "upsert" else None))
    delivered = changes + rng.sample(changes, 200) + [(901, "inventory_lines", "r4", "upsert", start, "{")]
    rng.shuffle(delivered)
    table = spark.createDataFrame(lines, ddl(ENTITY_COLUMNS["inventory_lines"]))
    valid = feed.valid_changes(spark.createDataFrame(delivered, ddl(FEED_COLUMNS)))
    got = history.record_versions(table, valid, "inventory_lines")
    assert sorted(map(tuple, got.collect()), key=str) == _replayed(lines, changes)


def test_open_versions_are_the_merged_tables(spark):
    root = data_dir("sf0.001")
    tables, changes = load_tables(spark, root, feed.FEED_ENTITIES), read_table(spark, root, "record_changes")
    merged = feed.merge_feed(tables, changes)
    for entity, versions in history.record_histories(tables, changes).items():
        now = history.as_of(versions, F.lit("2030-01-01").cast("timestamp"))
        assert sorted(map(str, now.collect())) == sorted(map(str, merged[entity].collect())), entity
        assert versions.where("valid_to is null").count() == merged[entity].count()
        then = history.as_of(versions, F.lit("2000-01-01").cast("timestamp"))
        assert sorted(map(str, then.collect())) == sorted(map(str, tables[entity].collect())), entity


def test_neighbours_across_spans(spark):
    rows = [("a", None), ("a", 1), ("a", 9), ("a", 10), ("a", 35), ("b", 12)]
    df = spark.createDataFrame(rows, "k string, t int")
    before = neighbour(df, "k", "t", F.col("t"), "near", F.floor(F.col("t") / 10))
    after = neighbour(df, "k", "t", F.col("t"), "near", F.floor(F.col("t") / 10), later=True)
    assert {(r.k, r.t): r.near for r in before.collect()} == {("a", None): None, ("a", 1): None, ("a", 9): 1, ("a", 10): 9, ("a", 35): 10, ("b", 12): None}
    assert {(r.k, r.t): r.near for r in after.collect()} == {("a", None): 1, ("a", 1): 9, ("a", 9): 10, ("a", 10): 35, ("a", 35): None, ("b", 12): None}
