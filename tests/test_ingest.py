"""Ingesting JSON Lines and CSV exports: exact round trips, rejected records, missing columns."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from compare import assert_same_rows, spark_rows

from invlint.sources.ingest import ExportError, ingest_csv, ingest_jsonl
from invlint.sources.store import read_stored

# Made-up locations rows with the awkward cases: NULL and '', spaces, quotes, commas, line
# breaks and Unicode.
LOCATIONS = [
    ("l1", "Main Warehouse", 1),
    ("l2", "Store ", 0),
    ("l3", "", None),
    ("l4", None, 1),
    ("l5", 'Dock "B", east\nside', 1),
    ("l6", "Zürich Ｌager", 0),
]
COLUMNS = ("location_id", "name", "is_active")


def _dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _csv_field(v) -> str:
    if v is None:
        return ""
    return '"' + str(v).replace('"', '""') + '"'


def test_jsonl_round_trip_and_rejects(spark):
    src, store = _dir(), _dir()
    path = os.path.join(src, "locations.jsonl")
    with open(path, "w", encoding="utf-8") as out:
        for row in LOCATIONS:
            out.write(json.dumps(dict(zip(COLUMNS, row)), ensure_ascii=False) + "\n")
        out.write('{"location_id": "l7", "extra": 5}\n')  # absent keys read as NULL
        out.write("[1, 2]\n")  # not an object: rejected
        out.write('{"location_id": "l8", \n')  # truncated: rejected
        out.write('{"location_id": "l9"} junk\n')  # more than an object: rejected
        out.write("{'location_id': 'l10'}\n")  # not JSON's quotes: rejected
        out.write('{"location_id": "l11", "is_active": "yes"}\n')  # flag that is not an integer: rejected
    report = ingest_jsonl(spark, {"locations": path}, store).collect()
    assert [tuple(r) for r in report] == [("locations", 12, 7, 5)]
    stored = spark_rows(read_stored(spark, store, "locations"))
    assert_same_rows(stored, LOCATIONS + [("l7", None, None)])
    assert read_stored(spark, store, "rejected_locations").count() == 5


def test_clean_export_clears_rejects_and_bad_one_replaces_nothing(spark):
    src, store = _dir(), _dir()
    paths = {name: os.path.join(src, name) for name in ("bad", "clean", "incomplete")}
    row = json.dumps(dict(zip(COLUMNS, LOCATIONS[0])))
    for name, text in (("bad", row + "\n[]\n"), ("clean", row + "\n"), ("incomplete", '{"sku": "x"}\n')):
        with open(paths[name], "w") as out:
            out.write(text)
    ingest_jsonl(spark, {"locations": paths["bad"]}, store)
    ingest_jsonl(spark, {"locations": paths["clean"]}, store)
    assert read_stored(spark, store, "rejected_locations").count() == 0
    with pytest.raises(ExportError):
        ingest_jsonl(spark, {"locations": paths["bad"], "products": paths["incomplete"]}, store)
    assert read_stored(spark, store, "rejected_locations").count() == 0


def test_jsonl_missing_column_fails_without_writing(spark):
    src, store = _dir(), _dir()
    path = os.path.join(src, "locations.jsonl")
    with open(path, "w") as out:
        out.write('{"location_id": "l1", "name": "x"}\n')
    with pytest.raises(ExportError):
        ingest_jsonl(spark, {"locations": path}, store)
    assert not os.path.exists(os.path.join(store, "locations"))


def test_csv_round_trip_and_rejects(spark):
    src, store = _dir(), _dir()
    path = os.path.join(src, "locations.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("is_active,location_id,name\n")  # columns in another order
        for loc, name, flag in LOCATIONS:
            out.write(",".join([_csv_field(flag), _csv_field(loc), _csv_field(name)]) + "\n")
        out.write('"1","l9"\n')  # too few fields: rejected
        out.write('"1","l10","x","y"\n')  # too many fields: rejected
        out.write('"yes","l11","x"\n')  # flag that is not an integer: rejected
    report = ingest_csv(spark, {"locations": path}, store).collect()
    assert [tuple(r) for r in report] == [("locations", 9, 6, 3)]
    assert read_stored(spark, store, "rejected_locations").count() == 3
    assert_same_rows(spark_rows(read_stored(spark, store, "locations")), LOCATIONS)


def test_csv_missing_header_column_fails(spark):
    src, store = _dir(), _dir()
    path = os.path.join(src, "locations.csv")
    with open(path, "w") as out:
        out.write('location_id,name\n"l1","x"\n')
    with pytest.raises(ExportError):
        ingest_csv(spark, {"locations": path}, store)
