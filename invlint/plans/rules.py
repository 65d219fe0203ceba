"""Rules held as data: conditions from a closed set, compiled into joins and filters.

A rule is a mapping with ``view_name``, ``issue_description``, ``table`` and ``where``, a list of
conditions that must all hold for a row to be reported:

=================  =====================================================================
``equals``         the column is exactly ``value``
``one_of``         the column is exactly one of ``values``
``missing``        the column is NULL
``below, above``   the column, read as a number the way the detectors do, passes ``value``
``older_than``     the column, read as a time, lies more than ``days`` days before as_of
``linked``         a row of ``table`` whose ``column`` holds this row's ``on`` meets its own ``where``
``not_linked``     no such row exists
=================  =====================================================================

Each condition names its kind under ``test``. A comparison with NULL never holds. Everything is checked
before anything runs, and no text of a rule is ever run as code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import MS_PER_DAY, age_millis, capture_text, lenient_real, parse_instant
from invlint.operators.checks import union_all
from invlint.plans.detectors import DEFAULT_OPTIONS, DETECTOR_NAMES, Options, Tables
from invlint.plans.snapshot import snapshot_table
from invlint.sources.store import read_stored, write_table
from invlint.sources.tables import ENTITY_COLUMNS, KEY_COLUMN

Rule = Mapping[str, Any]

#: What each test needs besides the column, and how it is stated as a Spark expression.
_TESTS: dict[str, tuple[str | None, Callable[[Column, Any, Options], Column]]] = {
    "equals": ("value", lambda c, value, o: c == F.lit(value)),
    "one_of": ("values", lambda c, values, o: c.isin(*values)),
    "missing": (None, lambda c, _, o: c.isNull()),
    "below": ("value", lambda c, value, o: lenient_real(c) < F.lit(float(value))),
    "above": ("value", lambda c, value, o: lenient_real(c) > F.lit(float(value))),
    "older_than": ("days", lambda c, days, o: age_millis(parse_instant(c), o.as_of) > F.lit(int(days * MS_PER_DAY))),
}
_LINKS = {"linked": "left_semi", "not_linked": "left_anti"}


class InvalidRule(ValueError):
    """Raised when a rule is not well formed; no rule was run."""


def _expect(met: bool, message: str) -> None:
    if not met:
        raise InvalidRule(message)


def _check_conditions(conditions: Any, table: str, where: str) -> None:
    columns = {name for name, _ in ENTITY_COLUMNS.get(table, ())}
    _expect(bool(columns), f"{where}: unknown table {table!r}")
    _expect(isinstance(conditions, Sequence) and not isinstance(conditions, str), f"{where}: conditions must be a list")
    for c in conditions:
        test = c.get("test")
        if test in _LINKS:
            _expect(set(c) <= {"test", "on", "table", "column", "where"} and c.get("on") in columns, f"{where}: bad link {c}")
            other = {name for name, _ in ENTITY_COLUMNS.get(c.get("table"), ())}
            _expect(c.get("column") in other, f"{where}: unknown column {c.get('column')!r} of {c.get('table')!r}")
            _check_conditions(c.get("where", []), c["table"], where)
            continue
        _expect(test in _TESTS, f"{where}: unknown test {test!r}")
        needs = _TESTS[test][0]
        _expect(set(c) == {"test", "column"} | ({needs} if needs else set()), f"{where}: {test} needs column and {needs}")
        _expect(c["column"] in columns, f"{where}: unknown column {c['column']!r} of {table!r}")
        number = isinstance(c.get(needs), (int, float)) and not isinstance(c.get(needs), bool)
        _expect(test not in ("below", "above", "older_than") or number, f"{where}: {test} needs a number")
        _expect(test != "one_of" or isinstance(c["values"], list) and bool(c["values"]), f"{where}: one_of needs a list")


def check_rules(rules: Sequence[Rule]) -> None:
    """Raise ``InvalidRule`` unless every rule can run and has a name of its own."""
    names = [rule.get("view_name") for rule in rules]
    for rule, name in zip(rules, names):
        _expect(isinstance(name, str) and re.fullmatch(r"[a-z][a-z0-9_]*", name) is not None, f"bad view_name {name!r}")
        _expect(name not in DETECTOR_NAMES and names.count(name) == 1, f"the view_name {name!r} is taken")
        _expect(set(rule) == {"view_name", "issue_description", "table", "where"}, f"{name}: a rule has four fields")
        _expect(isinstance(rule["issue_description"], str), f"{name}: issue_description must be text")
        _check_conditions(rule["where"], rule["table"], name)


def _matching(tables: Tables, table: str, conditions: Sequence[Rule], options: Options) -> DataFrame:
    rows = tables[table]
    plain = [c for c in conditions if c["test"] in _TESTS]
    for c in plain:
        needs, compiled = _TESTS[c["test"]]
        rows = rows.where(compiled(F.col(c["column"]), c.get(needs), options))
    for c in (c for c in conditions if c["test"] in _LINKS):
        # One row for each linked id: a hot reference is folded before it is dealt out.
        ids = _matching(tables, c["table"], c.get("where", []), options).select(F.col(c["column"]).alias("_id"))
        ids = ids.where("_id is not null").distinct()
        rows = rows.join(ids, rows[c["on"]] == ids["_id"], _LINKS[c["test"]])
    return rows


def run_rule(rule: Rule, tables: Tables, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """view_name, record_id and issue_description: one row for each row that breaks the rule."""
    found = _matching(tables, rule["table"], rule["where"], options)
    return found.select(
        F.lit(rule["view_name"]).alias("view_name"),
        F.col(KEY_COLUMN[rule["table"]]).alias("record_id"),
        F.lit(rule["issue_description"]).alias("issue_description"),
    )


def run_rules(spark: SparkSession, rules: Sequence[Rule], tables: Tables, store: str, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Store each rule's findings as ``issues_<view_name>``, in place of earlier ones, and return them all."""
    check_rules(rules)
    stamp = F.lit(capture_text(options.as_of)).alias("captured_at")
    for rule in rules:
        write_table(run_rule(rule, tables, options).select("record_id", "issue_description", stamp), store, snapshot_table(rule["view_name"]))
    stored = [
        read_stored(spark, store, snapshot_table(rule["view_name"])).select(F.lit(rule["view_name"]).alias("view_name"), "record_id", "issue_description")
        for rule in rules
    ]
    empty = spark.createDataFrame([], "view_name string, record_id string, issue_description string")
    return union_all(stored or [empty])
