"""Resolve stage: validate and apply cell corrections, and keep an audit log of every change.

A fix is a row ``(record_id, field, new_value)``: set one cell of one record, or clear it when
``new_value`` is NULL. A batch is checked whole before anything is written, and each change
that reaches a stored table is logged as one audit row per cell.

All steps are joins and aggregates on the record key; the fixes of one record are folded into
one map first, so applying a batch is a single left join against the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import as_of_millis
from invlint.plans.detectors import DEFAULT_OPTIONS, Options, Tables, run_detector
from invlint.plans.snapshot import read_summary, release
from invlint.sources.store import append_table, cut_lineage, read_stored, write_table

FIX_SCHEMA = "record_id string, field string, new_value string"
CHANGELOG_TABLE = "changelog"
REASONS = ("key_field", "unknown_field", "unknown_record", "repeated_cell")


class InvalidFixes(ValueError):
    """Raised when a batch of fixes holds at least one invalid fix; nothing was written."""


def fix_rejections(table: DataFrame, key: str, fixes: DataFrame) -> DataFrame:
    """Every invalid fix with the first reason that applies.

    Reasons, in order: ``key_field`` (the fix names the key), ``unknown_field`` (not a column;
    exact names), ``unknown_record`` (no row has that key), ``repeated_cell`` (another fix
    that is otherwise valid names the same record and field; each such fix is listed).
    """
    columns = [c for c in table.columns]
    keys = table.select(F.col(key).alias("record_id"), F.lit(True).alias("_known")).distinct()
    checked = fixes.join(keys, "record_id", "left").withColumn(
        "reason",
        F.when(F.col("field") == key, F.lit("key_field"))
        .when(~F.col("field").isin(*columns) | F.col("field").isNull(), F.lit("unknown_field"))
        .when(F.col("_known").isNull(), F.lit("unknown_record")),
    )
    repeats = (
        checked.where(F.col("reason").isNull())
        .groupBy("record_id", "field")
        .agg(F.count(F.lit(1)).alias("_fixes"))
        .where(F.col("_fixes") > 1)
    )
    out = checked.join(repeats, ["record_id", "field"], "left").withColumn(
        "reason",
        F.coalesce(F.col("reason"), F.when(F.col("_fixes").isNotNull(), F.lit("repeated_cell"))),
    )
    return out.where(F.col("reason").isNotNull()).select("record_id", "field", "new_value", "reason")


def apply_fixes(table: DataFrame, key: str, fixes: DataFrame) -> DataFrame:
    """The table with the fixes applied; raises ``InvalidFixes`` if any fix is invalid.

    Every row and every untouched cell is kept as it was; no row is added or removed.
    """
    if not fix_rejections(table, key, fixes).isEmpty():
        raise InvalidFixes("the batch holds invalid fixes; see fix_rejections")
    per_record = fixes.groupBy("record_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "new_value"))).alias("_fix")
    )
    joined = table.join(per_record, table[key] == per_record["record_id"], "left")
    kinds = dict(table.dtypes)
    cells = []
    for c in table.columns:
        if c == key:
            cells.append(table[key].alias(key))
            continue
        fixed = F.col("_fix").getItem(c).cast(kinds[c])
        cells.append(
            F.when(F.coalesce(F.map_contains_key("_fix", F.lit(c)), F.lit(False)), fixed)
            .otherwise(table[c])
            .alias(c)
        )
    return joined.select(cells)


def negative_stock_fixes(tables: Tables, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """The standard resolution of negative stock: set each flagged line's quantity to '0'."""
    found = run_detector("inventory_negative_stock", tables, options, ordered=False)
    return found.select(
        F.col("inventory_line_id").alias("record_id"),
        F.lit("quantity_on_hand").alias("field"),
        F.lit("0").alias("new_value"),
    )


def changelog(
    before: DataFrame,
    after: DataFrame,
    key: str,
    as_of: datetime | str | None = None,
    change_times: DataFrame | None = None,
) -> DataFrame:
    """One audit row per changed cell between two versions of a table.

    Columns: record_id, field, change_type ('insert', 'update' or 'delete'), old_value,
    new_value (as text) and changed_at. A record in both versions logs each non-key column
    whose values differ (NULL to a value counts, NULL to NULL does not); a record only in
    ``after`` logs each non-NULL cell, key included, as an insert; one only in ``before`` each
    non-NULL cell as a delete. ``changed_at`` is ``as_of``, or per record from
    ``change_times`` (record_id, changed_at) when given.
    """
    columns = before.columns
    b = before.select([F.col(c).cast("string").alias(f"b_{c}") for c in columns]).withColumn("_in_b", F.lit(True))
    a = after.select([F.col(c).cast("string").alias(f"a_{c}") for c in columns]).withColumn("_in_a", F.lit(True))
    joined = b.join(a, b[f"b_{key}"] == a[f"a_{key}"], "full_outer")
    kind = (
        F.when(F.col("_in_b").isNull(), F.lit("insert"))
        .when(F.col("_in_a").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("field"), F.col(f"b_{c}").alias("old_value"), F.col(f"a_{c}").alias("new_value"))
            for c in columns
        ]
    )
    rows = joined.select(
        F.coalesce(F.col(f"b_{key}"), F.col(f"a_{key}")).alias("record_id"),
        kind.alias("change_type"),
        F.explode(cells).alias("cell"),
    ).select("record_id", "cell.field", "change_type", "cell.old_value", "cell.new_value")
    changed = (
        ((F.col("change_type") == "update") & (F.col("field") != key) & ~F.col("old_value").eqNullSafe(F.col("new_value")))
        | ((F.col("change_type") == "insert") & F.col("new_value").isNotNull())
        | ((F.col("change_type") == "delete") & F.col("old_value").isNotNull())
    )
    rows = rows.where(changed)
    if change_times is not None:
        return rows.join(change_times.select("record_id", "changed_at"), "record_id", "left").select(
            "record_id", "field", "change_type", "old_value", "new_value", "changed_at"
        )
    stamp = F.timestamp_millis(F.lit(as_of_millis(as_of or DEFAULT_OPTIONS.as_of)))
    return rows.withColumn("changed_at", stamp)


def revert_batch(table: DataFrame, key: str, logged: DataFrame) -> DataFrame:
    """What undoing a logged batch of corrections would do to each of its cells.

    ``logged`` holds audit rows of updates. A cell goes back to its logged old value only if it still has
    the value the batch gave it, compared as text with NULL equal to NULL. Returns record_id, field,
    found_value, final_value and outcome: 'reverted', 'changed_since' (the cell is left alone) or
    'record_deleted' (both values NULL).
    """
    cells = F.map_from_arrays(F.array(*[F.lit(c) for c in table.columns]), F.array(*[F.col(c).cast("string") for c in table.columns]))
    now = table.select(F.col(key).alias("record_id"), cells.alias("cells"))
    batch = logged.where("change_type = 'update'").select("record_id", "field", "old_value", "new_value")
    found = batch.join(now, "record_id", "left").withColumn("found_value", F.expr("cells[field]"))
    outcome = (
        F.when(F.col("cells").isNull(), F.lit("record_deleted"))
        .when(F.col("found_value").eqNullSafe(F.col("new_value")), F.lit("reverted"))
        .otherwise(F.lit("changed_since"))
    )
    final = F.when(F.col("outcome") == "reverted", F.col("old_value")).otherwise(F.col("found_value"))
    return found.withColumn("outcome", outcome).select("record_id", "field", "found_value", final.alias("final_value"), "outcome")


def revert_fixes(
    spark: SparkSession, table: DataFrame, key: str, logged: DataFrame, store: str, name: str, as_of: datetime | str
) -> DataFrame:
    """Undo a logged batch: store the table as ``name`` after the undo and log each cell that went back.

    Returns the outcome of every cell of the batch (see ``revert_batch``).
    """
    outcomes = cut_lineage(spark, revert_batch(table, key, logged))
    undone = outcomes.where("outcome = 'reverted'")
    fixes = undone.select("record_id", "field", F.col("final_value").alias("new_value"))
    write_table(cut_lineage(spark, apply_fixes(table, key, fixes)), store, name)
    rows = undone.select("record_id", "field", F.lit("update").alias("change_type"), F.col("found_value").alias("old_value"), F.col("final_value").alias("new_value"))
    append_table(rows.withColumn("changed_at", F.timestamp_millis(F.lit(as_of_millis(as_of)))), store, CHANGELOG_TABLE)
    return outcomes


def record_changes(
    spark: SparkSession, store: str, before: DataFrame, after: DataFrame, key: str, as_of: datetime | str
) -> DataFrame:
    """Append the changelog of ``before`` to ``after`` to the stored audit log; return those rows."""
    rows = changelog(before, after, key, as_of)
    append_table(rows, store, CHANGELOG_TABLE)
    return rows


def _with_options(options: Options, as_of: datetime | str) -> Options:
    return Options(
        as_of=as_of,
        max_age_days=options.max_age_days,
        item_types=options.item_types,
        open_statuses=options.open_statuses,
    )


def resolve_cycle(
    spark: SparkSession,
    tables: Tables,
    store: str,
    as_of: datetime | str,
    options: Options = DEFAULT_OPTIONS,
    released: str | None = None,
) -> DataFrame:
    """Fix negative stock, log the changes and re-snapshot.

    1. release run on the tables as they are (snapshots and the summary: the 'before'), unless
       ``released`` names the store of such a run of these tables at this ``as_of``;
    2. build and apply the negative-stock fixes, store the corrected inventory_lines;
    3. append the changelog of that correction to the audit log;
    4. release run again on the corrected tables (the 'after').

    Returns view_name, issue_count_before, issue_count_after for all fourteen detectors.
    """
    options = _with_options(options, as_of)
    if released is None:
        release(spark, tables, store, as_of, options)
    before = read_summary(spark, released or store).select(
        "view_name", F.col("issue_count").alias("issue_count_before")
    )
    # Keep the 'before' counts apart from the summary the second run replaces.
    write_table(before, store, "resolve_counts_before")
    before = read_stored(spark, store, "resolve_counts_before")

    lines = tables["inventory_lines"]
    fixed = apply_fixes(lines, "inventory_line_id", negative_stock_fixes(tables, options))
    write_table(fixed, store, "inventory_lines_corrected")
    corrected = read_stored(spark, store, "inventory_lines_corrected")
    record_changes(spark, store, lines, corrected, "inventory_line_id", as_of)

    after_tables = dict(tables)
    after_tables["inventory_lines"] = corrected
    release(spark, after_tables, store, as_of, options)
    after = read_summary(spark, store).select("view_name", F.col("issue_count").alias("issue_count_after"))
    return before.join(after, "view_name", "full_outer").select(
        "view_name", "issue_count_before", "issue_count_after"
    )
