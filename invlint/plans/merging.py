"""Merging of duplicate records: one survives, every reference moves to it, every changed cell is logged.

A merge is approved as rows ``(old_id, new_id)``: the record that goes and the one that takes its place.
Tables are rewritten by joins with these rows on each referencing column. They are stored first, so
that adaptive execution may split a reference held by a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import capture_text
from invlint.operators.checks import present_text, union_all
from invlint.plans.detectors import DEFAULT_AS_OF, Tables
from invlint.plans.integrity import FOREIGN_KEYS
from invlint.sources.store import cut_lineage, read_stored, write_part, write_table
from invlint.sources.tables import KEY_COLUMN

MERGE_LOG = "merge_log"


class InvalidMerge(ValueError):
    """Raised when an approved merge cannot be carried out; nothing was written."""


def same_name_merges(records: DataFrame, key: str) -> DataFrame:
    """Merges (old_id, new_id) of all records that share an exact name, neither NULL nor ''.

    The record with the greatest last-modified text survives, by code point and NULL lowest, then the
    one with the smallest id. Names are aggregated in two steps that combine on the map side, and names
    held by one record only are dropped before the join, so a placeholder name is no hot aggregate.
    """
    named = records.where(present_text(F.col("name")))
    newest = (
        named.groupBy("name", "last_modified_date_time")
        .agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("n"))
        .groupBy("name")
        .agg(F.max(F.struct("last_modified_date_time", "id")).alias("newest"), F.sum("n").alias("n"))
        .where(F.col("n") > 1)
        .select("name", F.col("newest.id").alias("new_id"))
    )
    newest = cut_lineage(records.sparkSession, newest)
    found = named.select("name", F.col(key).alias("old_id")).join(newest, "name")
    return found.where("old_id <> new_id").select("old_id", "new_id")


def _check(merges: DataFrame, records: DataFrame, key: str, table: str) -> None:
    """Each record must go once at most, and into a known record that stays."""
    repeated = merges.groupBy("old_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if not repeated.isEmpty():
        raise InvalidMerge(f"a record of {table!r} is to be merged twice")
    targets = merges.select("new_id").distinct()
    if not targets.join(merges, targets["new_id"] == merges["old_id"], "left_semi").isEmpty():
        raise InvalidMerge(f"a record of {table!r} is to be merged into one that goes itself")
    ends = merges.select(F.explode(F.array("old_id", "new_id")).alias(key)).distinct()
    if not ends.join(records, key, "left_anti").isEmpty():
        raise InvalidMerge(f"a merge names a record that {table!r} does not have")


def _moved(table: DataFrame, columns: Mapping[str, DataFrame]) -> DataFrame:
    """``table`` with the referencing ``columns`` set to the survivors' ids."""
    names = table.columns
    for column, merges in columns.items():
        to = merges.select(F.col("old_id").alias(column), F.col("new_id").alias("_new_id"))
        table = table.join(to, column, "left").withColumn(column, F.coalesce("_new_id", column)).drop("_new_id")
    return table.select(names)


def merge_records(
    spark: SparkSession, tables: Tables, merges: Mapping[str, DataFrame], store: str, batch: str = capture_text(DEFAULT_AS_OF)
) -> DataFrame:
    """Carry out approved ``merges``, given by table, and store every table they concern.

    Merged records are removed, and each column that refers to them is set to the survivor's id; nothing
    else changes. Returns the changed cells as stored in the audit log, one row each: table_name,
    record_id (before the merge), field, old_value, new_value. A removed record has one row, for its id.
    The log keeps batches apart, so a batch that is made again replaces its own rows. Raises
    ``InvalidMerge``, with nothing written, if a merge is ambiguous or names an unknown record.
    """
    merges = {table: cut_lineage(spark, rows.select("old_id", "new_id").where("old_id <> new_id")) for table, rows in merges.items()}
    for table, rows in merges.items():
        _check(rows, tables[table], KEY_COLUMN[table], table)
    references: dict[str, dict[str, DataFrame]] = {}
    for table, column, target in FOREIGN_KEYS:
        if target in merges:
            references.setdefault(table, {})[column] = merges[target]

    log, changed = [], {}
    for table in dict.fromkeys([*merges, *references]):
        key, after = KEY_COLUMN[table], tables[table]
        if table in merges:
            after = after.join(merges[table].select(F.col("old_id").alias(key)), key, "left_anti").select(after.columns)
            log.append(merges[table].select(F.lit(table).alias("table_name"), F.col("old_id").alias("record_id"), F.lit(key).alias("field"), "old_id", "new_id"))
        for column, rows in references.get(table, {}).items():
            held = tables[table].select(F.col(key).alias("record_id"), F.col(column).alias("old_id"))
            log.append(held.join(rows, "old_id").select(F.lit(table).alias("table_name"), "record_id", F.lit(column).alias("field"), "old_id", "new_id"))
        changed[table] = _moved(after, references.get(table, {}))
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda table: write_table(changed[table], store, table), changed))
    rows = union_all(log).withColumnsRenamed({"old_id": "old_value", "new_id": "new_value"})
    logged = write_part(rows.withColumn("batch", F.lit(batch)), store, MERGE_LOG, "batch")
    return logged.where(F.col("batch") == batch).drop("batch")


def merged_tables(spark: SparkSession, tables: Tables, store: str) -> dict[str, DataFrame]:
    """``tables`` with those that a merge of products, vendors and customers stores in place of the old."""
    concerned = {"products", "vendor_accounts", "customers"} | {table for table, _, target in FOREIGN_KEYS if target in ("products", "vendor_accounts", "customers")}
    return {name: read_stored(spark, store, name) if name in concerned else table for name, table in tables.items()}
