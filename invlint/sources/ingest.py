"""Full-refresh ingestion of exported entity tables: JSON Lines or CSV in, typed Parquet out.

Each export is read with its table's declared schema, never inferred, and replaces the stored
table. NULL and '' stay apart, and text (spaces, case, Unicode, line breaks) is kept exactly.
Records that cannot be read are kept aside in ``rejected_<table>`` instead of being stored.

The records of all exports are counted and every declared column is checked before any stored
table is written, so a bad export fails without replacing one. A JSON Lines export is read
twice (check, then write); a CSV export is parsed once into a Parquet step first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import json_object
from invlint.sources.store import cut_lineage, write_table
from invlint.sources.tables import ENTITY_COLUMNS, conform

REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint"

# Text that marks NULL in a CSV export: an empty, unquoted field. A quoted empty field ("")
# reads as '' because it never equals this marker.
CSV_NULL_MARKER = "\u0000NULL\u0000"


class ExportError(ValueError):
    """Raised when an export lacks a declared column; nothing was stored."""


def _unreadable(columns: list[tuple[str, str]], cell: Callable[[str], Column]) -> Column:
    """True when a declared column that is not text holds something that its type can't read."""
    found = F.lit(False)
    for name, kind in columns:
        if kind != "string":
            found = found | (cell(name).isNotNull() & cell(name).try_cast(kind).isNull())
    return found


def _store(spark: SparkSession, store: str, checked: list[tuple[str, DataFrame, DataFrame, int, int]]) -> DataFrame:
    """Replace the stored tables and their rejects, those of an earlier run included."""
    for table, good, bad, _, _ in checked:
        write_table(good, store, table)
        write_table(bad, store, f"rejected_{table}")
    report = [(table, read, read - rejected, rejected) for table, _, _, read, rejected in checked]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def ingest_jsonl(spark: SparkSession, exports: Mapping[str, str], store: str) -> DataFrame:
    """Replace each stored table with its JSON Lines export; one report row per table.

    ``exports`` maps a table name to its export path (a file, folder or glob). A line that is
    not one JSON object, or has an int column that is not an integer, is rejected; an absent key
    reads as NULL and unknown keys are ignored. Raises ``ExportError``, with nothing stored, when
    a declared column is a key of no line.
    """
    checked = []
    for table, path in exports.items():
        columns = ENTITY_COLUMNS[table]
        fields = F.col("_fields")
        parsed = spark.read.text(path).select("value", json_object(F.col("value")).alias("_fields"))
        parsed = parsed.withColumn("_rejected", fields.isNull() | _unreadable(columns, fields.getItem))
        stats = parsed.agg(
            F.count(F.lit(1)).alias("_read"),
            F.count(F.when(F.col("_rejected"), True)).alias("_rejected"),
            *[F.max(F.coalesce(F.map_contains_key("_fields", name), F.lit(False))).alias(name) for name, _ in columns],
        ).first()
        missing = [name for name, _ in columns if stats["_read"] and not stats[name]]
        if missing:
            raise ExportError(f"export of {table!r} has no key {missing}")
        cells = [fields.getItem(name).try_cast(kind).alias(name) for name, kind in columns]
        good = parsed.where(~F.col("_rejected")).select(*cells)
        bad = parsed.where(F.col("_rejected")).select(F.col("value").alias("line"))
        checked.append((table, good, bad, stats["_read"], stats["_rejected"]))
    return _store(spark, store, checked)


def ingest_csv(spark: SparkSession, exports: Mapping[str, str], store: str) -> DataFrame:
    """Replace each stored table with its CSV export (header row, '"' quoting); one report row each.

    Columns are matched by header name, so column order may differ; extra columns are dropped.
    A record with the wrong number of fields, or with an int column that is not an integer,
    is rejected. Quoted values may span lines, which
    makes each file one read task, so large exports should arrive as many part files.
    Raises ``ExportError``, with nothing stored, when a header lacks a declared column.
    """
    checked = []
    for table, path in exports.items():
        columns = ENTITY_COLUMNS[table]
        header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
        missing = [name for name, _ in columns if name not in header]
        if missing:
            raise ExportError(f"export of {table!r} lacks columns {missing}")
        schema = ", ".join(f"`{name}` string" for name in header) + ", `_corrupt` string"
        records = (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", CSV_NULL_MARKER)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt")
            .csv(path)
        )
        # Parse once into a Parquet step: the parser sees every field of every record,
        # so too many or too few fields are always caught, and the later passes read columns.
        staged = cut_lineage(spark, records)
        unreadable = _unreadable(columns, lambda name: F.col(f"`{name}`"))
        staged = staged.withColumn("_rejected", F.col("_corrupt").isNotNull() | unreadable)
        stats = staged.agg(
            F.count(F.lit(1)).alias("_read"), F.count(F.when(F.col("_rejected"), True)).alias("_rejected")
        ).first()
        good = conform(staged.where(~F.col("_rejected")), columns, table)
        bad = staged.where(F.col("_rejected")).select(
            F.coalesce(F.col("_corrupt"), F.to_json(F.struct(*[F.col(f"`{h}`") for h in header]))).alias("record")
        )
        checked.append((table, good, bad, stats["_read"], stats["_rejected"]))
    return _store(spark, store, checked)
