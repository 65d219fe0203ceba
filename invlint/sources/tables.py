"""Declared schemas of the inventory entity tables and the change feed, and their loader.

Every table is read with its declared columns only: ``is_active`` becomes an int, every other
entity column a string, extra columns are ignored and a missing declared column fails the load.
Schemas are declared, never inferred, so a sync that renames a column is caught at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of the eleven entity tables, in order; the first column is the record id.
ENTITY_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "products": [
        ("product_id", "string"),
        ("name", "string"),
        ("sku", "string"),
        ("item_type", "string"),
        ("is_active", "int"),
        ("standard_uom_name", "string"),
        ("last_modified_date_time", "string"),
    ],
    "vendor_accounts": [
        ("vendor_id", "string"),
        ("name", "string"),
        ("vendor_code", "string"),
        ("is_active", "int"),
        ("last_modified_date_time", "string"),
    ],
    "customers": [
        ("customer_id", "string"),
        ("name", "string"),
        ("customer_code", "string"),
        ("is_active", "int"),
        ("last_modified_date_time", "string"),
    ],
    "locations": [
        ("location_id", "string"),
        ("name", "string"),
        ("is_active", "int"),
    ],
    "vendor_items": [
        ("vendor_item_id", "string"),
        ("vendor_id", "string"),
        ("product_id", "string"),
        ("cost", "string"),
    ],
    "item_boms": [
        ("item_bom_id", "string"),
        ("product_id", "string"),
        ("child_product_id", "string"),
        ("uom_name", "string"),
    ],
    "inventory_lines": [
        ("inventory_line_id", "string"),
        ("product_id", "string"),
        ("location_id", "string"),
        ("quantity_on_hand", "string"),
    ],
    "purchase_orders": [
        ("purchase_order_id", "string"),
        ("vendor_id", "string"),
        ("order_number", "string"),
        ("status", "string"),
        ("order_date", "string"),
    ],
    "sales_orders": [
        ("sales_order_id", "string"),
        ("customer_id", "string"),
        ("order_number", "string"),
        ("status", "string"),
        ("order_date", "string"),
    ],
    "purchase_order_lines": [
        ("purchase_order_line_id", "string"),
        ("purchase_order_id", "string"),
        ("product_id", "string"),
    ],
    "sales_order_lines": [
        ("sales_order_line_id", "string"),
        ("sales_order_id", "string"),
        ("product_id", "string"),
    ],
}

# The change feed of the hosted service: one row per delivered change.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("seq", "bigint"),
    ("entity", "string"),
    ("record_id", "string"),
    ("op", "string"),
    ("changed_at", "timestamp"),
    ("payload", "string"),
]

ENTITY_TABLES: list[str] = list(ENTITY_COLUMNS)
KEY_COLUMN: dict[str, str] = {name: cols[0][0] for name, cols in ENTITY_COLUMNS.items()}


def ddl(columns: Iterable[tuple[str, str]]) -> str:
    """DDL string of a column list, e.g. ``'product_id string, is_active int'``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def conform(df: DataFrame, columns: list[tuple[str, str]], table: str) -> DataFrame:
    """Select the declared columns in order with their declared types.

    Raises ``ValueError`` when a declared column is missing; extra columns are dropped.
    """
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks declared columns {missing}")
    return df.select([F.col(f"`{name}`").cast(kind).alias(name) for name, kind in columns])


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan ``{root}/{table}.parquet`` with the table's declared schema."""
    columns = FEED_COLUMNS if table == "record_changes" else ENTITY_COLUMNS[table]
    return conform(spark.read.parquet(f"{root}/{table}.parquet"), columns, table)


def load_tables(
    spark: SparkSession, root: str, tables: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Lazily scan the entity tables (all eleven by default) stored as Parquet under ``root``."""
    names = ENTITY_TABLES if tables is None else list(tables)
    return {name: read_table(spark, root, name) for name in names}


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The eleven entity tables with no rows, for dry runs and tests of empty input."""
    return {
        name: spark.createDataFrame([], ddl(cols)) for name, cols in ENTITY_COLUMNS.items()
    }


def load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per loaded table: table_name, row_count, column_count (declared columns).

    All counts are computed in one Spark job: each table contributes one global aggregate
    and the fourteen-way union is collected by the caller only as a small result.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(ENTITY_COLUMNS.get(name, df.columns))).cast("int").alias("column_count"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
