"""The change feed: validation, quarantine and merge of upserts and deletes into the entity tables.

``record_changes`` carries full record images (``payload``, a JSON object) for products,
inventory_lines and sales_orders. Rows with one ``seq`` are redelivered copies of one change.

Per record the *deciding* change is the valid change with the latest ``changed_at``, ties to
the larger ``seq``; it is one grouped ``max`` over a struct, which combines map-side, so the
stock line that receives a large share of the feed costs one partial row per task. A merge is
then an anti-join (records without a deciding change keep their row) plus the upserted images;
deletes simply drop. The result depends only on the set of valid changes, never on their
delivery order, so a re-run or a redelivered batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invlint.functions.parsing import json_object
from invlint.plans.detectors import DEFAULT_OPTIONS, DETECTORS, Options, Tables, run_detector
from invlint.operators.checks import union_all
from invlint.sources.tables import ENTITY_COLUMNS, KEY_COLUMN

# Entities the feed may change.
FEED_ENTITIES = ("products", "inventory_lines", "sales_orders")
FEED_OPS = ("upsert", "delete")
FEED_FIELDS = ("seq", "entity", "record_id", "op", "changed_at", "payload")


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies (equal in every column) dropped."""
    return feed.dropDuplicates(["seq"])


def _key_of(entity: Column, image: Column) -> Column:
    branch = F
    for name in FEED_ENTITIES:
        branch = branch.when(entity == name, image.getItem(KEY_COLUMN[name]))
    return branch


def rejection_reason(df: DataFrame) -> Column:
    """The first reason a change is invalid, or NULL when it is valid."""
    image = json_object(F.col("payload"))
    key = _key_of(F.col("entity"), image)
    upsert = F.col("op") == "upsert"
    return (
        F.when(~F.coalesce(F.col("entity").isin(*FEED_ENTITIES), F.lit(False)), F.lit("unknown_entity"))
        .when(~F.coalesce(F.col("op").isin(*FEED_OPS), F.lit(False)), F.lit("unknown_op"))
        .when(upsert & F.col("payload").isNull(), F.lit("missing_payload"))
        .when(upsert & image.isNull(), F.lit("invalid_json"))
        .when(upsert & ~F.coalesce(key == F.col("record_id"), F.lit(False)), F.lit("id_mismatch"))
    )


def with_reason(feed: DataFrame) -> DataFrame:
    """The feed with ``reason`` (NULL for a valid change)."""
    return feed.withColumn("reason", rejection_reason(feed))


def quarantine(feed: DataFrame) -> DataFrame:
    """One row per distinct invalid seq: seq, entity, record_id, op, changed_at, reason."""
    checked = with_reason(distinct_changes(feed))
    return checked.where(F.col("reason").isNotNull()).select(
        "seq", "entity", "record_id", "op", "changed_at", "reason"
    )


def valid_changes(feed: DataFrame) -> DataFrame:
    """The valid changes, one row per seq, with all feed columns."""
    checked = with_reason(distinct_changes(feed))
    return checked.where(F.col("reason").isNull()).select(*FEED_FIELDS)


def deciding_changes(valid: DataFrame, entity: str) -> DataFrame:
    """Per record of ``entity``: record_id, changed_at, seq, op and payload of its deciding change."""
    latest = (
        valid.where(F.col("entity") == entity)
        .groupBy("record_id")
        .agg(F.max(F.struct("changed_at", "seq", "op", "payload")).alias("d"))
    )
    return latest.select("record_id", "d.changed_at", "d.seq", "d.op", "d.payload")


def image_cells(entity: str) -> list[Column]:
    """The entity's declared columns as a payload sets them (absent or null keys give NULL)."""
    image = json_object(F.col("payload"))
    cells = []
    for name, kind in ENTITY_COLUMNS[entity]:
        value = image.getItem(name)
        cells.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return cells


def image_row(deciding: DataFrame, entity: str) -> DataFrame:
    """The rows that upserts set."""
    return deciding.where(F.col("op") == "upsert").select(*image_cells(entity))


def merge_entity(table: DataFrame, deciding: DataFrame, entity: str) -> DataFrame:
    """The entity table after its deciding changes: untouched rows kept, upserts set, deletes gone."""
    key = KEY_COLUMN[entity]
    kept = table.join(deciding.select(F.col("record_id").alias(key)), key, "left_anti")
    return kept.unionByName(image_row(deciding, entity))


def merge_feed(tables: Tables, feed: DataFrame) -> dict[str, DataFrame]:
    """products, inventory_lines and sales_orders as they stand after the feed.

    Redelivered copies stay in, as the deciding change is the same with them.
    """
    valid = with_reason(feed).where(F.col("reason").isNull())
    return {
        entity: merge_entity(tables[entity], deciding_changes(valid, entity), entity)
        for entity in FEED_ENTITIES
    }


def detector_counts(tables: Tables, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """view_name, issue_count for all fourteen detectors on ``tables``, zeros included."""
    return union_all(
        [
            run_detector(d.name, tables, options, ordered=False)
            .agg(F.count(F.lit(1)).alias("issue_count"))
            .select(F.lit(d.name).alias("view_name"), "issue_count")
            for d in DETECTORS
        ]
    )
