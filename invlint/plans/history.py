"""Every version that a record has had, with its period of validity, rebuilt from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invlint.operators.timeline import neighbour
from invlint.plans.detectors import Tables
from invlint.plans.feed import FEED_ENTITIES, image_cells, valid_changes
from invlint.sources.store import cut_lineage
from invlint.sources.tables import KEY_COLUMN


def _hour(at: str) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(3_600_000_000))


def record_versions(table: DataFrame, valid: DataFrame, entity: str) -> DataFrame:
    """The versions of ``entity``'s records: its columns, valid_from and valid_to.

    The stored row is a record's first version, with ``valid_from`` NULL. An upsert starts a version
    unless it repeats the values in force; a version ends when the next one starts or a delete comes,
    and is still in force where ``valid_to`` is NULL. Of changes made at one time the one with the
    largest seq counts, so neither the order nor the repetition of deliveries matters.
    """
    changes = valid.where(F.col("entity") == entity).groupBy("record_id", "changed_at")
    changes = changes.agg(F.max(F.struct("seq", "op", "payload")).alias("last")).select("record_id", "changed_at", "last.op", "last.payload")
    image = F.when(F.col("op") == "upsert", F.struct(*image_cells(entity)))
    first = table.select(F.col(KEY_COLUMN[entity]).alias("record_id"), F.lit(None).cast("timestamp").alias("changed_at"), F.struct(*table.columns).alias("row"))
    events = first.unionByName(changes.select("record_id", "changed_at", image.alias("row")))
    # A delete has no row; what does not differ from the row before it starts and ends nothing.
    events = neighbour(events, "record_id", "changed_at", F.col("row"), "before", _hour("changed_at"))
    events = events.where(~F.col("row").eqNullSafe(F.col("before"))).select("record_id", "changed_at", "row")
    events = neighbour(events, "record_id", "changed_at", F.col("changed_at"), "valid_to", _hour("changed_at"), later=True)
    return events.where("row is not null").select("row.*", F.col("changed_at").alias("valid_from"), "valid_to")


def record_histories(tables: Tables, feed: DataFrame) -> dict[str, DataFrame]:
    """The versions of products, inventory_lines and sales_orders under the changes of ``feed``."""
    valid = cut_lineage(feed.sparkSession, valid_changes(feed))
    return {entity: record_versions(tables[entity], valid, entity) for entity in FEED_ENTITIES}


def as_of(versions: DataFrame, moment: Column) -> DataFrame:
    """The rows that were in force at a moment, without their periods."""
    begun = F.coalesce(F.col("valid_from") <= moment, F.lit(True))
    open_ = F.coalesce(F.col("valid_to") > moment, F.lit(True))
    return versions.where(begun & open_).drop("valid_from", "valid_to")
