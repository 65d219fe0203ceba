"""The change feed read as a stream: dedup, alerts, hourly counts, late changes and live merge.

Every stream keeps its progress in a checkpoint folder under the store, so it can be stopped
and restarted at any point: a restart resumes from the last committed micro-batch, and every
sink is exactly-once (the Parquet file sink's commit log, or ``foreachBatch`` writes that
overwrite the folder of their own ``batch_id`` and so can be repeated safely).

Stage one drops redelivered copies (rows equal in ``seq``) however late they or their originals
come: each micro-batch is compared with the stored changes of the time span it covers. Every other
stream reads the stored distinct changes as its source.

Runs use the ``availableNow`` trigger: they process everything delivered so far, in as many
micro-batches as the source limits allow, and stop; scheduling them again continues.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invlint.functions.parsing import lenient_real
from invlint.plans import feed
from invlint.sources.store import read_stored, table_path, write_table
from invlint.sources.tables import ENTITY_COLUMNS, FEED_COLUMNS, ddl

LATENESS = "72 hours"
DEDUP_TABLE = "feed_changes"


def checkpoint(store: str, name: str) -> str:
    """Checkpoint folder of one stream inside a store."""
    return posixpath.join(store, "_checkpoints", name)


def read_feed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The raw feed as a stream from a folder of Parquet files (or a glob naming them)."""
    reader = spark.readStream.schema(ddl(FEED_COLUMNS))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, name: str, store: str) -> None:
    query = writer.option("checkpointLocation", checkpoint(store, name)).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_path(store: str, batch_id: int) -> str:
    return posixpath.join(table_path(store, DEDUP_TABLE), f"batch-{batch_id:09d}")


def dedup_feed(spark: SparkSession, source: str, store: str, max_files: int | None = None) -> DataFrame:
    """Stream the feed into the stored table of distinct changes; return that table.

    Each micro-batch writes a folder of its own, which a repeat of the batch overwrites. Copies
    share ``changed_at``, so only stored changes within the batch's span of it are read.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = batch.dropDuplicates(["seq"])
        if batch_id:
            low, high = batch.agg(F.min("changed_at"), F.max("changed_at")).first()
            known = session.read.schema(ddl(FEED_COLUMNS)).parquet(*[_batch_path(store, k) for k in range(batch_id)])
            within = F.col("changed_at").isNull() | F.col("changed_at").between(F.lit(low), F.lit(high))
            fresh = fresh.join(known.where(within).select("seq"), "seq", "left_anti").select(batch.columns)
        fresh.write.mode("overwrite").parquet(_batch_path(store, batch_id))

    _run(read_feed_stream(spark, source, max_files).writeStream.foreachBatch(add), DEDUP_TABLE, store)
    table = spark.read.schema(ddl(FEED_COLUMNS)).option("recursiveFileLookup", True)
    return table.parquet(table_path(store, DEDUP_TABLE))


def distinct_change_stream(spark: SparkSession, store: str) -> DataFrame:
    """The stored distinct changes read as a stream.

    There is no per-trigger file limit, so every micro-batch takes whole batches of the dedup stage.
    Each file of such a batch spans the batch's whole event-time range; splitting a batch across
    triggers would move a watermark past rows of files not yet read.
    """
    changes = spark.readStream.schema(ddl(FEED_COLUMNS)).option("recursiveFileLookup", True)
    return changes.parquet(table_path(store, DEDUP_TABLE))


def _stock_upserts(changes: DataFrame) -> DataFrame:
    """Valid inventory_lines upserts with the payload's location and quantity read."""
    checked = changes.withColumn("reason", feed.rejection_reason(changes))
    image = F.from_json(F.col("payload"), "map<string,string>")
    return checked.where(
        F.col("reason").isNull() & (F.col("entity") == "inventory_lines") & (F.col("op") == "upsert")
    ).select(
        "seq",
        F.col("record_id").alias("inventory_line_id"),
        image.getItem("location_id").alias("location_id"),
        lenient_real(image.getItem("quantity_on_hand")).alias("quantity"),
        "changed_at",
    )


ALERT_COLUMNS = ("seq", "inventory_line_id", "location_id", "location_name", "quantity", "changed_at")


def stock_alerts(spark: SparkSession, store: str, locations: DataFrame, kind: str) -> DataFrame:
    """Append alerts for stock changes to a stored table and return it.

    ``kind`` 'negative': the quantity set is below zero. ``kind`` 'phantom': it is above zero at
    a location with is_active = 0. The stream joins the static locations table.
    """
    upserts = _stock_upserts(distinct_change_stream(spark, store))
    places = locations.select("location_id", F.col("name").alias("location_name"), "is_active")
    if kind == "negative":
        alerts = upserts.where(F.col("quantity") < 0).join(places, "location_id", "left")
    elif kind == "phantom":
        inactive = places.where(F.col("is_active") == 0)
        alerts = upserts.where(F.col("quantity") > 0).join(inactive, "location_id", "inner")
    else:
        raise ValueError(f"unknown alert kind {kind!r}")
    name = f"{kind}_stock_alerts"
    writer = alerts.select(*ALERT_COLUMNS).writeStream.format("parquet").option("path", table_path(store, name))
    _run(writer.outputMode("append"), name, store)
    return read_stored(spark, store, name)


def _latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the greatest batch_id (the last update of an upsert log)."""
    latest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, [*keys, "batch_id"]).drop("batch_id")


def _write_batch(df: DataFrame, store: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(table_path(store, table), f"batch_id={batch_id}"))


def _start_log(spark: SparkSession, schema, store: str, table: str) -> None:
    """Give an upsert log an empty first folder, so it can be read before any batch wrote to it."""
    _write_batch(spark.createDataFrame([], schema), store, table, -1)


def change_counts_windowed(spark: SparkSession, store: str) -> DataFrame:
    """Changes per entity and hourly event-time window, with rows up to 72 hours late.

    The aggregate runs in update mode, and each micro-batch writes the windows it changed
    to its own folder of an upsert log; the result takes each window's last written row,
    so windows still open when a run stops are counted too.
    """
    counts = (
        distinct_change_stream(spark, store)
        .withWatermark("changed_at", LATENESS)
        .groupBy("entity", F.window("changed_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count(F.when(F.col("op") == "upsert", True)).alias("upserts"),
            F.count(F.when(F.col("op") == "delete", True)).alias("deletes"),
        )
        .select(
            "entity",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "changes",
            "upserts",
            "deletes",
        )
    )
    table = "change_counts_log"
    _start_log(spark, counts.schema, store, table)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _write_batch(df, store, table, batch_id)
    )
    _run(writer, table, store)
    return _latest_rows(read_stored(spark, store, table), ["entity", "window_start"])


LATE_COLUMNS = ("seq", "entity", "record_id", "changed_at", "newest_seen_at", "lateness_seconds")
#: A record's changes are compared within ranges of 2 ** SEQ_BITS seqs, so a busy record is many small groups.
SEQ_BITS = 10


def _late(changes: DataFrame) -> DataFrame:
    """Changes older than the newest change of the same record that is before them in seq order.

    The newest change before each range of seqs leads the range as a row without seq.
    """
    record = ("entity", "record_id")
    ranged = changes.select("seq", *record, "changed_at", F.shiftright("seq", SEQ_BITS).alias("range"))
    earlier = Window.partitionBy(*record).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    newest = ranged.groupBy(*record, "range").agg(F.max("changed_at").alias("changed_at"))
    leads = newest.select(
        F.lit(None).cast("long").alias("seq"), *record, F.max("changed_at").over(earlier).alias("changed_at"), "range"
    )
    before = Window.partitionBy(*record, "range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.unionByName(leads).withColumn("newest_seen_at", F.max("changed_at").over(before))
    micros = F.unix_micros("newest_seen_at") - F.unix_micros("changed_at")
    late = seen.where(F.col("seq").isNotNull() & (F.col("changed_at") < F.col("newest_seen_at")))
    return late.withColumn("lateness_seconds", F.floor(micros / 1_000_000)).select(*LATE_COLUMNS)


def late_changes(spark: SparkSession, store: str) -> DataFrame:
    """Changes that are older than a change of the same record with a lower seq.

    A batch may bring changes with lower seqs than known ones, which can make those late. So each
    batch judges all stored changes of its records again and writes the late ones to its own
    folder of an upsert log; the result takes the last row written for each seq.
    """
    table = "late_changes_log"

    def judge(batch: DataFrame, batch_id: int) -> None:
        changes = batch
        if batch_id:
            stored = batch.sparkSession.read.schema(ddl(FEED_COLUMNS)).option("recursiveFileLookup", True)
            touched = batch.select(F.col("entity").alias("of"), F.col("record_id").alias("id")).distinct()
            same = F.col("entity").eqNullSafe(F.col("of")) & F.col("record_id").eqNullSafe(F.col("id"))
            changes = stored.parquet(table_path(store, DEDUP_TABLE)).join(touched, same, "left_semi")
        _write_batch(_late(changes), store, table, batch_id)

    changes = distinct_change_stream(spark, store)
    _start_log(spark, _late(spark.createDataFrame([], changes.schema)).schema, store, table)
    _run(changes.writeStream.foreachBatch(judge), table, store)
    return _latest_rows(read_stored(spark, store, table), ["seq"]).select(*LATE_COLUMNS)


def merge_stream(spark: SparkSession, store: str, base: DataFrame, entity: str = "inventory_lines") -> DataFrame:
    """Keep ``entity`` current from the feed stream; return the stored merged table.

    Each micro-batch appends its valid changes of ``entity`` to a change log and its invalid
    changes to the quarantine log, in folders named by batch_id. The stored table is then the
    base table merged with every logged change (latest changed_at, then seq, decides), so
    late, repeated or replayed batches never override a newer change.
    """
    log, rejected = f"{entity}_change_log", "quarantine_log"

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", feed.rejection_reason(batch))
        _write_batch(
            checked.where(F.col("reason").isNull() & (F.col("entity") == entity)).select(*feed.FEED_FIELDS),
            store, log, batch_id,
        )
        _write_batch(
            checked.where(F.col("reason").isNotNull()).select("seq", "entity", "record_id", "op", "changed_at", "reason"),
            store, rejected, batch_id,
        )

    _start_log(spark, ddl(FEED_COLUMNS), store, log)
    _start_log(spark, "seq long, entity string, record_id string, op string, changed_at timestamp, reason string", store, rejected)
    writer = distinct_change_stream(spark, store).writeStream.foreachBatch(write)
    _run(writer, f"{entity}_merge", store)
    changes = spark.read.schema(ddl(FEED_COLUMNS) + ", batch_id int").parquet(table_path(store, log)).drop("batch_id")
    merged = feed.merge_entity(base, feed.deciding_changes(changes, entity), entity)
    write_table(merged.select([c for c, _ in ENTITY_COLUMNS[entity]]), store, entity)
    return read_stored(spark, store, entity)
