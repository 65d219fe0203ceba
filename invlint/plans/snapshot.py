"""Release stage of the rule pack: named views, stored snapshots, the summary and the ranking.

A release run fixes one ``as_of`` and then

1. empties the stored summary, then writes each detector's findings to its own stored table ``issues_<view>`` (replacing the
   previous run) with ``captured_at``, the as-of time as ``yyyy-MM-dd HH:mm:ss`` UTC text;
2. counts the written snapshots and writes ``issues_summary`` last. A summary without rows
   therefore marks a run that stopped half-way, and running again with the same ``as_of`` leaves
   exactly the tables of one uninterrupted run.

Counts are one global aggregate per stored table, unioned into a single small job, so detectors
that found nothing still give a zero row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import capture_text
from invlint.operators.checks import union_all
from invlint.plans.detectors import (
    DEFAULT_OPTIONS,
    DETECTORS,
    Options,
    Tables,
    finding_record_id,
    run_detector,
)
from invlint.sources.store import joins_filtered, read_stored, table_path, write_table

SUMMARY_TABLE = "issues_summary"
HISTORY_TABLE = "issues_history"
SUMMARY_SCHEMA = "view_name string, issue_count bigint, captured_at string"


def snapshot_table(view_name: str) -> str:
    """Stored table name of one detector's snapshot."""
    return f"issues_{view_name}"


def register_views(spark: SparkSession, tables: Tables, options: Options = DEFAULT_OPTIONS) -> list[str]:
    """Make every detector queryable by name as a temporary view; registering again replaces."""
    for d in DETECTORS:
        run_detector(d.name, tables, options).createOrReplaceTempView(d.name)
    return [d.name for d in DETECTORS]


def view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """view_name, issue_count: rows returned by ``SELECT * FROM <view>`` for each view."""
    parts = [
        spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS issue_count FROM `{name}`")
        for name in names
    ]
    return union_all(parts)


def write_snapshots(
    tables: Tables, store: str, options: Options = DEFAULT_OPTIONS, parallel_jobs: int = 4
) -> dict[str, str]:
    """Replace each ``issues_<view>`` table with the detector's findings plus ``captured_at``.

    The fourteen writes are independent Spark jobs; up to ``parallel_jobs`` are submitted at
    once from driver threads, so small detectors do not leave the cluster idle while a large
    one runs. Returns only when every write has finished (the first failure is raised). The
    stored summary is emptied first, as it no longer describes the snapshots.
    """
    stamp = capture_text(options.as_of)
    spark = next(iter(tables.values())).sparkSession
    write_table(spark.createDataFrame([], SUMMARY_SCHEMA), store, SUMMARY_TABLE)

    def write(name: str) -> str:
        found = run_detector(name, tables, options, ordered=False, short_ids=True)
        return write_table(found.withColumn("captured_at", F.lit(stamp)), store, snapshot_table(name))

    with joins_filtered(spark), ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = {d.name: pool.submit(write, d.name) for d in DETECTORS}
        return {name: future.result() for name, future in futures.items()}


def read_snapshot(spark: SparkSession, store: str, view_name: str) -> DataFrame:
    """One stored snapshot."""
    return read_stored(spark, store, snapshot_table(view_name))


def snapshot_findings(spark: SparkSession, store: str) -> DataFrame:
    """All stored snapshot rows in one shape: view_name, record_id, issue_description, captured_at."""
    parts = []
    for d in DETECTORS:
        snap = read_snapshot(spark, store, d.name)
        parts.append(
            snap.select(
                F.lit(d.name).alias("view_name"),
                finding_record_id(d.name, snap).cast("string").alias("record_id"),
                "issue_description",
                "captured_at",
            )
        )
    return union_all(parts)


def count_snapshots(spark: SparkSession, store: str, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """view_name, issue_count, captured_at: one row per detector counted from its stored table."""
    stamp = capture_text(options.as_of)
    parts = [
        read_snapshot(spark, store, d.name)
        .agg(F.count(F.lit(1)).alias("issue_count"))
        .select(F.lit(d.name).alias("view_name"), "issue_count", F.lit(stamp).alias("captured_at"))
        for d in DETECTORS
    ]
    return union_all(parts)


def write_summary(spark: SparkSession, store: str, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Count the stored snapshots, replace the stored summary and return it as stored."""
    write_table(count_snapshots(spark, store, options), store, SUMMARY_TABLE)
    return read_summary(spark, store)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """The stored summary."""
    return read_stored(spark, store, SUMMARY_TABLE)


def append_history(spark: SparkSession, summary: DataFrame, store: str) -> DataFrame:
    """Add a run's ``summary`` to the stored history and return the whole history.

    Each capture time has its own folder: a repeated run replaces its rows and no others.
    """
    path = table_path(store, HISTORY_TABLE)
    writer = summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("captured_at").parquet(path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def ranking(summary: DataFrame) -> DataFrame:
    """Detectors by number of findings, largest first, ties by view name; no limit."""
    return summary.select("view_name", "issue_count").orderBy(
        F.col("issue_count").desc(), F.col("view_name").asc()
    )


def release(
    spark: SparkSession, tables: Tables, store: str, as_of: datetime | str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """The whole release run at one as_of: snapshots, then the summary; returns the ranking."""
    if as_of is not None:
        options = Options(
            as_of=as_of,
            max_age_days=options.max_age_days,
            item_types=options.item_types,
            open_statuses=options.open_statuses,
        )
    write_snapshots(tables, store, options)
    return ranking(write_summary(spark, store, options))


def snapshot_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify findings of two runs as 'new' (after only), 'resolved' (before only) or 'persisting'.

    Findings are identified by (view_name, record_id); repeats within a run count once. One
    full outer join on the identity; both sides are de-duplicated first.
    """
    a = before.select("view_name", "record_id").distinct().withColumn("_a", F.lit(True))
    b = after.select("view_name", "record_id").distinct().withColumn("_b", F.lit(True))
    joined = a.join(b, ["view_name", "record_id"], "full_outer")
    status = (
        F.when(F.col("_a").isNull(), F.lit("new"))
        .when(F.col("_b").isNull(), F.lit("resolved"))
        .otherwise(F.lit("persisting"))
    )
    return joined.select("view_name", "record_id", status.alias("status"))
