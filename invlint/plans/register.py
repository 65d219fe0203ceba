"""A lasting register of findings: when each was first and last seen, and how often it came back."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.functions.parsing import capture_text
from invlint.operators.checks import union_all
from invlint.plans.detectors import DEFAULT_OPTIONS, DETECTORS, Options, Tables, finding_record_id, run_detector
from invlint.sources.store import cut_lineage, joins_filtered, table_path, write_part

REGISTER_TABLE = "issue_register"
REGISTER_SCHEMA = "view_name string, record_id string, first_seen string, last_seen string, status string, times_opened int, run string"


def distinct_findings(tables: Tables, options: Options = DEFAULT_OPTIONS, without: Collection[str] = ()) -> DataFrame:
    """view_name and record_id of everything the fourteen detectors find, each once.

    Detectors named in ``without`` do not run. Each detector's findings are stored by themselves, so
    no plan holds all fourteen.
    """
    parts = []
    for d in (d for d in DETECTORS if d.name not in without):
        found = run_detector(d.name, tables, options, ordered=False, short_ids=True)
        named = found.select(F.lit(d.name).alias("view_name"), finding_record_id(d.name, found).cast("string").alias("record_id"))
        with joins_filtered(found.sparkSession):
            parts.append(cut_lineage(found.sparkSession, named.distinct()))
    return union_all(parts)


def _before(spark: SparkSession, store: str, run: str) -> DataFrame:
    """The register as the last run before ``run`` left it; empty if there was none."""
    empty = spark.createDataFrame([], REGISTER_SCHEMA)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(store, REGISTER_TABLE))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return empty
    versions = spark.read.schema(REGISTER_SCHEMA).parquet(path.toString())
    last = versions.where(F.col("run") < run).agg(F.max("run")).first()[0]
    return versions.where(F.col("run") == last) if last else empty


def update_register(spark: SparkSession, findings: DataFrame, store: str, as_of: str) -> DataFrame:
    """Enter one run's ``findings`` (view_name, record_id, each once) and return the register after it.

    Columns: view_name, record_id, first_seen, last_seen (times of runs, as UTC text), status ('open' if
    this run reports it, else 'resolved') and times_opened, the runs that report it while the run before
    does not. Findings that disappear stay. Each run keeps its own version of the register, made from the
    one before it in time, so a run that is made again gives the same version and counts nothing twice.
    """
    run = capture_text(as_of)
    known = _before(spark, store, run).drop("run").withColumn("known", F.lit(True))
    joined = known.join(findings.withColumn("found", F.lit(True)), ["view_name", "record_id"], "full_outer")
    found, was_open = F.col("found").isNotNull(), F.coalesce(F.col("status") == "open", F.lit(False))
    after = joined.select(
        "view_name",
        "record_id",
        F.coalesce("first_seen", F.lit(run)).alias("first_seen"),
        F.when(found, F.lit(run)).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(found, F.lit("open")).otherwise(F.lit("resolved")).alias("status"),
        (F.coalesce("times_opened", F.lit(0)) + (found & ~was_open).cast("int")).alias("times_opened"),
        F.lit(run).alias("run"),
    )
    # Stored apart first, as the version is written into the table that it is made from.
    versions = write_part(cut_lineage(spark, after), store, REGISTER_TABLE, "run")
    return versions.where(F.col("run") == run).drop("run")
