"""A release in which every reference resolves, with the rows that had to stay out and why."""

from __future__ import annotations

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invlint.operators.checks import dealt_anew, union_all
from invlint.plans.detectors import Tables
from invlint.plans.integrity import FOREIGN_KEYS
from invlint.sources.store import cut_lineage, write_table
from invlint.sources.tables import KEY_COLUMN

_BROKEN = "struct<column_name:string,missing_id:string,cause:string>"


def left_out_table(name: str) -> str:
    """The stored table of the rows of ``name`` that the release leaves out."""
    return f"{name}_left_out"


def write_consistent_release(spark: SparkSession, tables: Tables, store: str) -> DataFrame:
    """Store the tables without rows whose references do not resolve; list those references.

    A row stays out if one of its foreign keys, unless NULL, matches no row that stays. Targets are
    judged before the tables that refer to them, so a lost order takes its lines with it and one pass
    over each table settles everything. Rows left out are stored whole under ``left_out_table``.

    Columns: table_name, record_id, column_name, missing_id, and cause: 'missing' if the target never
    held the id, 'left_out' if its row stays out itself.
    """
    references: dict[str, list[tuple[str, str]]] = {name: [] for name in KEY_COLUMN}
    for name, column, target in FOREIGN_KEYS:
        references[name].append((column, target))
    stays, broken = {}, []
    for name in TopologicalSorter({name: {t for _, t in keys} for name, keys in references.items()}).static_order():
        rows, causes = tables[name], [F.lit(None).cast(_BROKEN)]
        for nth, (column, target) in enumerate(references[name]):
            found, key = f"_stays_{nth}", f"_key_{nth}"
            known = stays[target].select(dealt_anew("id").alias(key), F.col("stays").alias(found))
            rows = rows.join(known, F.col(column) == F.col(key), "left").drop(key)
            cause = F.when(F.col(found).isNull(), F.lit("missing")).when(~F.col(found), F.lit("left_out"))
            reference = F.struct(F.lit(column).alias("column_name"), F.col(column).alias("missing_id"), cause.alias("cause"))
            causes.append(F.when(F.col(column).isNotNull() & cause.isNotNull(), reference))
        judged = rows.select(*tables[name].columns, F.filter(F.array(*causes), lambda c: c.isNotNull()).alias("_broken"))
        if references[name]:
            judged = cut_lineage(spark, judged)
        whole = F.size("_broken") == 0
        write_table(judged.where(whole).drop("_broken"), store, name)
        write_table(judged.where(~whole).drop("_broken"), store, left_out_table(name))
        ids = judged.select(F.col(KEY_COLUMN[name]).alias("id"), whole.alias("stays"))
        stays[name] = ids.groupBy("id").agg(F.max("stays").alias("stays"))
        if references[name]:
            listed = judged.select(F.lit(name).alias("table_name"), F.col(KEY_COLUMN[name]).alias("record_id"), F.explode("_broken").alias("b"))
            broken.append(listed.select("table_name", "record_id", "b.*"))
    return union_all(broken)
