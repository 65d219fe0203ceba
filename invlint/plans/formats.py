"""Findings that hang on how a value is written, not on what it says."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invlint.functions.parsing import plain_number_text
from invlint.functions.text import standard_form
from invlint.plans.detectors import DEFAULT_OPTIONS, Options, Tables
from invlint.plans.register import distinct_findings

#: Detectors that read no column which ``standardised`` rewrites, so both sides show the same findings.
_UNAFFECTED = (
    "products_duplicate_names",
    "vendors_no_products",
    "vendors_duplicate_names",
    "customers_duplicate_names",
    "customers_no_orders",
)


def standardised(tables: Tables, options: Options = DEFAULT_OPTIONS) -> dict[str, DataFrame]:
    """The tables with statuses, item types, units and numbers each written in one form.

    Statuses and item types that the rules name get the rules' spelling. Everything else, names
    included, stays as it is; NULL stays NULL.
    """
    written = {
        "status": lambda c: standard_form(c, options.open_statuses),
        "item_type": lambda c: standard_form(c, options.item_types),
        "standard_uom_name": standard_form,
        "uom_name": standard_form,
        "cost": plain_number_text,
        "quantity_on_hand": plain_number_text,
    }
    return {
        name: table.withColumns({c: written[c](c) for c in table.columns if c in written})
        if set(table.columns) & set(written)
        else table
        for name, table in tables.items()
    }


def findings_hidden_by_format(tables: Tables, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Findings that only one of the stored tables and their standardised copies shows.

    Columns: view_name, record_id, and effect: 'hidden' if the rules miss it in the stored tables,
    'false' if they report it only because of how a value is written.
    """
    stored = distinct_findings(tables, options, _UNAFFECTED).withColumn("effect", F.lit("false"))
    copies = distinct_findings(standardised(tables, options), options, _UNAFFECTED).withColumn("effect", F.lit("hidden"))
    sides = stored.union(copies).groupBy("view_name", "record_id")
    return sides.agg(F.count(F.lit(1)).alias("n"), F.min("effect").alias("effect")).where("n = 1").drop("n")
