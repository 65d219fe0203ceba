"""Findings that hang on the form of a value, against copies standardised row by row."""

from __future__ import annotations

import re

import pytest
from conftest import data_dir

from invlint.functions.parsing import plain_number_text
from invlint.functions.text import standard_form
from invlint.plans.detectors import OPEN_STATUSES, VENDOR_ITEM_TYPES
from invlint.plans.formats import findings_hidden_by_format
from invlint.plans.register import distinct_findings
from invlint.sources.tables import load_tables


def test_forms_of_texts_and_numbers(spark):
    texts = [" dRAFT\t", "Draft", "STRASSE", "stra\u00dfe ", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").orderBy("k")
    assert [r[0] for r in df.select(standard_form("t", ["Draft"])).collect()] == ["Draft", "Draft", "strasse", "strasse", "", None]
    numbers = {"$1,200.00": "1200.00", "1,200,300": "1200300", "-$5": "-5", "1,20": "1,20", "1,2000": "1,2000", "$ 5": "$ 5", "a,100": "a,100"}
    df = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert {r.t: r.n for r in df.select("t", plain_number_text("t").alias("n")).collect()} == numbers


def _rewritten(column: str, text: str | None) -> str | None:
    if text is None:
        return None
    if column in ("cost", "quantity_on_hand"):
        return re.sub(r"([0-9]),(?=[0-9]{3}(?:[^0-9]|$))", r"\1", re.sub(r"\$([0-9])", r"\1", text))
    if column in ("status", "item_type", "standard_uom_name", "uom_name"):
        folded = text.strip().casefold()
        named = [form for form in (*OPEN_STATUSES, *VENDOR_ITEM_TYPES) if form.casefold() == folded]
        return named[0] if named else folded
    return text


@pytest.mark.parametrize("scale", ["odd"])
def test_findings_of_one_side_only(spark, scale):
    tables = load_tables(spark, data_dir(scale))
    copies = {}
    for name, table in tables.items():
        rows = [tuple(_rewritten(c, v) if isinstance(v, str) else v for c, v in r.asDict().items()) for r in table.collect()]
        copies[name] = spark.createDataFrame(rows, table.schema)
    stored = set(map(tuple, distinct_findings(tables).collect()))
    wanted = set(map(tuple, distinct_findings(copies).collect()))
    got = sorted(map(tuple, findings_hidden_by_format(tables).collect()))
    assert got == sorted([(*f, "false") for f in stored - wanted] + [(*f, "hidden") for f in wanted - stored])
    assert {effect for *_, effect in got} == {"false", "hidden"}
