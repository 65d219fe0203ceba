"""Text helpers for name matching.

``normalize_name`` needs Unicode NFKC and full case folding, which Spark SQL has no built-in
for, so it is an Arrow-batched pandas UDF (one Python call per batch, not per row). Everything
else here is a plain Catalyst expression.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACES = re.compile(r"\s+")


def normalize_text(text: str | None) -> str | None:
    """NFKC, then full case folding, then outer white space removed and inner runs made one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return _SPACES.sub(" ", folded).strip()


@pandas_udf(StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(normalize_text, na_action="ignore")


def normalize_name(c: Column | str) -> Column:
    """Column form of ``normalize_text``; NULL stays NULL."""
    return _normalize_batch(F.col(c) if isinstance(c, str) else c)


def standard_form(c: Column | str, forms: Iterable[str] = ()) -> Column:
    """The one of ``forms`` that a text equals but for case and outer white space, else the text case-folded."""
    known = {form.strip().casefold(): form for form in forms}

    @pandas_udf(StringType())
    def of(texts: pd.Series) -> pd.Series:
        folded = texts.map(lambda text: text.strip().casefold(), na_action="ignore")
        return folded.map(lambda text: known.get(text, text), na_action="ignore")

    return of(F.col(c) if isinstance(c, str) else c)


def trigrams(c: Column | str) -> Column:
    """The distinct 3-character substrings of a text, as an array; empty below 3 characters."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        F.length(c) >= 3,
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), F.length(c) - 2), lambda i: F.substring(c, i, 3))
        ),
    ).otherwise(F.array().cast("array<string>"))


#: What ends the short form of an id that is no UUID, so that it is longer than any UUID's.
_AS_WRITTEN = b" " * 17
_UUID_PARTS = ((1, 8), (10, 4), (15, 4), (20, 4), (25, 12))


def short_id(c: Column | str) -> Column:
    """A record id in fewer bytes, others for each id; ``full_id`` gives the id back.

    A UUID's 36 characters hold 16 bytes. Any other id keeps its text.
    """
    c = F.col(c) if isinstance(c, str) else c
    uuid_like = (F.octet_length(c) == 36) & (F.lower(c) == c)
    for start, _ in _UUID_PARTS[1:]:
        uuid_like &= F.substring(c, start - 1, 1) == "-"
    packed = F.unhex(F.concat(*[F.substring(c, start, length) for start, length in _UUID_PARTS]))
    return F.coalesce(F.when(uuid_like, packed), F.concat(c.cast("binary"), F.lit(_AS_WRITTEN)))


def full_id(c: Column | str) -> Column:
    """The id that ``short_id`` made shorter."""
    c = F.col(c) if isinstance(c, str) else c
    digits, size = F.lower(F.hex(c)), F.octet_length(c)
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    written = F.substr(c, F.lit(1), size - len(_AS_WRITTEN)).cast("string")
    return F.when(size == 16, F.concat(*[x for part in parts for x in (F.lit("-"), part)][1:])).otherwise(written)
