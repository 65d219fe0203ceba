"""Column expressions that read numbers and instants out of text the way the rule pack does.

All of them are plain Catalyst expressions (regular expressions, casts and arithmetic), so they
stay inside whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest leading decimal number after leading white space: optional sign, digits with an
# optional point and fraction (or a point and digits), optional exponent.
NUMBER_PREFIX = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# A plain decimal number: optional sign, digits, optionally a point and more digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Accepted instant text: date, then optionally T or space and HH:MM[:SS[.fraction]], then
# optionally Z or an offset. Groups: 1 date, 2 HH:MM, 3 seconds, 4 fraction, 5 zone.
INSTANT_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_real(c: Column | str) -> Column:
    """Text to double: the longest leading number, else 0.0; NULL stays NULL.

    ``'12.5 USD'`` reads 12.5, ``'1,200'`` reads 1.0, ``'n/a'``, ``''`` and ``'NaN'`` read 0.0.
    """
    c = _col(c)
    number = F.regexp_extract(c, NUMBER_PREFIX, 1).try_cast("double")
    return F.when(c.isNotNull(), F.coalesce(number, F.lit(0.0)))


def plain_number_text(c: Column | str) -> Column:
    """The text without '$' before a digit and without commas that part off three digits: '$1,200.00' gives '1200.00'."""
    return F.regexp_replace(_col(c), r"\$(?=[0-9])|(?<=[0-9]),(?=[0-9]{3}(?![0-9]))", "")


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is only an optional sign, digits and an optional decimal fraction."""
    return _col(c).rlike(PLAIN_DECIMAL)


def parse_instant(c: Column | str) -> Column:
    """Text to a timestamp instant, independent of the session time zone.

    Accepts ``YYYY-MM-DD`` optionally followed by ``T`` or a space, ``HH:MM[:SS[.fraction]]``
    and ``Z`` or ``±HH:MM``; no zone means UTC. The text must name a real calendar time
    (no 30 February, no hour 24); a fraction beyond milliseconds is cut off. Anything else
    gives NULL.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, INSTANT_TEXT, i)

    hm, sec, frac, zone = part(2), part(3), part(4), part(5)
    canonical = F.concat(
        part(1),
        F.lit(" "),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec),
        F.lit("."),
        F.rpad(F.substring(frac, 1, 3), 3, "0"),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm:ss.SSSXXX"))
    return F.when(c.rlike(INSTANT_TEXT), parsed)


def as_of_millis(as_of: datetime | str) -> int:
    """Epoch milliseconds of an as-of time given as an aware datetime or ISO-8601 text."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp() * 1000)


def json_object(text: Column) -> Column:
    """The fields of a text that is one JSON object and nothing else, as a map; NULL otherwise.

    The text is read as the first of two list elements, the second being its own hash. Nothing but
    one value can stand before that hash, and no text can hold its own hash to end the list early.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    mark = F.sha2(text.cast("binary"), 256)
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", strict)
    alone = (F.size(parts) == 2) & (parts[1] == mark) & parts[0].startswith("{")
    return F.when(alone, F.from_json(text, "map<string,string>", strict))


def capture_text(as_of: datetime | str) -> str:
    """The as-of time as ``yyyy-MM-dd HH:mm:ss`` text in UTC, the capture stamp of snapshots."""
    ms = as_of_millis(as_of)
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def age_millis(instant: Column, as_of: datetime | str) -> Column:
    """Milliseconds from an instant to as_of; negative for instants after as_of."""
    return F.lit(as_of_millis(as_of)) - F.unix_millis(instant)


def whole_days(ms: Column) -> Column:
    """Milliseconds to whole days, truncated toward zero."""
    return (ms / F.lit(MS_PER_DAY)).cast("bigint")
