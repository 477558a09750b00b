"""Column-level cleaning of text, numbers, codes and times.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trimming": spaces and tabs.
BLANKS = " \t"
WHITE_SPACE = " \t\n\r\f\v"

# A plain decimal: optional sign, digits with an optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Text placeholders treated as missing, by use.
VANCO_MISSING = ["", "___", "NaN", "nan"]
NUMERIC_MISSING = ["", "___", "NaN", "nan", "None", "none"]
CHART_TEXT_MISSING = ["nan", "None", "NoneType", "NA", "<NA>"]
OUTPUT_TEXT_MISSING = ["", "nan", "None", "NoneType", "NA", "<NA>"]
PROC_CODE_MISSING = ["", "nan", "None"]
ORDER_TEXT_MISSING = ["nan", "None"]
ORDER_PROVIDER_MISSING = ["nan", "None", "NoneType"]

# Administration words counted by medication administration records.
ADMIN_PATTERN = r"(?i)(admin|given|dose|flushed)"

# DRG type ranking weights.
DRG_TYPE_PRIORITY = {"APR": 2, "HCFA": 1}

_EPOCH = _dt.datetime(1970, 1, 1)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.btrim(col_(c), F.lit(BLANKS))


def plain_number(text: str | Column) -> Column:
    """The double value of text that is exactly a plain decimal, else null."""
    t = col_(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def clean_numeric(text: str | Column, drop_commas: bool = True) -> Column:
    """Trim, optionally remove thousands commas, and read a plain decimal.

    Placeholders, ranges such as ``1-2``, comparisons such as ``<0.5``, numbers
    with units, ``inf`` and words all give null.
    """
    t = trim_blanks(text)
    if drop_commas:
        t = F.regexp_replace(t, ",", "")
    return plain_number(t)


def real(c: str | Column) -> Column:
    """A double column with NaN turned into null."""
    x = col_(c)
    return F.when(~F.isnan(x), x)


def resolve_text_first(text: str | Column, num: str | Column) -> Column:
    """The number in the text, falling back to the stored numeric value."""
    return F.coalesce(clean_numeric(text), real(num))


def resolve_numeric_first(num: str | Column, text: str | Column) -> Column:
    """The stored numeric value, falling back to the number in the text."""
    return F.coalesce(real(num), clean_numeric(text))


def null_if_in(c: str | Column, sentinels: list[str]) -> Column:
    """Null when the value equals one of the placeholders."""
    x = col_(c)
    return F.when(~x.isin(sentinels), x)


def clean_text(c: str | Column, sentinels: list[str], trim: bool = True) -> Column:
    """Optionally trimmed text, null when it is a placeholder."""
    x = trim_blanks(c) if trim else col_(c)
    return null_if_in(x, sentinels)


def normalize_code(c: str | Column) -> Column:
    """Code for matching: all dots removed, trimmed, upper case."""
    return F.upper(trim_blanks(F.replace(col_(c), F.lit("."), F.lit(""))))


def pattern_flag(c: str | Column, regex: str) -> Column:
    """True when the text matches the pattern anywhere; null text gives false."""
    return F.coalesce(col_(c).rlike(regex), F.lit(False))


def contains_ignore_case(c: str | Column, word: str) -> Column:
    return F.coalesce(col_(c).ilike(f"%{word}%"), F.lit(False))


def drg_priority(c: str | Column) -> Column:
    """Ranking weight of a DRG type; exact text, anything else 0."""
    x = col_(c)
    expr = F.lit(0)
    for name, weight in sorted(DRG_TYPE_PRIORITY.items(), key=lambda kv: kv[1]):
        expr = F.when(x == name, F.lit(weight)).otherwise(expr)
    return expr.cast("long")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a naive timestamp (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), col_(ts))


def first_time(*candidates: str | Column) -> Column:
    """The first non-null timestamp of a priority list."""
    return F.coalesce(*[col_(c) for c in candidates])


def day_index(event_date: str | Column, admit_date: str | Column) -> Column:
    """Calendar days from the admit date; null and negative become 0."""
    d = F.datediff(col_(event_date), col_(admit_date))
    return F.greatest(F.coalesce(d, F.lit(0)), F.lit(0)).cast("long")


# ISO date, optionally followed by T or space and a time with optional seconds and fraction.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"


def parse_iso_datetime(text: str | Column) -> Column:
    """A naive timestamp when the text is an ISO date or date-time, else null."""
    t = col_(text)
    return F.when(t.rlike(ISO_DATETIME), F.replace(t, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def iso_text(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss``, with a six-digit fraction only when it is non-zero."""
    t = col_(ts)
    base = F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(t, "SSSSSS")
    return F.when(t.isNotNull(), F.when(frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac)))


def iso_datetime_text(text: str | Column) -> Column:
    """ISO rendering of text that parses as a date-time; other text unchanged."""
    return F.coalesce(iso_text(parse_iso_datetime(text)), col_(text))
