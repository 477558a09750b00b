"""Date-times written in a site's own formats.

A format is written with the letters yyyy, MM, MMM (English month abbreviation),
dd, HH, mm and ss, such as ``MM/dd/yyyy HH:mm``.  Each letter group stands for
exactly as many digits; every other character stands for itself.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from careday.functions.text import col_

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
PART = re.compile("yyyy|MMM|MM|dd|HH|mm|ss")

# An ISO date, alone or followed by a space or T and a time to the second, with a fraction of up to six digits.
STRICT_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[t ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?\z"


def bare(text: str | Column) -> Column:
    """Lower-case text without outer white space."""
    return F.lower(F.regexp_replace(col_(text), r"^\s+|\s+\z", ""))


def read_format(text: Column, fmt: str) -> Column:
    """The date-time in ``bare`` text that fits ``fmt`` as a whole, else null; without a time it is midnight."""
    parts = PART.findall(fmt)
    if len(parts) != len(set(parts)) or not {"yyyy", "dd"} <= set(parts) or len({"MM", "MMM"} & set(parts)) != 1:
        raise ValueError(f"a date format needs one year, month and day: {fmt}")
    groups = {part: f"([0-9]{{{len(part)}}})" for part in parts} | {"MMM": f"({'|'.join(MONTHS)})"}
    fixed = [re.escape(piece.lower()) for piece in PART.split(fmt)]
    pattern = "^" + fixed[0] + "".join(groups[part] + after for part, after in zip(parts, fixed[1:])) + r"\z"

    def value(part: str) -> Column:
        return F.regexp_extract(text, pattern, parts.index(part) + 1) if part in parts else F.lit("00")

    month = value("MM")
    if "MMM" in parts:
        month = F.lpad(F.array_position(F.array(*map(F.lit, MONTHS)), value("MMM")).cast("string"), 2, "0")
    written = F.concat(value("yyyy"), F.lit("-"), month, F.lit("-"), value("dd"), F.lit(" "),
                       value("HH"), F.lit(":"), value("mm"), F.lit(":"), value("ss"))
    return F.when(text.rlike(pattern), written.try_cast("timestamp_ntz"))


def read_datetime(text: str | Column, formats: Sequence[str]) -> Column:
    """The date-time a text holds as a whole, in ISO form or one of ``formats``, ignoring case and outer white space.

    Dates that do not exist, other text and null give null."""
    t = bare(text)
    day, time = F.regexp_extract(t, STRICT_ISO, 1), F.regexp_extract(t, STRICT_ISO, 2)
    iso = F.when(t.rlike(STRICT_ISO), F.concat(day, F.when(time != "", F.concat(F.lit(" "), time)).otherwise(""))
                 .try_cast("timestamp_ntz"))
    return reduce(lambda found, fmt: F.coalesce(found, read_format(t, fmt)), formats, iso)
