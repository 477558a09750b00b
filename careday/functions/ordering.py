"""Ordering keys for "first" and "last" rules.

Order-dependent aggregates are written as ``min``/``max`` over a struct whose
leading fields are the ordering key and whose last field is the value.  Such
aggregates merge associatively, so Spark computes them partially on the map
side and a hot key never gathers in one task (unlike a window).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careday.functions.text import col_
from careday.keys import SRC


def by_file() -> list[Column]:
    """File order."""
    return [F.col(SRC)]


def by_time(t: str | Column, tie: str | Column = SRC) -> list[Column]:
    """Event time ascending, null times last, ties by ``tie`` (file order by default)."""
    x = col_(t)
    return [x.isNull(), x, col_(tie)]


def keyed(order: list[Column], value: Column) -> Column:
    fields = [o.alias(f"k{i}") for i, o in enumerate(order)]
    return F.struct(*fields, value.alias("v"))
