"""Microbiology features: the last value of every column per admission day.

Seven candidate columns prefer numbers when more than 1% of the rows with an
admission hold one: they output the day's last number (or its greatest), or the
last value if the day has no number.  Every other column outputs its last non-null
value.  "Last" follows chart time (null times last, ties in file order).  The day
comes from ``charttime``, or from ``chartdate`` if no row has a ``charttime``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from careday.functions.ordering import by_time
from careday.functions.text import plain_number, real, trim_blanks
from careday.keys import AK, SRC
from careday.operators import rollup as R
from careday.operators.codes import bounded_broadcast
from careday.plans.common import bounds, table

NUMERIC_CANDIDATES = ["isolate_num", "quantity", "dilution_value", "ab_itemid", "test_seq", "microevent_id",
                      "spec_itemid"]
NUMERIC_SHARE = 0.01


def _as_number(df: DataFrame, c: str) -> Column:
    """The column's numbers: its own type if that is a numeric one, else doubles read from the text."""
    kind = df.schema[c].dataType.typeName()
    if isinstance(df.schema[c].dataType, NumericType):
        return real(c) if kind in ("double", "float") else F.col(c)
    return plain_number(trim_blanks(F.col(c).cast("string")))


def numeric_columns(micro: DataFrame, candidates: list[str] = NUMERIC_CANDIDATES,
                    threshold: float = NUMERIC_SHARE) -> list[str]:
    """Candidates whose share of numeric rows exceeds the threshold (one small aggregate)."""
    present = [c for c in candidates if c in micro.columns]
    if not present:
        return []
    row = micro.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(_as_number(micro, c)).alias(c) for c in present]).first()
    rows = row["_rows"] or 0
    return [c for c in present if rows and row[c] / rows > threshold]


def _number_first(micro: DataFrame, c: str, order: list[Column], greatest: bool) -> R.Measure:
    """The day's last or greatest number, in the column's own type (text takes 10 as 10.0); without one, its last value."""
    name, number = f"micro_{c}", _as_number(micro, c)
    numbers = R.greatest(f"{name}__number", number) if greatest else R.last_non_null(f"{name}__number", number, order)
    values = R.last_non_null(f"{name}__value", F.col(c), order)
    chosen = F.coalesce(numbers.outputs[0][1].cast(micro.schema[c].dataType), values.outputs[0][1])
    return R.Measure(numbers.partial + values.partial, numbers.merge + values.merge, ((name, chosen),))


def microbiology_by_day(bounds_df: DataFrame, micro: DataFrame, numeric: str = "last") -> DataFrame:
    """Per admission day: the last non-null value of every microbiology column, numbers first for
    the mostly numeric candidate columns.  With ``numeric="max"`` these give the day's greatest number."""
    if numeric not in ("last", "max"):
        raise ValueError(f"numeric is 'last' or 'max', not {numeric!r}")
    timed = "charttime" in micro.columns and micro.where("charttime is not null").limit(1).count()
    time_col = "charttime" if timed else "chartdate"
    candidates = set(numeric_columns(micro.join(bounded_broadcast(bounds_df.select(*AK)), AK, "left_semi")))
    order = by_time(time_col)
    measures = [_number_first(micro, c, order, numeric == "max") if c in candidates else R.last_non_null(f"micro_{c}", F.col(c), order)
                for c in micro.columns if c not in AK and c != SRC]
    return R.rollup_by_day(micro, bounds_df, F.col(time_col), measures)


def microbiology_daily(spark: SparkSession, data_dir: str, numeric: str = "last") -> DataFrame:
    """The microbiology features of every admission day in ``data_dir`` (see ``microbiology_by_day``)."""
    return microbiology_by_day(bounds(spark, data_dir), table(spark, data_dir, "microbiologyevents"), numeric)
