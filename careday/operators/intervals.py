"""Interval events spread over the admission days they touch.

Both operators join intervals to the admission bounds on the admission key
(an equi-join, no theta join) and expand each interval with ``sequence`` over
the day indexes it covers, capped to the spine range first so that a dirty
far-future end cannot blow up the expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careday.keys import AK


def _index(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.col("admit_date")).cast("long")


def covered_days(intervals: DataFrame, bounds: DataFrame, start: str, end: str) -> DataFrame:
    """Spine days whose date lies between date(start) and date(end), both included.

    A null end means the start; a null start matches nothing; no clamping, so
    an interval wholly outside the admission matches no day.
    """
    j = intervals.where(F.col(start).isNotNull()).join(bounds, AK, "inner")
    lo = F.greatest(_index(F.col(start)), F.lit(0).cast("long"))
    hi = F.least(_index(F.coalesce(F.col(end), F.col(start))), F.col("last_day"))
    j = j.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    out = j.withColumn("day_index", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    return out.drop("_lo", "_hi", "admit_date", "last_day")


def touched_days(intervals: DataFrame, bounds: DataFrame, start: str, end: str) -> DataFrame:
    """Day indexes an interval touches, both ends clamped to day 0.

    A null end means the start; a movement wholly before admission lands on
    day 0; an end index below the start covers nothing; days past the last
    spine day are dropped.
    """
    j = intervals.where(F.col("hadm_id").isNotNull()).join(bounds, AK, "inner")
    zero = F.lit(0).cast("long")
    lo = F.greatest(_index(F.col(start)), zero)
    hi_raw = F.greatest(_index(F.coalesce(F.col(end), F.col(start))), zero)
    j = (j.withColumn("_lo", lo).withColumn("_hi", F.least(hi_raw, F.col("last_day")))
         .where(F.col("_lo") <= F.col("_hi")))
    out = j.withColumn("day_index", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    return out.drop("_lo", "_hi", "admit_date", "last_day")
