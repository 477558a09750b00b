"""Admissions, their anchors and the day spine.

The spine has one row per admission per calendar day, from the admit date to
the discharge date, both included.  It is built with ``explode(sequence)``: a
generator without a shuffle beyond the one that makes admissions unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careday.keys import AK, SRC


def admission_rows(admissions: DataFrame) -> DataFrame:
    """One admissions row per admission key: the row with the earliest admittime.

    Rows lacking a key or an admittime are dropped; ties go to the earliest row
    in file order, so repeated copies count once.
    """
    attrs = [c for c in admissions.columns if c not in AK and c != SRC]
    valid = admissions.where(F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull()
                             & F.col("admittime").isNotNull())
    best = valid.groupBy(*AK).agg(
        F.min(F.struct(F.col("admittime").alias("k0"), F.col(SRC).alias("k1"),
                       F.struct(*attrs).alias("v"))).alias("best"))
    return best.select(*AK, *[F.col("best.v")[c].alias(c) for c in attrs])


def with_day_range(adm: DataFrame) -> DataFrame:
    """Add admit_date and last_day; a null dischtime is replaced by admittime."""
    disch = F.coalesce(F.col("dischtime"), F.col("admittime"))
    return (adm.withColumn("dischtime", disch)
            .withColumn("admit_date", F.to_date("admittime"))
            .withColumn("last_day", F.greatest(F.datediff(F.to_date("dischtime"), F.col("admit_date")),
                                               F.lit(0)).cast("long")))


def admission_bounds(admissions: DataFrame) -> DataFrame:
    """AK, admit_date and last_day (the last spine day index) per admission."""
    rows = admission_rows(admissions.select(*AK, "admittime", "dischtime", SRC))
    return with_day_range(rows).select(*AK, "admit_date", "last_day")


def admission_anchor(admissions: DataFrame) -> DataFrame:
    """AK and the date of the earliest non-null admittime."""
    valid = admissions.where(F.col("subject_id").isNotNull() & F.col("hadm_id").isNotNull())
    return (valid.groupBy(*AK).agg(F.to_date(F.min("admittime")).alias("admit_date"))
            .where(F.col("admit_date").isNotNull()))


def day_spine(admissions: DataFrame) -> DataFrame:
    """One row per admission day with the admission's attributes repeated."""
    rows = with_day_range(admission_rows(admissions))
    attrs = [c for c in rows.columns if c not in AK + ["admit_date", "last_day"]]
    days = rows.select(*AK, F.explode(F.sequence(F.lit(0).cast("long"), F.col("last_day"))).alias("day_index"),
                       *attrs)
    return days


def spine_keys(spine: DataFrame) -> DataFrame:
    """The day keys of a spine."""
    return spine.select(*AK, "day_index")
