"""What became of each admission: the outcomes that models on the panel predict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careday.functions.text import epoch_micros
from careday.keys import AK
from careday.operators.spine import admission_rows
from careday.plans.common import raw, table

READMITTED_DAYS = 30
DAY = 86_400_000_000


def outcomes(admissions: DataFrame, icustays: DataFrame, within_days: int = READMITTED_DAYS) -> DataFrame:
    """Per admission: length of stay, death, ICU stays and the patient's next admission.

    A missing discharge, or one before the admission, counts as the time of admission.
    ``days_to_next`` runs from the discharge and is negative if the stays overlap."""
    rows = admission_rows(admissions).withColumn("left", F.greatest("dischtime", "admittime"))
    days = lambda start, end: (epoch_micros(end) - epoch_micros(start)) / DAY
    following = lambda column: F.lead(column).over(Window.partitionBy("subject_id").orderBy("admittime", "hadm_id"))
    to_next: Column = days("left", following("admittime"))
    stays = icustays.groupBy(*AK).agg(F.count_distinct("stay_id").alias("icu_stays"))
    known = rows.select(*AK, days("admittime", "left").alias("los_days"), F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)).alias("died"),
                        following("hadm_id").alias("next_hadm_id"), to_next.alias("days_to_next"))
    return known.join(stays, AK, "left").select(
        *AK, "los_days", "died", F.coalesce("icu_stays", F.lit(0)).cast("long").alias("icu_stays"), "next_hadm_id", "days_to_next",
        F.coalesce(F.col("days_to_next") <= within_days, F.lit(False)).alias(f"readmitted_{within_days}d"))


def admission_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcomes of every admission in ``data_dir`` (see ``outcomes``)."""
    return outcomes(table(spark, data_dir, "admissions"), raw(spark, data_dir, "icustays"))
