"""ICU stays, ward transfers and service changes per admission day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.functions.text import epoch_micros
from careday.keys import AK, DK, SRC
from careday.operators import rollup as R
from careday.operators.intervals import covered_days, touched_days
from careday.operators.spine import day_spine, spine_keys
from careday.plans.common import bounds, table
from careday.plans.labs import vanco_by_day

ICU_COLUMNS = ["stay_id", "first_careunit", "last_careunit", "icustays_intime", "icustays_outtime", "los"]


def icu_by_day(bounds_df: DataFrame, icustays: DataFrame) -> DataFrame:
    """Per spine day covered by a stay (date between date(intime) and
    date(outtime), a null outtime meaning intime): each column's first non-null
    value among the covering stays ordered by intime, then file order."""
    stays = icustays.withColumn("icustays_intime", F.col("intime")).withColumn(
        "icustays_outtime", F.coalesce(F.col("outtime"), F.col("intime")))
    days = covered_days(stays, bounds_df, "intime", "outtime")
    order = [F.col("intime"), F.col(SRC)]
    measures = [R.first_non_null(c, F.col(c), order) for c in ICU_COLUMNS]
    return R.aggregate(days, DK, measures)


def icu_matches(bounds_df: DataFrame, icustays: DataFrame) -> DataFrame:
    """Every distinct (spine day, stay) pair whose dates overlap."""
    return covered_days(icustays, bounds_df, "intime", "outtime").select(*DK, "stay_id").distinct()


def transfer_days(bounds_df: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per transfer row and admission day it touches."""
    return touched_days(transfers, bounds_df, "intime", "outtime")


def transfers_by_day(bounds_df: DataFrame, transfers: DataFrame) -> DataFrame:
    """Per covered admission day, the movement chosen among those covering it:
    the earliest (by intime, then file order) with a care unit, else the latest."""
    days = transfer_days(bounds_df, transfers)
    cols = {"transfers_eventtype": F.col("eventtype"), "transfers_careunit": F.col("careunit"),
            "transfers_intime": F.col("intime"), "transfers_outtime": F.col("outtime")}
    order = [F.col("intime"), F.col(SRC)]
    measures = [R.pick_row("_unit", cols, order, "min", where=F.col("careunit").isNotNull()),
                R.pick_row("_any", cols, order, "max")]
    agg = days.groupBy(*DK).agg(*R.partial_columns(measures))
    chosen = F.coalesce(F.col("_unit"), F.col("_any"))["v"]
    return agg.select(*DK, *[chosen[n].alias(n) for n in cols])


def services_by_day(bounds_df: DataFrame, services: DataFrame) -> DataFrame:
    """Per admission day with a service change: the change with the latest
    transfertime (ties to the earliest in file order); no carrying forward."""
    s = services.where(F.col("transfertime").isNotNull())
    pick = R.pick_row("_latest", {"services_prev_service": F.col("prev_service"),
                                  "services_curr_service": F.col("curr_service"),
                                  "services_transfertime": F.col("transfertime")},
                      [-epoch_micros("transfertime"), F.col(SRC)], "min")
    return R.rollup_by_day(s, bounds_df, F.col("transfertime"), [pick])


def icu_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day: the ICU stay covering it (earliest stay first, per column)."""
    return icu_by_day(bounds(spark, data_dir), table(spark, data_dir, "icustays"))


def icu_day_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of spine day and ICU stay whose dates overlap."""
    return icu_matches(bounds(spark, data_dir), table(spark, data_dir, "icustays"))


def transfers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day: the ward movement covering it."""
    return transfers_by_day(bounds(spark, data_dir), table(spark, data_dir, "transfers"))


def transfer_interval_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admission day each ward movement touches, one row per movement and day."""
    return transfer_days(bounds(spark, data_dir), table(spark, data_dir, "transfers")).select(
        *AK, "transfer_id", "day_index")


def icu_vanco_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine day, the ICU stay and the peak vancomycin result side by side."""
    b = bounds(spark, data_dir)
    keys = spine_keys(day_spine(table(spark, data_dir, "admissions")))
    icu = icu_by_day(b, table(spark, data_dir, "icustays"))
    vanco = vanco_by_day(b, table(spark, data_dir, "labevents"))
    return keys.join(icu, DK, "left").join(vanco, DK, "left")
