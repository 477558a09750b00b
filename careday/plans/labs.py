"""Laboratory features: peak vancomycin per day, pooled daily labs, per-result cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.functions.ordering import by_file, by_time
from careday.functions.text import (NUMERIC_MISSING, clean_numeric, clean_text, contains_ignore_case,
                                    day_index, resolve_numeric_first, resolve_text_first)
from careday.keys import AK, SRC
from careday.operators import rollup as R
from careday.operators.codes import bounded_broadcast
from careday.plans.common import bounds, raw, table

VANCOMYCIN_ITEMID = 610050

VANCO_COLUMNS = ["all_vanco_charttime", "all_vanco_value", "all_vanco_valuenum", "all_vanco_valueuom",
                 "all_vanco_flag"]


def vanco_by_day(bounds_df: DataFrame, labs: DataFrame, itemid: int = VANCOMYCIN_ITEMID) -> DataFrame:
    """Per admission day, the raw fields of the vancomycin result with the greatest
    resolved number (text first, then the stored number); ties go to the earliest
    row in file order.  Results without a number do not count."""
    v = labs.where(F.col("itemid") == itemid).withColumn("_resolved", resolve_text_first("value", "valuenum"))
    peak = R.pick_row("peak", {
        "all_vanco_charttime": F.col("charttime"), "all_vanco_value": F.col("value"),
        "all_vanco_valuenum": F.col("valuenum"), "all_vanco_valueuom": F.col("valueuom"),
        "all_vanco_flag": F.col("flag")},
        order=[-F.col("_resolved"), F.col(SRC)], how="min")
    return R.rollup_by_day(v.where(F.col("_resolved").isNotNull()), bounds_df, F.col("charttime"), [peak])


def lab_measures(tie: str = SRC) -> list[R.Measure]:
    """The pooled daily lab measures; "last" values follow chart time (null times last), ties by ``tie``."""
    number = resolve_numeric_first("valuenum", "value")
    order = by_time("charttime", tie)
    return [
        R.non_null_count("other_labs_count", F.col("itemid")),
        R.non_null_count("other_labs_numeric_count", number),
        R.mean("other_labs_numeric_mean", number),
        R.greatest("other_labs_numeric_max", number),
        R.true_count("other_labs_abnormal_count", contains_ignore_case("flag", "abnormal")),
        R.greatest("other_labs_last_charttime", F.col("charttime")),
        R.last_non_null("other_labs_last_itemid", F.col("itemid"), order),
        R.last_non_null("other_labs_last_value", F.col("value"), order),
        R.last_non_null("other_labs_last_flag", F.col("flag"), order),
    ]


def other_labs_by_day(bounds_df: DataFrame, labs: DataFrame) -> DataFrame:
    """Per admission day, all lab items pooled: counts, numeric mean and maximum,
    abnormal flags, last chart time and the last non-null item, value and flag by
    chart time (null times last, ties in file order)."""
    return R.rollup_by_day(labs, bounds_df, F.col("charttime"), lab_measures())


def vanco_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day: the raw fields of the day's peak vancomycin result."""
    return vanco_by_day(bounds(spark, data_dir), table(spark, data_dir, "labevents"))


def other_labs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day: pooled lab counts, numeric mean and maximum, abnormal count and last values."""
    return other_labs_by_day(bounds(spark, data_dir), table(spark, data_dir, "labevents"))


def lab_value_clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lab result's text value as a plain decimal number, or null."""
    labs = raw(spark, data_dir, "labevents")
    return labs.select("labevent_id", clean_numeric("value").alias("value_number"))


def lab_value_text_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lab result's number read from its text first, else its stored number."""
    labs = raw(spark, data_dir, "labevents")
    return labs.select("labevent_id", resolve_text_first("value", "valuenum").alias("resolved"))


def lab_value_numeric_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lab result's stored number, else the number read from its text."""
    labs = raw(spark, data_dir, "labevents")
    return labs.select("labevent_id", resolve_numeric_first("valuenum", "value").alias("resolved"))


def lab_comment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments trimmed of spaces and tabs, placeholders and empty text as null."""
    labs = raw(spark, data_dir, "labevents")
    return labs.select("labevent_id", clean_text("comments", NUMERIC_MISSING).alias("comment"))


def lab_abnormal_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each lab result's flag contains "abnormal", ignoring case."""
    labs = raw(spark, data_dir, "labevents")
    return labs.select("labevent_id", contains_ignore_case("flag", "abnormal").alias("is_abnormal"))


def lab_event_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lab result of a known admission with its day index and whether that
    day lies past the admission's last spine day."""
    labs = raw(spark, data_dir, "labevents").select("labevent_id", *AK, "charttime")
    j = labs.join(bounded_broadcast(bounds(spark, data_dir)), AK, "inner")
    d = day_index(F.to_date("charttime"), F.col("admit_date"))
    return j.select("labevent_id", d.alias("day_index"), (d > F.col("last_day")).alias("past_last_day"))


def specimen_collapse_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab rows collapsed to one per specimen, each column by the rule its name selects."""
    from careday.operators.collapse import collapse_by_name
    labs = table(spark, data_dir, "labevents")
    cols = ["valuenum", "value", "ref_range_lower", "ref_range_upper", "flag", "storetime"]
    return collapse_by_name(labs.select("specimen_id", *cols, SRC), ["specimen_id"], cols, by_file())

