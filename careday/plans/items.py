"""Datetime and output item features, one value per admission day and item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.functions.dates import read_datetime
from careday.functions.names import item_feature_names
from careday.functions.ordering import by_time
from careday.functions.text import (CHART_TEXT_MISSING, OUTPUT_TEXT_MISSING, iso_text, null_if_in, plain_number,
                                    trim_blanks)
from careday.keys import DK
from careday.operators import rollup as R
from careday.operators.codes import bounded_broadcast
from careday.plans.chart import dictionary_slice
from careday.plans.common import bounds, raw, table
from careday.session import job_folder
from careday.sources.store import replace_table

# Forms besides ISO in which charted dates are commonly written.
CHARTED_FORMATS = ("MM/dd/yyyy HH:mm", "MM/dd/yyyy", "dd-MMM-yyyy")


def datetime_items_by_day(bounds_df: DataFrame, events: DataFrame, d_items: DataFrame,
                          formats: Sequence[str] = ()) -> DataFrame:
    """Per admission day and datetime item: the parsed value of the last row (by
    chart time, null times last, ties in file order) that parses as a date-time,
    as ISO text; with none, the last row's text (placeholders as null).  ``formats``
    lists forms to read besides ISO (see ``careday.functions.dates``)."""
    items = dictionary_slice(d_items, "datetimeevents")
    ev = events.join(bounded_broadcast(items), "itemid", "left_semi").withColumn("_dt", read_datetime("value", formats))
    order = by_time("charttime")
    measures = [R.last_non_null("_last_dt", F.col("_dt"), order),
                R.last_row_value("_last_text", null_if_in(F.col("value"), CHART_TEXT_MISSING), order)]
    daily = R.rollup_by_day(ev, bounds_df, F.col("charttime"), measures, extra_keys=["itemid"])
    text = F.when(F.col("_last_dt").isNotNull(), iso_text("_last_dt")).otherwise(F.col("_last_text"))
    return daily.select(*DK, "itemid", text.alias("value_text"))


def output_items_by_day(bounds_df: DataFrame, events: DataFrame, d_items: DataFrame) -> DataFrame:
    """Per admission day and output item: the sum of values that are plain
    decimals after trimming (commas are not removed); with none, the last
    non-placeholder text by chart time."""
    items = dictionary_slice(d_items, "outputevents")
    ev = events.join(bounded_broadcast(items), "itemid", "left_semi")
    number = plain_number(trim_blanks("value"))
    text_ok = F.coalesce(~trim_blanks("value").isin(OUTPUT_TEXT_MISSING), F.lit(False))
    order = by_time("charttime")
    measures = [R.exact_sum("value_num", number, empty=None),
                R.last_non_null("_last_text", F.when(text_ok, F.col("value")), order)]
    daily = R.rollup_by_day(ev, bounds_df, F.col("charttime"), measures, extra_keys=["itemid"])
    text = F.when(F.col("value_num").isNull(), F.col("_last_text"))
    return daily.select(*DK, "itemid", "value_num", text.alias("value_text"))


def feature_names_for(d_items: DataFrame, linksto: str, prefix: str) -> DataFrame:
    """Unique, safe column names, with ``prefix``, for the dictionary items of one event table."""
    items = dictionary_slice(d_items, linksto).join(d_items.select("itemid", "label", "abbreviation"), "itemid")
    return item_feature_names(items, prefix)


def datetime_item_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique, safe ``datetimeevents_`` column name for every datetime item."""
    return feature_names_for(raw(spark, data_dir, "d_items"), "datetimeevents", "datetimeevents_")


def output_item_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique, safe ``outputevents_`` column name for every output item."""
    return feature_names_for(raw(spark, data_dir, "d_items"), "outputevents", "outputevents_")


def datetime_event_values(spark: SparkSession, data_dir: str, formats: Sequence[str] = CHARTED_FORMATS) -> DataFrame:
    """Every datetime event with ``value_time``, its text read as a date-time in ISO form or one of ``formats``.

    Rows whose text fits no form are also written to ``unread`` in the job's folder, for review."""
    events = raw(spark, data_dir, "datetimeevents")
    timed = events.withColumn("value_time", read_datetime("value", formats))
    unread = timed.where(F.col("value").isNotNull() & F.col("value_time").isNull()).select(*events.columns)
    replace_table(unread, f"{job_folder(spark, 'datetime_event_values')}/unread")
    return timed


def datetime_items_daily(spark: SparkSession, data_dir: str, formats: Sequence[str] = CHARTED_FORMATS) -> DataFrame:
    """Per admission day and datetime item: the last charted date-time as ISO text, else the last text."""
    return datetime_items_by_day(bounds(spark, data_dir), table(spark, data_dir, "datetimeevents"), raw(spark, data_dir, "d_items"), formats)
