"""Medication, order and infusion features.

Each table is reduced per admission day of its start time; medications and
infusions count on their start day only and are not spread over their
duration.  "Last" means last in file order unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from careday.functions.ordering import by_file
from careday.functions.text import (ADMIN_PATTERN, ORDER_PROVIDER_MISSING, ORDER_TEXT_MISSING, clean_numeric,
                                    first_time, null_if_in, pattern_flag, real)
from careday.keys import AK, DK
from careday.operators import rollup as R
from careday.operators.setops import union_batches
from careday.operators.spine import admission_bounds, day_spine
from careday.plans.common import bounds, table
from careday.session import job_folder
from careday.sources.csv import ingest_csv
from careday.sources.schemas import SCHEMAS
from careday.sources.tables import conform_schema


def prescription_measures() -> list[R.Measure]:
    """Daily prescription measures: order count, first start, last stop, last drug and route (file
    order), largest dose, strength and doses per 24 hours."""
    order = by_file()
    return [
        R.non_null_count("presc_orders_count", F.col("drug")),
        R.least("presc_first_start", F.col("starttime")),
        R.greatest("presc_last_stop", F.col("stoptime")),
        R.last_non_null("presc_last_drug", F.col("drug"), order),
        R.last_non_null("presc_last_route", F.col("route"), order),
        R.greatest("presc_max_dose", clean_numeric("dose_val_rx")),
        R.greatest("presc_max_strength", clean_numeric("prod_strength")),
        R.greatest("presc_doses_per_24h", real("doses_per_24_hrs")),
    ]


def prescription_time():
    """Starttime, else stoptime."""
    return first_time("starttime", "stoptime")


def prescriptions_by_day(bounds_df: DataFrame, rx: DataFrame) -> DataFrame:
    """Per admission day of starttime (else stoptime): order count, first start,
    last stop, last drug and route, and the largest dose, strength and doses
    per 24 hours parsed from their text."""
    return R.rollup_by_day(rx, bounds_df, prescription_time(), prescription_measures())


def prescription_partials(bounds_df: DataFrame, rx: DataFrame) -> DataFrame:
    """Per admission day, the unfinished aggregate buffers of one batch."""
    return R.day_buffers(rx, bounds_df, prescription_time(), prescription_measures())


def merge_prescription_batches(partials: list[DataFrame]) -> DataFrame:
    """Merge per-batch daily buffers: counts add, extremes combine, and last
    values come from the batch holding the later file position."""
    return R.merge_partials(union_batches(partials), DK, prescription_measures())


def pharmacy_by_day(bounds_df: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Per admission day of starttime (else verifiedtime, else entertime)."""
    order = by_file()
    measures = [
        R.non_null_count("pharm_dispense_count", F.col("medication")),
        R.least("pharm_first_start", F.col("starttime")),
        R.greatest("pharm_last_stop", F.col("stoptime")),
        R.last_non_null("pharm_last_med", F.col("medication"), order),
        R.last_non_null("pharm_last_route", F.col("route"), order),
        R.greatest("pharm_max_fill_qty", clean_numeric("fill_quantity")),
    ]
    time = first_time("starttime", "verifiedtime", "entertime")
    return R.rollup_by_day(pharmacy, bounds_df, time, measures)


def emar_by_day(bounds_df: DataFrame, emar: DataFrame, admin_pattern: str = ADMIN_PATTERN) -> DataFrame:
    """Per admission day of charttime: events, administrations (the pattern also
    matches "Not Given" and "Hold Dose"), last event and medication, last time."""
    order = by_file()
    measures = [
        R.non_null_count("emar_events_count", F.col("event_txt")),
        R.true_count("emar_admin_count", pattern_flag("event_txt", admin_pattern)),
        R.last_non_null("emar_last_event", F.col("event_txt"), order),
        R.last_non_null("emar_last_med", F.col("medication"), order),
        R.greatest("emar_last_charttime", F.col("charttime")),
    ]
    return R.rollup_by_day(emar, bounds_df, F.col("charttime"), measures)


POE_REQUIRED = AK + ["poe_id", "ordertime"]
POE_OPTIONAL = {"order_provider_id": StringType(), "order_type": StringType(), "order_subtype": StringType(),
                "transaction_type": StringType(), "order_status": StringType()}


def provider_orders_by_day(bounds_df: DataFrame, poe: DataFrame) -> DataFrame:
    """Per admission day of ordertime: order count, first and last order time,
    and first or last row attributes in file order (nulls included).  Optional
    columns may be absent; a missing required column fails."""
    p = conform_schema(poe, POE_REQUIRED, POE_OPTIONAL, "provider orders")
    order = by_file()
    text = {c: null_if_in(F.col(c), ORDER_TEXT_MISSING) for c in POE_OPTIONAL}
    provider = null_if_in(F.col("order_provider_id"), ORDER_PROVIDER_MISSING)
    measures = [
        R.non_null_count("poe_events_count", F.col("poe_id")),
        R.least("poe_first_ordertime", F.col("ordertime")),
        R.greatest("poe_last_ordertime", F.col("ordertime")),
        R.first_row_value("poe_first_order_provider", provider, order),
        R.last_row_value("poe_last_order_provider", provider, order),
        R.last_row_value("poe_last_order_type", text["order_type"], order),
        R.last_row_value("poe_last_order_subtype", text["order_subtype"], order),
        R.last_row_value("poe_last_transaction_type", text["transaction_type"], order),
        R.last_row_value("poe_last_order_status", text["order_status"], order),
    ]
    return R.rollup_by_day(p, bounds_df, F.col("ordertime"), measures)


def infusion_time():
    """Starttime, else storetime, else endtime; infusions count on their start day only."""
    return first_time("starttime", "storetime", "endtime")


def ingredients_by_day(bounds_df: DataFrame, events: DataFrame) -> DataFrame:
    """Per admission day of the infusion start: ingredient events, total amount (0 when none), maximum
    rate, last item (even if null) and last status."""
    order = by_file()
    measures = [
        R.row_count("ing_events_count"),
        R.exact_sum("ing_total_amount", real("amount")),
        R.greatest("ing_max_rate", real("rate")),
        R.last_row_value("ing_last_itemid", F.col("itemid"), order),
        R.last_non_null("ing_last_status", F.col("statusdescription"), order),
    ]
    return R.rollup_by_day(events, bounds_df, infusion_time(), measures)


def inputs_by_day(bounds_df: DataFrame, events: DataFrame) -> DataFrame:
    """Per admission day of the infusion start: input events, total amounts (0 when none), maximum
    rate, last order category (even if null) and last status."""
    order = by_file()
    measures = [
        R.row_count("input_events_count"),
        R.exact_sum("input_total_amount", real("amount")),
        R.exact_sum("input_totalamount_field", real("totalamount")),
        R.greatest("input_max_rate", real("rate")),
        R.last_row_value("input_last_ordercat", F.col("ordercategoryname"), order),
        R.last_non_null("input_last_status", F.col("statusdescription"), order),
    ]
    return R.rollup_by_day(events, bounds_df, infusion_time(), measures)


def procedure_events_by_day(bounds_df: DataFrame, events: DataFrame) -> DataFrame:
    """Per admission day of the start: ICU procedure events, largest value, last unit, location (even
    if null) and category."""
    order = by_file()
    measures = [
        R.row_count("proc_events_count"),
        R.greatest("proc_max_value", real("value")),
        R.last_non_null("proc_last_valueuom", F.col("valueuom"), order),
        R.last_row_value("proc_last_location", F.col("location"), order),
        R.last_non_null("proc_last_category", F.col("ordercategoryname"), order),
    ]
    return R.rollup_by_day(events, bounds_df, infusion_time(), measures)


def prescriptions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day of the prescriptions in ``data_dir``."""
    return prescriptions_by_day(bounds(spark, data_dir), table(spark, data_dir, "prescriptions"))


def medications_by_day(admissions: DataFrame, rx: DataFrame, pharmacy: DataFrame, emar: DataFrame) -> DataFrame:
    """Every spine day with its prescription, pharmacy and administration features side by side."""
    b = admission_bounds(admissions)
    days = day_spine(admissions).select(*DK)
    for features in (prescriptions_by_day(b, rx), pharmacy_by_day(b, pharmacy), emar_by_day(b, emar)):
        days = days.join(features, DK, "left")
    return days


# Columns that the medication features cannot do without, by table.
MEDICATION_EXTRACTS = {"admissions": ["admittime", "dischtime"], "prescriptions": ["starttime", "drug"],
                       "pharmacy": ["starttime", "medication"], "emar": ["charttime", "event_txt"]}


def medications_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The daily medication features straight from CSV extracts: ``<csv_dir>/<table>.csv``, a file or folder of files.

    Each extract is loaded once into a typed table in the job's folder; rows
    whose keys or times cannot be read are set aside there (see ``ingest_csv``)."""
    folder = job_folder(spark, "medications_from_csv")
    loaded = [ingest_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", SCHEMAS[name], f"{folder}/{name}", AK, required)
              for name, required in MEDICATION_EXTRACTS.items()]
    return medications_by_day(*loaded)
