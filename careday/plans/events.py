"""Jobs over several event tables: fluid balance, susceptibility and the patient event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careday.functions.text import clean_numeric, trim_blanks
from careday.keys import AK, DK
from careday.operators import rollup as R
from careday.operators.spine import admission_bounds, day_spine
from careday.plans.common import raw, table
from careday.session import job_folder
from careday.sources.store import replace_table


def fluid_balance(admissions: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per spine day: fluid given, fluid lost, their difference and its running sum over the stay, in mL.

    An input's whole amount counts on the day it starts; only amounts in mL or L
    count.  Outputs count if their text is a plain number.  Admissions without a
    counted row are left out; a day of the others without one has zeros."""
    bounds = admission_bounds(admissions)
    unit = F.lower(trim_blanks("amountuom"))
    given = F.col("amount").cast("double") * F.when(unit == "ml", 1.0).when(unit == "l", 1000.0)
    lost = clean_numeric("value")
    started = F.coalesce("starttime", "storetime", "endtime")

    def totals(events: DataFrame, name: str, amount: Column, time: Column) -> DataFrame:
        return R.rollup_by_day(events.where(amount.isNotNull()), bounds, time, [R.exact_sum(name, amount)])

    sums = totals(inputs, "given", given, started).join(totals(outputs, "lost", lost, F.col("charttime")), DK, "full")
    days = day_spine(admissions).select(*DK).join(sums.select(*AK).distinct(), AK, "left_semi").join(sums, DK, "left")
    days = days.select(*DK, *[F.coalesce(name, F.lit(0.0)).cast(R.EXACT).alias(name) for name in ("given", "lost")])
    net = F.col("given") - F.col("lost")
    running = F.sum(net).over(Window.partitionBy(*AK).orderBy("day_index"))
    columns = {"in_ml": F.col("given"), "out_ml": F.col("lost"), "net_ml": net, "balance_ml": running}
    return days.select(*DK, *[F.round(value, 2).cast("double").alias(name) for name, value in columns.items()])


def fluid_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fluid balance of every admission in ``data_dir`` (see ``fluid_balance``)."""
    return fluid_balance(table(spark, data_dir, "admissions"), raw(spark, data_dir, "inputevents"),
                         raw(spark, data_dir, "outputevents"))


def susceptibility(micro: DataFrame) -> DataFrame:
    """Per organism and antibiotic: how many patients' first isolates are susceptible, intermediate or resistant.

    A patient's first isolate of an organism is the earliest specimen with
    results for it; the worst of several results for one antibiotic counts."""
    grade = F.upper(trim_blanks("interpretation"))
    rank = F.when(grade == "R", 3).when(grade == "I", 2).when(grade == "S", 1)
    results = (micro.withColumn("rank", rank).where("org_itemid IS NOT NULL AND ab_itemid IS NOT NULL AND rank IS NOT NULL")
               .select("subject_id", "org_itemid", "ab_itemid", F.struct("chartdate", "micro_specimen_id").alias("specimen"),
                       "rank", "org_name", "ab_name"))
    # The first specimen of each antibiotic, with its worst result; then only those of the organism's first specimen.
    worst = results.groupBy("subject_id", "org_itemid", "ab_itemid", "specimen").agg(
        F.max("rank").alias("rank"), F.max("org_name").alias("org_name"), F.max("ab_name").alias("ab_name"))
    first = results.groupBy("subject_id", "org_itemid").agg(F.min("specimen").alias("specimen"))
    counted = worst.join(first, ["subject_id", "org_itemid", "specimen"])
    having = lambda wanted: F.count_if(F.col("rank") == wanted)
    return counted.groupBy("org_itemid", "ab_itemid").agg(
        F.max("org_name").alias("org_name"), F.max("ab_name").alias("ab_name"), F.count("*").alias("isolates"),
        having(1).alias("susceptible"), having(2).alias("intermediate"), having(3).alias("resistant"),
        (having(1) / F.count("*")).alias("susceptible_share"))


def antibiotic_susceptibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """The susceptibility table of all microbiology results in ``data_dir`` (see ``susceptibility``)."""
    return susceptibility(raw(spark, data_dir, "microbiologyevents"))


# For each event table: time, code, number, text and unit; None where it has none.
LOGGED = {
    "labevents": ("charttime", "itemid", "valuenum", "value", "valueuom"),
    "chartevents": ("charttime", "itemid", "valuenum", "value", "valueuom"),
    "outputevents": ("charttime", "itemid", None, "value", "valueuom"),
    "datetimeevents": ("charttime", "itemid", None, "value", None),
    "inputevents": ("starttime", "itemid", "amount", "statusdescription", "amountuom"),
    "prescriptions": ("starttime", "drug", None, "dose_val_rx", "dose_unit_rx"),
    "microbiologyevents": ("charttime", "test_itemid", None, "org_name", None),
    "procedures_icd": ("chartdate", "icd_code", None, None, None),
    "admissions": ("admittime", "admission_type", None, "admission_location", None),
    "icustays": ("intime", "first_careunit", "los", "last_careunit", None),
    "transfers": ("intime", "eventtype", None, "careunit", None),
}
LOG_COLUMNS = {"event_time": "timestamp_ntz", "code": "string", "value_num": "double", "value_text": "string", "unit": "string"}


def patient_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event of every patient in one long table, stored with each patient's events together and in time order.

    Rows are range-partitioned by patient and time, so that a patient with very
    many events fills several files in a row instead of one task."""
    log = None
    for source, columns in LOGGED.items():
        made = [(F.lit(None) if c is None else F.col(c)).cast(kind).alias(name) for c, (name, kind) in zip(columns, LOG_COLUMNS.items())]
        rows = raw(spark, data_dir, source).select(*AK, made[0], F.lit(source).alias("source"), *made[1:])
        log = rows if log is None else log.unionByName(rows)
    order = ["subject_id", "event_time", "source", "code"]
    folder = job_folder(spark, "patient_event_log")
    replace_table(log.repartitionByRange(*order).sortWithinPartitions(*order), folder)
    return spark.read.parquet(folder)
