"""What patients were given, and what was known at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careday.functions.text import WHITE_SPACE, contains_ignore_case, epoch_micros, resolve_numeric_first
from careday.keys import AK
from careday.operators.joins import join_latest
from careday.plans.common import raw

MINUTE = 60_000_000


def latest_labs_at_orders(prescriptions: DataFrame, labs: DataFrame) -> DataFrame:
    """For every distinct drug order and lab item: the patient's latest numeric result up to the order's start.

    Results count from any stay and however old they are; of several at one time, the
    greatest ``labevent_id``.  Items without an earlier result have no row."""
    orders = prescriptions.select("subject_id", "starttime", "drug").dropna().distinct()
    results = (labs.select("subject_id", "itemid", "labevent_id", "charttime", resolve_numeric_first("valuenum", "value").alias("value_num"))
               .dropna())
    # The items that a patient has a result of by each time of ordering; several drugs often share a time.
    items = results.groupBy("subject_id", "itemid").agg(F.min("charttime").alias("first"))
    asked = orders.select("subject_id", "starttime").distinct().join(items, "subject_id").where("first <= starttime").drop("first")
    known = join_latest(asked, results, ["subject_id", "itemid"], "starttime", "charttime", tie="labevent_id")
    return (orders.join(known, ["subject_id", "starttime"])
            .select("subject_id", "starttime", "drug", "itemid", "labevent_id", "charttime", "value_num"))


def labs_at_drug_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest lab results at every drug order, for dosing review (see ``latest_labs_at_orders``)."""
    return latest_labs_at_orders(raw(spark, data_dir, "prescriptions"), raw(spark, data_dir, "labevents"))


def active_times(prescriptions: DataFrame) -> DataFrame:
    """When each drug was active in each admission, as stretches (``start``, ``end``) that don't touch.

    An order covers the time from its start up to, not including, its stop.  Orders
    without a drug name or of no length don't count.  Names are in lower case, without
    outer white space."""
    orders = (prescriptions.select(*AK, F.lower(F.btrim("drug", F.lit(WHITE_SPACE))).alias("drug"), F.col("starttime").alias("start"),
                                   F.col("stoptime").alias("end"))
              .dropna().where("drug != '' AND end > start").distinct())
    drug = Window.partitionBy(*AK, "drug").orderBy("start", "end")
    covered = F.max("end").over(drug.rowsBetween(Window.unboundedPreceding, -1))
    apart = orders.withColumn("_new", F.coalesce(F.col("start") > covered, F.lit(True)).cast("int"))
    return (apart.withColumn("_stretch", F.sum("_new").over(drug.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*AK, "drug", "_stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_stretch"))


def overlapping_drugs(prescriptions: DataFrame) -> DataFrame:
    """Per admission and pair of drugs: the minutes in which both were active.

    Stretches are cut at midnight and meet only those of the same day, so that a long
    stay is spread over its days and drugs given weeks apart are never compared."""
    active = active_times(prescriptions)
    days = active.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND")))))
    midnight = F.col("day").cast("timestamp_ntz")
    cut = days.select(*AK, "day", "drug", epoch_micros(F.greatest("start", midnight)).alias("start"),
                      epoch_micros(F.least("end", midnight + F.expr("INTERVAL 1 DAY"))).alias("end"))
    first = cut.select(*AK, "day", F.col("drug").alias("drug_a"), F.col("start").alias("_start"), F.col("end").alias("_end"))
    shared = F.least("_end", "end") - F.greatest("_start", "start")
    met = first.join(cut, [*AK, "day"]).where((F.col("drug_a") < F.col("drug")) & (shared > 0))
    return met.groupBy(*AK, "drug_a", F.col("drug").alias("drug_b")).agg((F.sum(shared) / MINUTE).alias("overlap_minutes"))


def drug_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pairs of drugs were ordered for the same time and for how long, for interaction checks."""
    return overlapping_drugs(raw(spark, data_dir, "prescriptions"))


def suspected_infections(inputs: DataFrame, cultures: DataFrame, hours_before: int = 72, hours_after: int = 24) -> DataFrame:
    """Per admission: the first time that an antibiotic and a culture lie close together.

    A culture counts if it was taken at most ``hours_before`` the antibiotic's start or at
    most ``hours_after`` it.  For each antibiotic only the earliest such culture can give the
    first suspicion, so it is looked up by time and no pairs are formed."""
    given = (inputs.where(contains_ignore_case("ordercategoryname", "antibiotic"))
             .select(*AK, F.col("starttime").alias("antibiotic_time")).dropna().distinct())
    asked = given.withColumn("_from", F.col("antibiotic_time") - F.expr(f"INTERVAL {hours_before} HOURS"))
    taken = cultures.select("subject_id", F.col("charttime").alias("culture_time")).dropna().distinct()
    pairs = join_latest(asked, taken, ["subject_id"], "_from", "culture_time", following=True)
    pairs = pairs.where(F.col("culture_time") <= F.col("antibiotic_time") + F.expr(f"INTERVAL {hours_after} HOURS"))
    first = F.min(F.struct(F.least("antibiotic_time", "culture_time").alias("suspected_time"), "antibiotic_time", "culture_time"))
    return pairs.groupBy(*AK).agg(first.alias("first")).select(*AK, "first.*")


def infection_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """When an infection was first suspected in each admission (see ``suspected_infections``)."""
    return suspected_infections(raw(spark, data_dir, "inputevents"), raw(spark, data_dir, "microbiologyevents"))
