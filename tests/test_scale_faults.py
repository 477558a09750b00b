"""Results that must not depend on the size of the data, its names or its precision,
and stored results of one call that must survive the next."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from careday.operators import rollup as R
from careday.operators.ranking import global_rank
from careday.plans import admissions
from careday.streaming import daily as streams
from tests.helpers import ts


def test_every_row_of_a_large_table_gets_its_own_rank(spark):
    rows = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("x"))
    ranked = global_rank(rows, [F.col("x")])
    got = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (300_000, 300_000, 1, 300_000)


def test_sums_keep_very_small_values(spark):
    rows = spark.createDataFrame([(1, 4e-13), (1, 4e-13), (2, 0.1), (2, 0.2)], "k long, x double")
    out = R.aggregate(rows, ["k"], [R.exact_sum("total", F.col("x")), R.mean("average", F.col("x"))])
    assert {r.k: (r.total, r.average) for r in out.collect()} == {1: (8e-13, 4e-13), 2: (0.3, 0.15)}


@pytest.mark.parametrize("query", [admissions.admission_day_spine, admissions.admissions_ingest, admissions.chartevents_ingest,
                                   streams.lab_daily_stream])
def test_a_second_folder_leaves_the_first_result_alone(spark, sf0001, sf001, query):
    small = query(spark, sf0001)
    before = small.count()
    large = query(spark, sf001)
    assert large.count() > before == small.count()
    assert large.select("subject_id").distinct().count() > small.select("subject_id").distinct().count()


def test_a_stream_resumes_in_the_callers_folder(spark, sf0001, scratch):
    first = streams.lab_daily_stream(spark, sf0001, f"{scratch}/stream").collect()
    again = streams.lab_daily_stream(spark, sf0001, f"{scratch}/stream").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))


def test_microbiology_falls_back_to_text_and_to_the_chart_date(spark):
    from careday.plans.microbiology import microbiology_by_day
    bounds = spark.createDataFrame([(1, 10, ts("2030-03-01").date(), 9)], "subject_id long, hadm_id long, admit_date date, last_day int")
    # Made-up cultures: day 1 has a number and a later word, day 2 only a word; no row has a time.
    rows = [(1, 10, ts("2030-03-02"), None, "5", ("f", 0)), (1, 10, ts("2030-03-02"), None, "few", ("f", 1)),
            (1, 10, ts("2030-03-03"), None, "few", ("f", 2))]
    micro = spark.createDataFrame(rows, "subject_id long, hadm_id long, chartdate timestamp_ntz, charttime timestamp_ntz, quantity string, "
                                        "src_order struct<file:string,row:long>")
    assert {r.day_index: r.micro_quantity for r in microbiology_by_day(bounds, micro).collect()} == {1: "5.0", 2: "few"}


def test_fluid_balance_by_hand(spark):
    from careday.plans.events import fluid_balance
    from tests.helpers import frame
    stay = [{"subject_id": 1, "hadm_id": 10, "admittime": ts("2030-03-01 22:00:00"), "dischtime": ts("2030-03-03 09:00:00"), "hospital_expire_flag": 0}]
    given = [{"subject_id": 1, "hadm_id": 10, "starttime": ts("2030-03-01 23:00:00"), "amount": 0.5, "amountuom": " L"},
             {"subject_id": 1, "hadm_id": 10, "starttime": ts("2030-03-03 01:00:00"), "amount": 20.25, "amountuom": "mL"},
             {"subject_id": 1, "hadm_id": 10, "starttime": ts("2030-03-03 01:00:00"), "amount": 9.0, "amountuom": "mg"}]
    lost = [{"subject_id": 1, "hadm_id": 10, "charttime": ts("2030-03-02 01:00:00"), "value": "1,000"},
            {"subject_id": 1, "hadm_id": 10, "charttime": ts("2030-03-02 01:00:00"), "value": "50 mL"}]
    out = fluid_balance(frame(spark, "admissions", stay), frame(spark, "inputevents", given), frame(spark, "outputevents", lost))
    assert sorted(tuple(r)[2:] for r in out.collect()) == [(0, 500.0, 0.0, 500.0, 500.0), (1, 0.0, 1000.0, -1000.0, -500.0), (2, 20.25, 0.0, 20.25, -479.75)]
