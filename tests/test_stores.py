"""Stored tables: CSV export, ingest with quarantine, batch appends, keyed
upserts, streams that restart from saved progress, and incremental refresh."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from careday.keys import DK
from careday.operators.spine import admission_bounds
from careday.plans import admissions as A
from careday.plans.common import bounds, table
from careday.plans.labs import other_labs_by_day
from careday.plans.medications import provider_orders_by_day
from careday.sources.published import Published
from careday.sources.tables import MissingColumnsError, table_path
from careday.streaming.daily import lab_daily_stream_from
from tests.helpers import frame, ts


RERUN = """
import sys
from careday.plans.admissions import admission_day_spine
from careday.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[3]})
admission_day_spine(spark, sys.argv[1], sys.argv[2])
"""


def test_another_process_replaces_the_spine(spark, data_root, scratch):
    output = Published(spark, f"{scratch}/spine")
    assert output.current() is None
    old = A.admission_day_spine(spark, f"{data_root}/sf0.001", output.folder)
    before = output.current()
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", RERUN, f"{data_root}/sf0.01", output.folder, f"{scratch}/checkpoint"], check=True, cwd=root,
                   env=os.environ | {"PYTHONPATH": root}, timeout=300)
    new = spark.read.parquet(f"{output.current()}/table")
    assert output.current() != before and new.count() > old.count() > 0


def test_a_stop_halfway_leaves_the_published_version(spark, scratch):
    output = Published(spark, f"{scratch}/output")
    write = lambda x: lambda path: spark.createDataFrame([(x,)], "x long").write.parquet(path)
    output.publish(write(1))

    def stopped(path):
        write(2)(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.publish(stopped)
    assert spark.read.parquet(output.current()).first().x == 1
    for x in range(3, 14):
        output.publish(write(x))
        assert spark.read.parquet(output.current()).first().x == x


def test_ingest_quarantines_rejected_rows(spark, scratch):
    # Made-up admissions with a null admittime, an exact copy and a null hadm_id.
    rows = [{"subject_id": 1, "hadm_id": 10, "admittime": ts("2030-03-01 22:00:00"), "hospital_expire_flag": 0},
            {"subject_id": 1, "hadm_id": 10, "admittime": ts("2030-03-01 22:00:00"), "hospital_expire_flag": 0},
            {"subject_id": 2, "hadm_id": 20, "admittime": None, "hospital_expire_flag": 0},
            {"subject_id": 3, "hadm_id": None, "admittime": ts("2030-03-01 22:00:00"), "hospital_expire_flag": 0}]
    src = f"{scratch}/admissions.parquet"
    frame(spark, "admissions", rows).drop("src_order").write.parquet(src)
    clean = A.ingest_admissions(spark, src, f"{scratch}/out")
    assert [r["hadm_id"] for r in clean.collect()] == [10]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert reasons == ["null admittime", "null hadm_id"]


def test_ingest_fails_on_missing_required_column(spark, scratch):
    src = f"{scratch}/bad.parquet"
    spark.createDataFrame([(1, 10)], "subject_id long, hadm_id long").write.parquet(src)
    with pytest.raises(MissingColumnsError):
        A.ingest_admissions(spark, src, f"{scratch}/out")


def test_provider_orders_accept_missing_optional_and_reject_missing_required(spark):
    poe = spark.createDataFrame([(1, 10, "p1", ts("2030-03-02 08:00:00"), ("f", 0))],
                                "subject_id long, hadm_id long, poe_id string, ordertime timestamp_ntz, "
                                "src_order struct<file:string,row:long>")
    adm = frame(spark, "admissions", [{"subject_id": 1, "hadm_id": 10, "admittime": ts("2030-03-01 22:00:00"),
                                       "dischtime": ts("2030-03-05 09:00:00"), "hospital_expire_flag": 0}])
    out = provider_orders_by_day(admission_bounds(adm), poe).first()
    assert out["poe_events_count"] == 1 and out["poe_last_order_status"] is None
    with pytest.raises(MissingColumnsError):
        provider_orders_by_day(admission_bounds(adm), poe.drop("poe_id"))


def split_into_files(spark, df, folder, parts):
    """Rows written as several files, so a stream sees several arrivals."""
    os.makedirs(f"{folder}/in")
    for i in range(parts):
        df.where(F.pmod(F.col("labevent_id"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
        for name in os.listdir(f"{folder}/part{i}"):
            if name.endswith(".parquet"):
                shutil.copy(f"{folder}/part{i}/{name}", f"{folder}/in/{i}.parquet")


def test_lab_stream_restarts_without_double_counting(spark, sf0001, scratch):
    labs = spark.read.parquet(table_path(sf0001, "labevents"))
    b = bounds(spark, sf0001)
    staged = f"{scratch}/staged"
    split_into_files(spark, labs, staged, 3)
    os.makedirs(f"{scratch}/in2")
    for name in sorted(os.listdir(f"{staged}/in")):
        shutil.copy(f"{staged}/in/{name}", f"{scratch}/in2/{name}")
        if name == "0.parquet":
            first = lab_daily_stream_from(spark, f"{scratch}/in2", b, f"{scratch}/job")
            assert first.count() > 0
    final = lab_daily_stream_from(spark, f"{scratch}/in2", b, f"{scratch}/job")
    again = lab_daily_stream_from(spark, f"{scratch}/in2", b, f"{scratch}/job")
    lab_frame = labs.withColumn("src_order", F.struct(F.lit("x").alias("file"), F.col("labevent_id").alias("row")))
    expected = other_labs_by_day(b, lab_frame)
    for got in (final, again):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_chart_stream_updates_day_rows_as_files_arrive(spark, sf0001, scratch):
    from careday.plans.chart import ARRIVAL_FREE, chart_items_by_day, dictionary_slice
    from careday.streaming.daily import chart_item_daily_stream_from
    chart = spark.read.parquet(table_path(sf0001, "chartevents"))
    d_items = spark.read.parquet(table_path(sf0001, "d_items"))
    b = bounds(spark, sf0001)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    early = F.col("storetime") < F.lit("2150-01-01").cast("timestamp_ntz")
    for i, part in enumerate([chart.where(early | F.col("storetime").isNull()), chart.where(~early)]):
        staged = f"{scratch}/staged{i}"
        part.coalesce(1).write.parquet(staged)
        name = [n for n in os.listdir(staged) if n.endswith(".parquet")][0]
        shutil.copy(f"{staged}/{name}", f"{inbox}/{i}.parquet")
        streamed = chart_item_daily_stream_from(spark, inbox, b, d_items, f"{scratch}/job")
    batch_input = (spark.read.parquet(inbox)
                   .withColumn("src_order", F.struct(F.col("_metadata.file_path").alias("file"),
                                                     F.col("_metadata.row_index").alias("row"))))
    expected = chart_items_by_day(b, batch_input, dictionary_slice(d_items, "chartevents"), tie=F.struct(*ARRIVAL_FREE))
    assert streamed.count() == streamed.select(*DK, "itemid").distinct().count()
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0
