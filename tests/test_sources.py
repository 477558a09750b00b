"""CSV extracts, key coercion, column projection and item relabelling."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from careday.keys import AK
from careday.operators.columns import ManyToOneError, attach_static, project_columns, relabel_items
from careday.operators.quality import filter_audit
from careday.plans.labs import other_labs_daily
from careday.plans.medications import prescriptions_daily
from careday.session import job_folder
from careday.sources.csv import coerce_keys, ingest_csv, read_csv
from careday.sources.schemas import SCHEMAS
from careday.sources.tables import MissingColumnsError


def test_csv_reads_types_tokens_and_file_order(spark, scratch):
    # Made-up extract: a blank index column, quotes, a line break inside a
    # field, placeholder tokens, ids written as decimals and a junk timestamp.
    text = ('"",subject_id,hadm_id,itemid,charttime,value,valuenum,extra\n'
            '0,1,10.0,5,2150-01-01 10:00:00,"say ""hi""\nthere",1.5,x\n'
            '1,1,10,5,not a time,NA,NaN,y\n'
            '2,2.5,20,6,2150-01-02 00:00:00,nan,,z\n')
    path = f"{scratch}/chart.csv"
    with open(path, "w") as f:
        f.write(text)
    df = read_csv(spark, path, SCHEMAS["chartevents"], multi_line=True)
    rows = df.orderBy("src_order").collect()
    assert [r["hadm_id"] for r in rows] == [10, 10, 20]
    assert rows[0]["value"] == 'say "hi"\nthere' and rows[0]["valuenum"] == 1.5
    assert rows[1]["charttime"] is None and rows[1]["value"] is None and rows[1]["valuenum"] is None
    assert rows[2]["subject_id"] is None and rows[2]["value"] is None
    assert rows[0]["stay_id"] is None
    kept = coerce_keys(df, AK, ["charttime"])
    assert kept.count() == 1


def test_project_columns_drops_index_columns_and_orders(spark):
    df = spark.createDataFrame([(0, 1, 10, "a", "b")], "`Unnamed: 0` long, subject_id long, hadm_id long, x string, y string")
    out = project_columns(df, rename={"x": "first"}, prefix="micro_", keep_unprefixed=AK, order=["micro_y"])
    assert out.columns == ["micro_y", "subject_id", "hadm_id", "micro_first"]


def test_pad_item_columns_adds_typed_nulls_once(spark):
    from careday.operators.pivot import pad_item_columns
    df = spark.createDataFrame([(1, "a")], "subject_id long, chartevents_HR string")
    out = pad_item_columns(df, ["chartevents_HR", "chartevents_Temp"])
    assert out.columns == ["subject_id", "chartevents_HR", "chartevents_Temp"]
    assert tuple(out.first()) == (1, "a", None)


def test_relabel_item_headers(spark):
    df = spark.createDataFrame([(1, "a", "b", "c")], "subject_id long, `220045.0` string, `7` string, `HR` string")
    out = relabel_items(df, {220045: "HR", 7: "Temp"})
    assert out.columns == ["subject_id", "HR__orig_220045.0", "Temp", "HR"]


def test_attach_static_checks_many_to_one(spark):
    days = spark.createDataFrame([(1, 10, 0), (1, 10, 1)], "subject_id long, hadm_id long, day_index long")
    good = spark.createDataFrame([(1, 10, "x")], "subject_id long, hadm_id long, s string")
    assert [r["s"] for r in attach_static(days, good).collect()] == ["x", "x"]
    bad = good.unionByName(good)
    with pytest.raises(ManyToOneError):
        attach_static(days, bad)


def test_filter_audit_counts(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v long")
    r = filter_audit(df, F.col("v") > 1).first()
    assert (r["rows_read"], r["rows_dropped"], r["rows_kept"]) == (3, 2, 1)


def test_csv_file_order_across_files(spark, scratch):
    # Made-up extract split over two files; file order is file path, then row.
    folder = f"{scratch}/parts"
    import os
    os.makedirs(folder)
    for name, ids in (("b.csv", [30, 10]), ("a.csv", [20, 40, 5])):
        with open(f"{folder}/{name}", "w") as f:
            f.write("subject_id,hadm_id\n" + "".join(f"1,{i}\n" for i in ids))
    df = read_csv(spark, folder, SCHEMAS["admissions"])
    assert [r["hadm_id"] for r in df.orderBy("src_order").collect()] == [20, 40, 5, 30, 10]


def test_ingest_sets_unreadable_rows_aside(spark, scratch):
    # Made-up extract without the optional columns.
    with open(f"{scratch}/emar.csv", "w") as f:
        f.write("hadm_id,subject_id,charttime,event_txt\n10,1,2150-01-01 10:00:00,Given\n10,x,2150-01-01 10:00:00,Given\n"
                "10,1,soon,Given\n,1,,Given\n10.0,1,,NA\n")
    folder = job_folder(spark, "ingest_test")
    rows = ingest_csv(spark, f"{scratch}/emar.csv", SCHEMAS["emar"], folder, AK, ["charttime"]).orderBy("src_order").collect()
    assert [(r["hadm_id"], r["event_txt"], r["medication"]) for r in rows] == [(10, "Given", None), (10, "NA", None)]
    aside = spark.read.parquet(folder).where("rejected = 'true'").orderBy("src_order").collect()
    assert [r["reason"] for r in aside] == ["unreadable subject_id: x", "unreadable charttime: soon", "no hadm_id"]
    with pytest.raises(MissingColumnsError):
        ingest_csv(spark, f"{scratch}/emar.csv", SCHEMAS["emar"], folder, AK, ["medication"])
