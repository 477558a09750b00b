"""Charted dates in several forms, and values carried forward between charted days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careday.functions.dates import read_datetime
from careday.plans.chart import carry_forward
from careday.plans.items import CHARTED_FORMATS, datetime_items_by_day
from tests.helpers import frame, ts


def test_dates_are_read_only_when_they_fit_a_form_as_a_whole(spark):
    # Made-up texts.
    expected = {
        "2150-03-01": "2150-03-01", " 2150-03-01t04:05:06.25\n": "2150-03-01T04:05:06.250000",
        "2150-03-01 04:05": None, "2150-02-30": None, "03/01/2150 14:05": "2150-03-01T14:05", "3/1/2150": None,
        "02/30/2150": None, "03/01/2150": "2150-03-01", "01-MAR-2150": "2150-03-01", "01-foo-2150": None,
        "03/01/2150 24:00": None, "unknown": None, "": None, "x 2150-03-01": None,
    }
    df = spark.createDataFrame([(t,) for t in expected] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", read_datetime("t", CHARTED_FORMATS).alias("d")).collect()}
    assert got.pop(None) is None
    assert got == {t: d and ts(d) for t, d in expected.items()}


def test_a_format_needs_year_month_and_day():
    with pytest.raises(ValueError):
        read_datetime(F.lit("x"), ["MM/yyyy"])


def test_daily_datetime_items_take_further_formats(spark):
    # Made-up events: the later text is in a site's own form.
    bounds = spark.sql("SELECT 1L subject_id, 10L hadm_id, DATE'2150-01-01' admit_date, 3L last_day")
    items = frame(spark, "d_items", [{"itemid": 7, "linksto": "datetimeevents"}])
    event = {"subject_id": 1, "hadm_id": 10, "itemid": 7}
    events = frame(spark, "datetimeevents", [event | {"charttime": ts("2150-01-02T08:00"), "value": "2149-12-31"},
                                             event | {"charttime": ts("2150-01-02T09:00"), "value": "01/02/2150"}])
    assert datetime_items_by_day(bounds, events, items).first()["value_text"] == "2149-12-31T00:00:00"
    assert datetime_items_by_day(bounds, events, items, CHARTED_FORMATS).first()["value_text"] == "2150-01-02T00:00:00"


def test_values_are_carried_to_the_last_day_of_the_stay_only(spark):
    bounds = spark.sql("SELECT 1L subject_id, 10L hadm_id, 4L last_day UNION ALL SELECT 1L, 11L, 1L")
    daily = spark.createDataFrame([(1, 10, 1, 7, 5.0, None), (1, 10, 3, 7, None, "low"), (1, 10, 4, 7, None, None),
                                   (1, 11, 0, 8, None, None)],
                                  "subject_id long, hadm_id long, day_index long, itemid long, value_num double, value_text string")
    rows = [tuple(r)[1:] for r in carry_forward(bounds, daily).orderBy("day_index").collect()]
    assert rows == [(10, 1, 7, 5.0, None, 0), (10, 2, 7, 5.0, None, 1), (10, 3, 7, None, "low", 0), (10, 4, 7, None, "low", 1)]
