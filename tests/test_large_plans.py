"""The plans taken when admission bounds or dictionaries exceed the broadcast
bound (two-phase daily rollups, shuffle joins) give the same results."""

from __future__ import annotations

import os

import pytest

import careday.operators.codes as codes_ops
from careday.plans import chart, labs, medications, panel, stays

QUERIES = [labs.other_labs_daily, labs.vanco_daily, chart.chart_item_daily, medications.prescriptions_daily,
            stays.services_by_day]


@pytest.fixture()
def nothing_fits(monkeypatch):
    monkeypatch.setattr(codes_ops, "broadcast_fits", lambda dim, max_rows=0: False)


def test_stored_feature_tables_join_without_a_shuffle(spark, sf0001):
    """As on tables too large to broadcast, the panel's joins move nothing but the admissions."""
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in off}
    wide = panel.admission_day_panel(spark, sf0001)
    for key, value in off.items():
        spark.conf.set(key, value)
    try:
        plan = wide.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert plan.count("SortMergeJoin") > 10 and plan.count("Exchange hashpartitioning") == 1
