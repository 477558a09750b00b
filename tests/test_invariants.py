"""Laws every daily feature obeys, plan shape checks, and partitioning independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from careday.keys import DK
from careday.operators.spine import day_spine
from careday.plans import chart, labs
from careday.plans.common import table
from careday.plans.panel import admission_day_panel
from careday.sources.schemas import SCHEMAS
from tests.helpers import frame


def test_panel_has_one_row_per_spine_day(spark, sf0001):
    panel = admission_day_panel(spark, sf0001)
    spine = day_spine(table(spark, sf0001, "admissions"))
    assert panel.count() == spine.count()
    assert panel.columns[:17] == spine.columns
    lower = [c.lower() for c in panel.columns]
    assert len(set(lower)) == len(lower)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = labs.other_labs_daily(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = labs.other_labs_daily(spark, sf001)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(labs.vanco_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(itemid), EqualTo(itemid,610050)" in text
    scan = [line for line in text.splitlines() if "labevents.parquet" in line][0]
    assert "comments" not in scan and "ref_range_lower" not in scan


def test_item_values_are_combined_before_the_shuffle(spark, sf001):
    text = plan_text(chart.chart_item_daily(spark, sf001))
    assert "partial_" in text or "SortAggregate" in text


def test_wide_chart_table_holds_exactly_the_long_values(spark, sf001):
    names = chart.collect_names(chart.chart_item_feature_names(spark, sf001))
    wide = chart.chart_daily_wide(spark, sf001)
    assert wide.columns == DK + [n for _, n in names]
    stack = ", ".join(f"{i}L, `{n}`" for i, n in names)
    melted = (wide.selectExpr(*DK, f"stack({len(names)}, {stack}) AS (itemid, cell)")
              .where(F.col("cell").isNotNull()))
    long = (chart.chart_item_daily(spark, sf001).select(*DK, "itemid", chart.cell_text().alias("cell"))
            .where(F.col("cell").isNotNull()))
    assert melted.exceptAll(long).count() == 0 and long.exceptAll(melted).count() == 0
    assert wide.count() == day_spine(table(spark, sf001, "admissions")).count()


def test_panel_csv_export_reads_back_as_the_panel(spark, sf0001):
    from careday.plans.panel import admission_day_panel_csv
    back = admission_day_panel_csv(spark, sf0001)
    panel = admission_day_panel(spark, sf0001)
    assert back.columns == panel.columns
    assert back.count() == panel.count()
    assert back.exceptAll(panel).count() == 0


def test_panel_takes_every_optional_table_in_the_folder(spark, sf0001, scratch):
    # Made-up rows for the tables that the test data lack.
    first = table(spark, sf0001, "admissions").where("admittime IS NOT NULL").orderBy("hadm_id").first()
    at = {"subject_id": first["subject_id"], "hadm_id": first["hadm_id"]}
    day = {name: first["admittime"] for name in ("transfertime", "starttime", "charttime", "ordertime")}
    made = {"services": {"curr_service": "MED"}, "pharmacy": {"medication": "Aspirin"}, "emar": {"event_txt": "Given"},
            "poe": {"poe_id": "p1", "order_type": "Lab"}, "ingredientevents": {"statusdescription": "Done"},
            "procedureevents": {"location": "Arm"}}
    for name in SCHEMAS:
        if name in made:
            frame(spark, name, [at | day | made[name]]).drop("src_order").write.parquet(f"{scratch}/{name}.parquet")
        else:
            os.symlink(f"{sf0001}/{name}.parquet", f"{scratch}/{name}.parquet")
    row = admission_day_panel(spark, scratch).where("services_curr_service IS NOT NULL").first()
    assert (row["hadm_id"], row["day_index"]) == (first["hadm_id"], 0)
    assert [row[c] for c in ("services_curr_service", "pharm_last_med", "emar_last_event", "poe_last_order_type",
                             "ing_last_status", "proc_last_location")] == ["MED", "Aspirin", "Given", "Lab", "Done", "Arm"]
    groups = {c.split("_")[0] for c in row.asDict()}
    assert {"micro", "datetimeevents", "outputevents", "input"} <= groups
