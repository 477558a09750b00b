"""Hand-computed cases for the feature rules, on small rows built here.

The admission used throughout runs from 2030-03-01 22:00 to 2030-03-05 09:00.
All rows are made up for the tests.
"""

from __future__ import annotations

import pytest

from careday.functions.names import item_feature_names
from careday.functions.text import clean_numeric, iso_datetime_text, resolve_numeric_first, resolve_text_first
from careday.operators.spine import admission_bounds, day_spine
from careday.plans import chart, items, labs, medications, stays
from tests.helpers import frame, ts

ADMIT, DISCH = "2030-03-01 22:00:00", "2030-03-05 09:00:00"


def admissions(spark, extra=()):
    rows = [{"subject_id": 1, "hadm_id": 10, "admittime": ts(ADMIT), "dischtime": ts(DISCH),
             "hospital_expire_flag": 0}]
    return frame(spark, "admissions", rows + list(extra))


def bounds(spark):
    return admission_bounds(admissions(spark))


def by_day(df, *cols):
    return {r["day_index"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_spine_days_and_degenerate_discharges(spark):
    adm = admissions(spark, [
        {"subject_id": 2, "hadm_id": 20, "admittime": ts(ADMIT), "dischtime": None, "hospital_expire_flag": 0},
        {"subject_id": 3, "hadm_id": 30, "admittime": ts(ADMIT), "dischtime": ts("2030-02-01 00:00:00"),
         "hospital_expire_flag": 0},
        {"subject_id": 4, "hadm_id": 40, "admittime": None, "dischtime": ts(DISCH), "hospital_expire_flag": 0},
    ])
    spine = day_spine(adm)
    days = {}
    for r in spine.collect():
        days.setdefault(r["hadm_id"], []).append(r["day_index"])
    assert sorted(days[10]) == [0, 1, 2, 3, 4]
    assert days[20] == [0] and days[30] == [0]
    assert 40 not in days
    null_disch = spine.where("hadm_id = 20").first()
    assert null_disch["dischtime"] == ts(ADMIT)


def test_day_index_early_untimed_and_late_events(spark):
    lab = frame(spark, "labevents", [
        {"labevent_id": 1, "subject_id": 1, "hadm_id": 10, "itemid": 5, "charttime": ts("2030-02-27 10:00:00")},
        {"labevent_id": 2, "subject_id": 1, "hadm_id": 10, "itemid": 5, "charttime": None},
        {"labevent_id": 3, "subject_id": 1, "hadm_id": 10, "itemid": 5, "charttime": ts("2030-03-02 00:01:00")},
        {"labevent_id": 4, "subject_id": 1, "hadm_id": 10, "itemid": 5, "charttime": ts("2030-03-06 00:00:00")},
        {"labevent_id": 5, "subject_id": 9, "hadm_id": 99, "itemid": 5, "charttime": ts("2030-03-02 00:01:00")},
    ])
    out = by_day(labs.other_labs_by_day(bounds(spark), lab), "other_labs_count")
    assert out == {0: (2,), 1: (1,)}


def test_text_first_and_numeric_first(spark):
    df = spark.createDataFrame([("1,200", 5.0), ("___", 7.0), (" 12.5\t", None), ("1-2", None), ("<0.5", None),
                                ("14F", None), ("inf", None)], "value string, valuenum double")
    rows = df.select(resolve_text_first("value", "valuenum").alias("t"),
                     resolve_numeric_first("valuenum", "value").alias("n"),
                     clean_numeric("value").alias("c")).collect()
    assert (rows[0]["t"], rows[0]["n"]) == (1200.0, 5.0)
    assert (rows[1]["t"], rows[1]["n"]) == (7.0, 7.0)
    assert rows[2]["c"] == 12.5
    assert [r["c"] for r in rows[3:]] == [None, None, None, None]


def test_vanco_peak_ties_go_to_file_order(spark):
    rows = [{"labevent_id": i, "subject_id": 1, "hadm_id": 10, "itemid": 610050,
             "charttime": ts("2030-03-02 08:00:00"), "value": v, "flag": f}
            for i, (v, f) in enumerate([("7", "a"), ("9", "b"), ("9", "c")])]
    out = labs.vanco_by_day(bounds(spark), frame(spark, "labevents", rows)).collect()
    assert len(out) == 1 and out[0]["all_vanco_flag"] == "b"


def test_sparse_item_threshold(spark):
    rows = []
    for i in range(100):
        rows.append({"subject_id": 1, "hadm_id": 10, "itemid": 1, "value": "x" if i < 49 else "___"})
    rows += [{"subject_id": 1, "hadm_id": 10, "itemid": 2, "valuenum": 1.0},
             {"subject_id": 1, "hadm_id": 10, "itemid": 2, "value": "nan"}]
    events = frame(spark, "chartevents", rows)
    d_items = frame(spark, "d_items", [{"itemid": i, "linksto": " ChartEvents ", "label": f"L{i}"} for i in (1, 2, 3)])
    kept = {r["itemid"] for r in chart.kept_chart_items(d_items, events).collect()}
    assert kept == {2, 3}
    sparse = {r["itemid"]: r["present_fraction"] for r in chart.sparse_items(chart.item_missingness(events)).collect()}
    assert sparse == {1: pytest.approx(0.49)}


def chart_rows(values, itemid=7):
    return [{"subject_id": 1, "hadm_id": 10, "itemid": itemid, "charttime": ts("2030-03-02 08:00:00"),
             "storetime": ts("2030-03-02 09:00:00"), "value": v} for v in values]


def test_chart_item_max_else_last_text(spark):
    d_items = frame(spark, "d_items", [{"itemid": 7, "linksto": "chartevents"}, {"itemid": 8, "linksto": "chartevents"}])
    events = frame(spark, "chartevents", chart_rows(["3", "8", "high"]) + chart_rows(["high", None], itemid=8))
    out = {r["itemid"]: (r["value_num"], r["value_text"])
           for r in chart.chart_items_by_day(bounds(spark), events, d_items.select("itemid")).collect()}
    assert out == {7: (8.0, None), 8: (None, None)}


def test_output_item_sum_else_last_text(spark):
    d_items = frame(spark, "d_items", [{"itemid": 7, "linksto": "OUTPUTEVENTS"}, {"itemid": 8, "linksto": "outputevents"}])
    events = frame(spark, "chartevents", chart_rows(["100", "1,000", "50"]) + chart_rows(["high", None], itemid=8))
    out = {r["itemid"]: (r["value_num"], r["value_text"])
           for r in items.output_items_by_day(bounds(spark), events, d_items).collect()}
    assert out == {7: (150.0, None), 8: (None, "high")}


def test_datetime_item_last_charted_not_greatest(spark):
    d_items = frame(spark, "d_items", [{"itemid": 7, "linksto": "datetimeevents"}])
    events = frame(spark, "chartevents", chart_rows(["2030-02-09 08:00:00", "2030-02-01 08:00:00", "unknown"]))
    out = items.datetime_items_by_day(bounds(spark), events, d_items).collect()
    assert [r["value_text"] for r in out] == ["2030-02-01T08:00:00"]


def test_iso_text_keeps_fraction_only_when_non_zero(spark):
    df = spark.createDataFrame([("2030-02-01 08:00:00.250",), ("2030-02-01",), ("2030-02-01T08:00",), ("soon",),
                                ("2030-13-45",)], "v string")
    assert [r[0] for r in df.select(iso_datetime_text("v")).collect()] == [
        "2030-02-01T08:00:00.250000", "2030-02-01T00:00:00", "2030-02-01T08:00:00", "soon", "2030-13-45"]


def test_feature_names_unique_and_safe(spark):
    d = spark.createDataFrame([(1, "Heart Rate (bpm)", None), (2, "Heart Rate (bpm)", " "), (3, "%%", None),
                               (4, "x", "  Temp  C "), (5, "Ünïcode\tlabel", None)],
                              "itemid long, label string, abbreviation string")
    names = {r["itemid"]: r["feature_name"] for r in item_feature_names(d, "p_").collect()}
    assert names == {1: "p_Heart_Rate_bpm", 2: "p_Heart_Rate_bpm__2", 3: "p_item_3", 4: "p_Temp_C",
                     5: "p_Ünïcode_label"}


def test_intervals_before_admission(spark):
    stay = frame(spark, "icustays", [{"subject_id": 1, "hadm_id": 10, "stay_id": 5, "intime": ts("2030-02-26 10:00:00"),
                                      "outtime": ts("2030-02-27 10:00:00")}])
    assert stays.icu_by_day(bounds(spark), stay).count() == 0
    move = frame(spark, "transfers", [{"subject_id": 1, "hadm_id": 10, "transfer_id": 5, "eventtype": "ED",
                                       "careunit": "ED", "intime": ts("2030-02-26 10:00:00"),
                                       "outtime": ts("2030-02-27 10:00:00")}])
    assert by_day(stays.transfers_by_day(bounds(spark), move), "transfers_careunit") == {0: ("ED",)}


def test_transfer_prefers_first_with_care_unit(spark):
    rows = [{"subject_id": 1, "hadm_id": 10, "transfer_id": i, "eventtype": "transfer", "careunit": u,
             "intime": ts(f"2030-03-02 0{i}:00:00"), "outtime": ts(f"2030-03-02 0{i}:30:00")}
            for i, u in ((1, None), (2, "X"), (3, "Y"))]
    out = by_day(stays.transfers_by_day(bounds(spark), frame(spark, "transfers", rows)), "transfers_careunit")
    assert out == {1: ("X",)}


def test_services_latest_change_of_the_day_only(spark):
    df = spark.createDataFrame([(1, 10, ts("2030-03-02 08:00:00"), "A", "B", ("f", 0)),
                                (1, 10, ts("2030-03-02 08:00:00"), "B", "C", ("f", 1))],
                               "subject_id long, hadm_id long, transfertime timestamp_ntz, prev_service string, "
                               "curr_service string, src_order struct<file:string,row:long>")
    out = by_day(stays.services_by_day(bounds(spark), df), "services_curr_service")
    assert out == {1: ("B",)}


def test_prescriptions_count_and_last_in_file_order(spark):
    rx = frame(spark, "prescriptions", [
        {"subject_id": 1, "hadm_id": 10, "drug_type": "MAIN", "drug": "P", "starttime": ts("2030-03-02 18:00:00"),
         "dose_val_rx": "1,000"},
        {"subject_id": 1, "hadm_id": 10, "drug_type": "MAIN", "drug": "Q", "starttime": ts("2030-03-02 08:00:00"),
         "dose_val_rx": "0.5 mg"},
        {"subject_id": 1, "hadm_id": 10, "drug_type": "MAIN", "drug": None, "starttime": ts("2030-03-02 09:00:00")}])
    out = by_day(medications.prescriptions_by_day(bounds(spark), rx), "presc_orders_count", "presc_last_drug",
                 "presc_max_dose")
    assert out == {1: (2, "Q", 1000.0)}


def test_administration_pattern_counts_not_given(spark):
    df = spark.createDataFrame([(1, 10, ts("2030-03-02 08:00:00"), "m", t, ("f", i))
                                for i, t in enumerate(["Administered", "Not Given", "Stopped"])],
                               "subject_id long, hadm_id long, charttime timestamp_ntz, medication string, "
                               "event_txt string, src_order struct<file:string,row:long>")
    out = by_day(medications.emar_by_day(bounds(spark), df), "emar_events_count", "emar_admin_count")
    assert out == {1: (3, 2)}


def test_inputs_all_null_amounts_sum_to_zero_and_last_row_value(spark):
    df = spark.createDataFrame([(1, 10, ts("2030-03-02 08:00:00"), None, None, None, None, None, c, "s", ("f", i))
                                for i, c in enumerate(["Fluids", None])],
                               "subject_id long, hadm_id long, starttime timestamp_ntz, storetime timestamp_ntz, "
                               "endtime timestamp_ntz, amount double, totalamount double, rate double, "
                               "ordercategoryname string, statusdescription string, "
                               "src_order struct<file:string,row:long>")
    r = medications.inputs_by_day(bounds(spark), df).first()
    assert (r["input_total_amount"], r["input_last_ordercat"], r["input_events_count"]) == (0.0, None, 2)


def test_pooled_labs(spark):
    rows = [{"labevent_id": i, "subject_id": 1, "hadm_id": 10, "itemid": 5, "charttime": ts(f"2030-03-02 0{i}:00:00"),
             "value": v, "flag": f} for i, (v, f) in enumerate([("2", "abnormal"), ("4", None), ("n/m", None)])]
    r = labs.other_labs_by_day(bounds(spark), frame(spark, "labevents", rows)).first()
    assert (r["other_labs_count"], r["other_labs_numeric_count"], r["other_labs_numeric_mean"],
            r["other_labs_last_flag"], r["other_labs_abnormal_count"]) == (3, 2, 3.0, "abnormal", 1)


def micro_frame(spark, rows, with_charttime=True):
    cols = ("subject_id long, hadm_id long, microevent_id long, chartdate timestamp_ntz, "
            + ("charttime timestamp_ntz, " if with_charttime else "")
            + "quantity string, org_name string, src_order struct<file:string,row:long>")
    return spark.createDataFrame(rows, cols)


def test_microbiology_last_values_and_numeric_columns(spark):
    from careday.plans.microbiology import microbiology_by_day
    day = ts("2030-03-02 00:00:00")
    rows = [(1, 10, 1, day, ts("2030-03-02 10:00:00"), "5", "E. coli", ("f", 0)),
            (1, 10, 2, day, ts("2030-03-02 08:00:00"), "7", None, ("f", 1)),
            (1, 10, 3, day, ts("2030-03-02 11:00:00"), "few", None, ("f", 2))]
    r = microbiology_by_day(bounds(spark), micro_frame(spark, rows)).first()
    assert r["day_index"] == 1
    # quantity is mostly numeric: its last numeric value by chart time; text columns keep their last text.
    assert r["micro_quantity"] == "5.0" and r["micro_org_name"] == "E. coli" and r["micro_microevent_id"] == 3
    assert microbiology_by_day(bounds(spark), micro_frame(spark, rows), numeric="max").first()["micro_quantity"] == "7.0"


def test_microbiology_uses_chartdate_without_charttime(spark):
    from careday.plans.microbiology import microbiology_by_day
    rows = [(1, 10, 1, ts("2030-03-03 00:00:00"), "x", "y", ("f", 0))]
    r = microbiology_by_day(bounds(spark), micro_frame(spark, rows, with_charttime=False)).first()
    assert r["day_index"] == 2


def test_aggregate_chosen_by_column_name():
    from careday.operators.collapse import rule_for
    cases = {"presc_orders_count": "sum", "total_amount": "sum", "dose_sum": "sum", "max_rate": "max",
             "amount": "sum", "rate": "max", "valuenum": "max", "dose_num": "max", "flag": "last",
             "storetime": "last", "ordertime": "last"}
    assert {name: rule_for(name) for name in cases} == cases
    assert rule_for("poe_last_ordertime", extra_max=("ordertime",)) == "max"


def test_consolidate_partial_rows(spark):
    from careday.operators.collapse import consolidate
    df = spark.createDataFrame(
        [(1, 2, 5.0, 9.0, 1, "a", "x", ("f", 0)), (1, 3, 4.0, 7.0, 2, None, "y", ("f", 1)),
         (2, 1, 1.0, 1.0, 1, "c", None, ("f", 2))],
        "k long, n long, lo double, hi double, seq long, last_drug string, route string, "
        "src_order struct<file:string,row:long>")
    out = {r["k"]: tuple(r)[1:] for r in consolidate(df, ["k"], sums=["n"], mins=["lo"], maxs=["hi"],
                                                      pick_by="seq", picks=["last_drug", "route"]).collect()}
    assert out == {1: (5, 4.0, 9.0, "a", "y"), 2: (1, 1.0, 1.0, "c", None)}
