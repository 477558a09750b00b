"""Explicit schemas of the raw hospital tables.

Timestamps are naive (``timestamp_ntz``); ids and counts are 64-bit integers;
codes are always read as text so that leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

_T = {"long": LongType(), "string": StringType(), "double": DoubleType(), "ts": TimestampNTZType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _T[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "admissions": _schema(
        "subject_id long, hadm_id long, admittime ts, dischtime ts, deathtime ts, admission_type string,"
        "admit_provider_id string, admission_location string, discharge_location string, insurance string,"
        "language string, marital_status string, race string, edregtime ts, edouttime ts,"
        "hospital_expire_flag long"),
    "icustays": _schema(
        "subject_id long, hadm_id long, stay_id long, first_careunit string, last_careunit string,"
        "intime ts, outtime ts, los double"),
    "transfers": _schema(
        "subject_id long, hadm_id long, transfer_id long, eventtype string, careunit string,"
        "intime ts, outtime ts"),
    "chartevents": _schema(
        "subject_id long, hadm_id long, stay_id long, caregiver_id long, charttime ts, storetime ts,"
        "itemid long, value string, valuenum double, valueuom string, warning long"),
    "d_items": _schema(
        "itemid long, label string, abbreviation string, linksto string, category string, unitname string,"
        "param_type string, lownormalvalue double, highnormalvalue double"),
    "labevents": _schema(
        "labevent_id long, subject_id long, hadm_id long, specimen_id long, itemid long,"
        "order_provider_id string, charttime ts, storetime ts, value string, valuenum double,"
        "valueuom string, ref_range_lower double, ref_range_upper double, flag string, priority string,"
        "comments string"),
    "diagnoses_icd": _schema(
        "subject_id long, hadm_id long, seq_num long, icd_code string, icd_version long"),
    "d_icd_diagnoses": _schema("icd_code string, icd_version long, long_title string"),
    "procedures_icd": _schema(
        "subject_id long, hadm_id long, seq_num long, chartdate ts, icd_code string, icd_version long"),
    "d_icd_procedures": _schema("icd_code string, icd_version long, long_title string"),
    "drgcodes": _schema(
        "subject_id long, hadm_id long, drg_type string, drg_code string, description string,"
        "drg_severity double, drg_mortality double"),
    "prescriptions": _schema(
        "subject_id long, hadm_id long, pharmacy_id long, poe_id string, starttime ts, stoptime ts,"
        "drug_type string, drug string, prod_strength string, dose_val_rx string, dose_unit_rx string,"
        "doses_per_24_hrs double, route string"),
    "services": _schema(
        "subject_id long, hadm_id long, transfertime ts, prev_service string, curr_service string"),
    "pharmacy": _schema(
        "subject_id long, hadm_id long, pharmacy_id long, starttime ts, stoptime ts, medication string, route string,"
        "verifiedtime ts, entertime ts, fill_quantity string"),
    "emar": _schema(
        "subject_id long, hadm_id long, emar_id string, charttime ts, medication string, event_txt string"),
    "poe": _schema(
        "subject_id long, hadm_id long, poe_id string, ordertime ts, order_type string, order_subtype string,"
        "transaction_type string, order_provider_id string, order_status string"),
    "ingredientevents": _schema(
        "subject_id long, hadm_id long, stay_id long, starttime ts, endtime ts, storetime ts, itemid long,"
        "amount double, amountuom string, rate double, statusdescription string"),
    "procedureevents": _schema(
        "subject_id long, hadm_id long, stay_id long, starttime ts, endtime ts, storetime ts, itemid long,"
        "value double, valueuom string, location string, ordercategoryname string"),
    "inputevents": _schema(
        "subject_id long, hadm_id long, stay_id long, starttime ts, endtime ts, storetime ts, itemid long,"
        "amount double, amountuom string, rate double, totalamount double, ordercategoryname string,"
        "statusdescription string"),
    "datetimeevents": _schema(
        "subject_id long, hadm_id long, stay_id long, charttime ts, storetime ts, itemid long, value string"),
    "outputevents": _schema(
        "subject_id long, hadm_id long, stay_id long, charttime ts, storetime ts, itemid long, value string,"
        "valueuom string"),
    "microbiologyevents": _schema(
        "microevent_id long, subject_id long, hadm_id long, micro_specimen_id long, order_provider_id string,"
        "chartdate ts, charttime ts, spec_itemid long, spec_type_desc string, test_seq long, storedate ts,"
        "storetime ts, test_itemid long, test_name string, org_itemid long, org_name string, isolate_num long,"
        "quantity string, ab_itemid long, ab_name string, dilution_text string, dilution_comparison string,"
        "dilution_value double, interpretation string, comments string"),
}


def column_names(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]
