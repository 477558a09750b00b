"""The admission-day panel: the spine plus every feature table, in a fixed order.

Feature tables are left-joined to the spine, daily ones on the day key and
per-admission summaries on the admission key.  The order of
the column groups is: spine, ICU, vancomycin, chart items, diagnoses, coded
procedures, DRG, transfers, services, prescriptions, pharmacy, medication
administrations, ingredients, inputs, ICU procedures, microbiology, datetime
items, output items, provider orders, other labs.

The optional event tables (``services``, ``pharmacy``, ``emar``,
``ingredientevents``, ``inputevents``, ``procedureevents``,
``microbiologyevents``, ``datetimeevents``, ``outputevents``, ``poe``) take part
when the data folder holds them; those a site does not have are left out.
``extra`` gives such a table as a raw DataFrame instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.keys import AK, DK
from careday.operators.assemble import Part, assemble_wide
from careday.operators.spine import day_spine
from careday.plans.chart import (cell_text, chart_item_feature_names, chart_items_by_day, collect_names,
                                 item_cells, named_items)
from careday.plans.codes import diagnoses_by_admission, drg_by_admission, procedures_by_day
from careday.plans.common import anchor, bounds, raw, shared_bounds, table
from careday.plans.items import (CHARTED_FORMATS, datetime_items_by_day, feature_names_for, output_items_by_day)
from careday.plans.labs import other_labs_by_day, vanco_by_day
from careday.plans.medications import (emar_by_day, ingredients_by_day, inputs_by_day, pharmacy_by_day,
                                       prescriptions_by_day, procedure_events_by_day, provider_orders_by_day)
from careday.plans.microbiology import microbiology_by_day
from careday.plans.stays import icu_by_day, services_by_day, transfers_by_day
from careday.sources.tables import has_table

# Feature tables written at the same time when staging; Spark runs their jobs side by
# side, so small stages of one table fill the slots another leaves idle.
STAGING_JOBS = 32

OPTIONAL_SOURCES = ("services", "pharmacy", "emar", "ingredientevents", "inputevents", "procedureevents",
                    "microbiologyevents", "datetimeevents", "outputevents", "poe")


# Spine days in a bucket of the stored feature tables, at least; there is a bucket for every core.
BUCKET_DAYS = 200_000


def admission_day_panel_from(spine: DataFrame, parts: list[Part]) -> DataFrame:
    """Spine columns first, then each part's columns in the given order (see ``assemble_wide``)."""
    return assemble_wide(spine, parts, base_columns=spine.columns)


def panel_parts(spark: SparkSession, data_dir: str, extra: dict[str, DataFrame] | None = None) -> list[Part]:
    """Feature tables in panel order; optional sources only when given or stored in ``data_dir``."""
    extra = dict(extra or {})
    unknown = set(extra) - set(OPTIONAL_SOURCES)
    if unknown:
        raise ValueError(f"unknown panel sources: {', '.join(sorted(unknown))}")
    extra |= {name: table(spark, data_dir, name) for name in OPTIONAL_SOURCES
              if name not in extra and has_table(spark, data_dir, name)}
    b = shared_bounds(spark, data_dir)
    a = anchor(spark, data_dir)
    keys = day_spine(table(spark, data_dir, "admissions")).select(*DK)
    d_items = raw(spark, data_dir, "d_items")

    def daily(name: str, frame: DataFrame) -> Part:
        return Part(name, frame, DK)

    names = collect_names(chart_item_feature_names(spark, data_dir))
    parts = [
        daily("icu_daily", icu_by_day(b, table(spark, data_dir, "icustays"))),
        daily("vanco_daily", vanco_by_day(b, table(spark, data_dir, "labevents"))),
        Part("chart_daily_wide", item_cells(chart_items_by_day(b, table(spark, data_dir, "chartevents"),
                                                               named_items(spark, names)), names), DK, names),
        Part("diagnoses_summary", diagnoses_by_admission(a, table(spark, data_dir, "diagnoses_icd"),
                                                         table(spark, data_dir, "d_icd_diagnoses")), AK),
        daily("procedures_daily", procedures_by_day(keys, b, table(spark, data_dir, "procedures_icd"),
                                                    table(spark, data_dir, "d_icd_procedures"))),
        Part("drg_summary", drg_by_admission(a, table(spark, data_dir, "drgcodes")), AK),
        daily("transfers_daily", transfers_by_day(b, table(spark, data_dir, "transfers"))),
    ]
    if "services" in extra:
        parts.append(daily("services_daily", services_by_day(b, extra["services"])))
    parts.append(daily("prescriptions_daily", prescriptions_by_day(b, table(spark, data_dir, "prescriptions"))))
    simple = [("pharmacy", "pharmacy_daily", pharmacy_by_day), ("emar", "emar_daily", emar_by_day),
              ("ingredientevents", "ingredients_daily", ingredients_by_day),
              ("inputevents", "inputs_daily", inputs_by_day),
              ("procedureevents", "procedure_events_daily", procedure_events_by_day),
              ("microbiologyevents", "microbiology_daily", microbiology_by_day)]
    for source, name, build in simple:
        if source in extra:
            parts.append(daily(name, build(b, extra[source])))
    if "datetimeevents" in extra:
        dt_names = collect_names(feature_names_for(d_items, "datetimeevents", "datetimeevents_"))
        long = datetime_items_by_day(b, extra["datetimeevents"], d_items, CHARTED_FORMATS)
        parts.append(Part("datetime_items_daily", item_cells(long, dt_names, F.col("value_text")), DK, dt_names))
    if "outputevents" in extra:
        out_names = collect_names(feature_names_for(d_items, "outputevents", "outputevents_"))
        long = output_items_by_day(b, extra["outputevents"], d_items)
        parts.append(Part("output_items_daily", item_cells(long, out_names, cell_text()), DK, out_names))
    if "poe" in extra:
        parts.append(daily("provider_orders_daily", provider_orders_by_day(b, extra["poe"])))
    parts.append(daily("other_labs_daily", other_labs_by_day(b, table(spark, data_dir, "labevents"))))
    return parts


def bucket_count(spark: SparkSession, bounds_df: DataFrame) -> int:
    """Buckets for the stored feature tables of these admissions."""
    days = bounds_df.agg(F.sum(F.col("last_day") + 1)).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, -(-days // BUCKET_DAYS))


def stage_parts(spark: SparkSession, parts: list[Part], folder: str, buckets: int) -> list[Part]:
    """Write every feature table to ``folder``, bucketed by admission, and read it back.

    Tables in equal buckets join on the admission or the day key without another shuffle,
    so neither the growing wide table nor the texts of an admission move again.  Storing
    also cuts the lineage: a lost executor during the joins recomputes them from the
    feature tables, not from the raw events.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(k: int) -> DataFrame:
        # Buckets need a catalog entry while they are written and first read; the files lie in ``folder``.
        name = f"careday_part_{uuid.uuid4().hex}"
        (parts[k].frame.repartition(buckets, *AK).write.option("path", f"{folder}/{k:02d}_{parts[k].name}")
         .bucketBy(buckets, *AK).format("parquet").saveAsTable(name))
        stored = spark.table(name)
        stored.schema  # resolves the table before its entry goes
        spark.sql(f"DROP TABLE {name}")
        return stored

    with ThreadPoolExecutor(max_workers=STAGING_JOBS) as pool:
        stored = list(pool.map(write, range(len(parts))))
    return [Part(p.name, frame, p.keys, p.items) for p, frame in zip(parts, stored)]


def admission_day_panel_with(spark: SparkSession, data_dir: str, extra: dict[str, DataFrame] | None = None,
                             staging: str | None = None) -> DataFrame:
    """The wide table from the tables in ``data_dir`` and the given optional event tables.

    With ``staging`` (a new folder on shared storage), the feature tables are
    stored there before they are joined (see ``stage_parts``)."""
    admissions = table(spark, data_dir, "admissions")
    parts = panel_parts(spark, data_dir, extra)
    if staging:
        buckets = bucket_count(spark, bounds(spark, data_dir))
        parts = stage_parts(spark, parts, staging, buckets)
        admissions = admissions.repartition(buckets, *AK)
    return admission_day_panel_from(day_spine(admissions), parts)


def admission_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table: one row per spine day, spine attributes then features.

    Feature tables are staged under the session's checkpoint folder first."""
    from careday.session import job_folder
    return admission_day_panel_with(spark, data_dir, staging=f"{job_folder(spark, 'admission_day_panel')}/parts")


def admission_day_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel delivered as one headered CSV export (nulls as empty
    fields), read back with the panel's own schema.

    The export lives in this run's job folder; a rerun of the step replaces it."""
    from careday.session import job_folder
    from careday.sources.store import export_csv, read_csv_export
    folder = job_folder(spark, "admission_day_panel_csv")
    panel = admission_day_panel_with(spark, data_dir, staging=f"{folder}/parts")
    export_csv(panel, f"{folder}/csv")
    return read_csv_export(spark, f"{folder}/csv", panel.schema)
