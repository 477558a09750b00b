"""Admission tables: anchor, day spine, first row per key, duplicates and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.keys import AK, DK, SRC
from careday.operators.quality import duplicate_rows
from careday.operators.spine import admission_anchor as _anchor
from careday.operators.spine import day_spine
from careday.plans.common import table
from careday.session import job_folder
from careday.sources.published import Published
from careday.sources.schemas import SCHEMAS, column_names
from careday.sources.store import export_csv, replace_table
from careday.sources.tables import require_columns, stored_columns, table_path

SPINE_COLUMNS = DK + [c for c in column_names("admissions") if c not in AK]


def admission_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's admit date (date of its earliest admittime): the origin of relative days."""
    return _anchor(table(spark, data_dir, "admissions"))


def write_spine(spine: DataFrame, folder: str) -> DataFrame:
    """Publish the spine under ``folder`` as a Parquet table and a headered CSV export.

    Both replace the last published spine at the same time, whatever process wrote it;
    until then readers keep it (see ``Published``).  Returns the stored table."""
    spark = spine.sparkSession

    def write(version: str) -> None:
        replace_table(spine.select(*SPINE_COLUMNS), f"{version}/table")
        export_csv(spark.read.parquet(f"{version}/table"), f"{version}/csv")

    return spark.read.parquet(f"{Published(spark, folder).publish(write)}/table")


def admission_day_spine(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One row per admission per calendar day with the admission's attributes.

    Pass the same ``folder`` in every run to keep one current spine there."""
    spine = day_spine(table(spark, data_dir, "admissions"))
    return write_spine(spine, folder or job_folder(spark, "admission_day_spine"))


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The first row in file order of every key; rows with a null key part are dropped."""
    cols = [c for c in df.columns if c not in keys and c != SRC]
    valid = df.dropna(subset=keys)
    best = valid.groupBy(*keys).agg(F.min(F.struct(F.col(SRC).alias("k0"), F.struct(*cols).alias("v"))).alias("_b"))
    return best.select(*keys, *[F.col("_b.v")[c].alias(c) for c in cols])


def admissions_first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One admissions row per admission key, the first in file order, columns unchanged."""
    return first_per_key(table(spark, data_dir, "admissions"), AK)


def duplicate_admission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every admissions row whose admission key occurs more than once, with that key's row count."""
    adm = table(spark, data_dir, "admissions").drop(SRC)
    return duplicate_rows(adm, AK)


ADMISSIONS_REQUIRED = ["subject_id", "hadm_id", "admittime"]


def ingest_admissions(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load raw admissions with the explicit schema into a clean keyed table.

    A missing required column fails the job.  Rows lacking subject_id, hadm_id
    or admittime, and further rows of a key after exact copies collapse, go to
    ``<folder>/quarantine`` with a reason; the clean table is written to
    ``<folder>/clean`` and returned.
    """
    require_columns(stored_columns(spark, path), ADMISSIONS_REQUIRED, "admissions")
    raw = spark.read.schema(SCHEMAS["admissions"]).parquet(path)
    cols = raw.columns
    raw = raw.withColumn(SRC, F.struct(F.col("_metadata.file_path").alias("file"),
                                       F.col("_metadata.row_index").alias("row")))
    reason = (F.when(F.col("subject_id").isNull(), F.lit("null subject_id"))
              .when(F.col("hadm_id").isNull(), F.lit("null hadm_id"))
              .when(F.col("admittime").isNull(), F.lit("null admittime")))
    tagged = raw.withColumn("reason", reason)
    usable = tagged.where(F.col("reason").isNull())
    distinct_rows = usable.groupBy(*cols).agg(F.min(SRC).alias(SRC))
    ranked = distinct_rows.groupBy(*AK).agg(
        F.min(F.struct(F.col(SRC).alias("k0"), F.struct(*[c for c in cols if c not in AK]).alias("v"))).alias("_b"))
    clean = ranked.select(*AK, *[F.col("_b.v")[c].alias(c) for c in cols if c not in AK])
    conflicts = (distinct_rows.join(ranked.select(*AK, F.col("_b.k0").alias("_first")), AK)
                 .where(F.col(SRC) != F.col("_first")).select(*cols)
                 .withColumn("reason", F.lit("conflicting row for key")))
    rejected = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason").unionByName(conflicts)
    replace_table(rejected, f"{folder}/quarantine")
    replace_table(clean.select(*cols), f"{folder}/clean")
    return spark.read.parquet(f"{folder}/clean")


def admissions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the admissions table of ``data_dir`` into a clean keyed table (see ``ingest_admissions``)."""
    return ingest_admissions(spark, table_path(data_dir, "admissions"), job_folder(spark, "admissions_ingest"))


CHART_REQUIRED = ["subject_id", "hadm_id", "itemid", "charttime"]


def ingest_chartevents(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load raw bedside observations with the explicit schema.

    Rows lacking subject_id, hadm_id or itemid are quarantined with a reason;
    null charttime is kept; repeats are kept.  The clean table is written
    partitioned by chart year (range-partitioned by charttime first, so each
    task writes a contiguous time range and a hot year or a hot time is split
    across tasks).
    """
    require_columns(stored_columns(spark, path), CHART_REQUIRED, "chartevents")
    raw = spark.read.schema(SCHEMAS["chartevents"]).parquet(path)
    cols = raw.columns
    reason = (F.when(F.col("subject_id").isNull(), F.lit("null subject_id"))
              .when(F.col("hadm_id").isNull(), F.lit("null hadm_id"))
              .when(F.col("itemid").isNull(), F.lit("null itemid")))
    tagged = raw.withColumn("reason", reason)
    replace_table(tagged.where(F.col("reason").isNotNull()), f"{folder}/quarantine")
    kept = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("chart_year", F.year("charttime"))
    # The row hash is a second range key, so a time shared by a large share of
    # the rows (or a null time) is split over several tasks instead of one.
    kept = kept.repartitionByRange("charttime", F.xxhash64(*[F.col(c) for c in cols]))
    replace_table(kept, f"{folder}/clean", partition_by=["chart_year"])
    return spark.read.parquet(f"{folder}/clean").select(*cols)


def chartevents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart table of ``data_dir`` into a clean table partitioned by chart year (see
    ``ingest_chartevents``)."""
    return ingest_chartevents(spark, table_path(data_dir, "chartevents"), job_folder(spark, "chartevents_ingest"))

