"""Shared loading helpers for jobs that read a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careday.operators.spine import admission_anchor, admission_bounds, day_spine
from careday.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str, required: list[str] | None = None) -> DataFrame:
    """A raw table with its file position (``src_order``)."""
    return read_table(spark, data_dir, name, required)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table without file position, for jobs where row order plays no part."""
    return read_table(spark, data_dir, name, ordered=False)


def bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission: admit date and last spine day."""
    return admission_bounds(table(spark, data_dir, "admissions"))


def shared_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The admission bounds computed once and stored in the shared checkpoint
    folder, for jobs that attach many feature tables to the same admissions."""
    from careday.session import checkpoint_root
    checkpoint_root(spark)
    return bounds(spark, data_dir).checkpoint()


def anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission: the admit date."""
    return admission_anchor(table(spark, data_dir, "admissions"))


def spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day spine of the admissions in ``data_dir``."""
    return day_spine(table(spark, data_dir, "admissions"))
