"""Data-quality checks returned as DataFrames.

Checks that count per key aggregate first and join the small counts back
(instead of a window over the key), so a hot key is combined map-side and
never gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careday.keys import AK, DK


def key_uniqueness(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """Rows against distinct key tuples with no null part."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"))
    return agg.select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                      F.col("rows").cast("long").alias("rows"), F.col("distinct_keys").cast("long").alias("distinct_keys"),
                      (F.col("rows") == F.col("distinct_keys")).alias("unique"))


def duplicate_rows(df: DataFrame, keys: list[str], count_name: str = "key_rows") -> DataFrame:
    """Every row whose key occurs more than once, with the key's row count."""
    valid = df.dropna(subset=keys)
    counts = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
    return valid.join(counts, keys, "inner").select(*df.columns, F.col(count_name).cast("long"))


def orphan_counts(events: DataFrame, anchor: DataFrame, table_name: str) -> DataFrame:
    """Rows and rows whose admission key matches no admission (null keys included)."""
    per_key = events.groupBy(*AK).agg(F.count(F.lit(1)).alias("_n"))
    known = anchor.select(*AK, F.lit(True).alias("_known"))
    marked = per_key.join(known, AK, "left")
    orphan = F.when(F.col("_known").isNull(), F.col("_n")).otherwise(F.lit(0))
    agg = marked.agg(F.sum("_n").alias("rows"), F.sum(orphan).alias("orphan_rows"))
    return agg.select(F.lit(table_name).alias("table_name"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"))


def alignment(feature: DataFrame, spine_keys: DataFrame, source: str) -> DataFrame:
    """Feature rows, keys absent from the spine, and keys occurring more than once."""
    per_key = feature.groupBy(*DK).agg(F.count(F.lit(1)).alias("_n"))
    marked = per_key.join(spine_keys.select(*DK, F.lit(True).alias("_in")), DK, "left")
    agg = marked.agg(F.sum("_n").alias("feature_rows"),
                     F.count_if(F.col("_in").isNull()).alias("extra_keys"),
                     F.count_if(F.col("_n") > 1).alias("duplicate_keys"))
    return agg.select(F.lit(source).alias("source"),
                      F.coalesce(F.col("feature_rows"), F.lit(0)).cast("long").alias("feature_rows"),
                      F.col("extra_keys").cast("long"), F.col("duplicate_keys").cast("long"))


def coverage(spine_keys: DataFrame, daily: dict[str, DataFrame], per_admission: dict[str, DataFrame]) -> DataFrame:
    """Per feature table: the spine days, and those to which it attaches a row.

    A per-admission table fills all days of its admissions.  The tables present
    at a key are gathered as bits of one number, so the spine is read once and
    joined twice, however many tables there are."""
    names = [*daily, *per_admission]

    def marks(features: dict[str, DataFrame], keys: list[str], held: str) -> DataFrame:
        stacked = stack([df.select(*keys, F.lit(1 << names.index(name)).cast("long").alias("_bit"))
                         for name, df in features.items()])
        return stacked.groupBy(*keys).agg(F.bit_or("_bit").alias(held))

    marked = spine_keys.join(marks(daily, DK, "_day"), DK, "left").join(marks(per_admission, AK, "_stay"), AK, "left")
    present = F.coalesce("_day", F.lit(0)).bitwiseOR(F.coalesce("_stay", F.lit(0)))
    totals = marked.select(present.alias("_present")).agg(
        F.count(F.lit(1)).alias("spine_days"),
        *[F.count_if(F.col("_present").bitwiseAND(F.lit(1 << k)) != 0).alias(name) for k, name in enumerate(names)])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("source"), F.col("spine_days"), F.col(name).alias("filled_days")) for name in names])))


def stack(frames: list[DataFrame]) -> DataFrame:
    """Stack one-row reports into one table."""
    return reduce(DataFrame.unionByName, frames)


def filter_audit(df: DataFrame, keep, label: str = "filter") -> DataFrame:
    """One row: rows read, dropped and kept by the predicate ``keep`` (null counts as dropped)."""
    kept = F.coalesce(keep, F.lit(False))
    agg = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(kept).alias("rows_kept"))
    return agg.select(F.lit(label).alias("filter"), F.col("rows_read").cast("long"),
                      (F.col("rows_read") - F.col("rows_kept")).cast("long").alias("rows_dropped"),
                      F.col("rows_kept").cast("long"))
