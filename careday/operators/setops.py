"""Set operations over batches and code lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Stack batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_code_sets(df: DataFrame, keys: list[str], col: str, sep: str = ";") -> DataFrame:
    """Per group, the sorted set union of ``sep``-joined lists."""
    codes = df.select(*keys, F.explode(F.split(col, sep)).alias("_c")).where(F.col("_c") != "")
    agg = codes.groupBy(*keys).agg(F.array_sort(F.collect_set("_c")).alias("_s"))
    return agg.select(*keys, F.array_join("_s", sep).alias(col), F.size("_s").cast("long").alias("n_codes"))
