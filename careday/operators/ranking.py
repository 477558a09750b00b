"""Global ranking and ordered samples.

``global_rank`` numbers rows 1..n by a sort order without gathering the table
in one task: the data is range-partitioned and sorted, each partition numbers
its own rows, and a per-partition offset is added.  The partitioned rows are
stored first, since a range partitioning that runs twice can cut the data
differently.  The offsets come from the row count of each partition: one number per partition, so the list brought to
the driver is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careday.session import checkpoint_root


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Rows numbered 1..n without gaps by ``order`` (which must be total)."""
    checkpoint_root(df.sparkSession)
    parted = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = parted.withColumn("_pos", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    sizes = sorted((r["_pid"], r["_n"]) for r in parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for pid, n in sizes:
        offsets.append((pid, total))
        total += n
    table = df.sparkSession.createDataFrame(offsets or [(0, 0)], "_pid int, _off long")
    ranked = local.join(F.broadcast(table), "_pid")
    return ranked.withColumn(name, (F.col("_off") + F.col("_pos")).cast("long")).drop("_pid", "_pos", "_off")


def head_sample(df: DataFrame, order: list[Column], n: int, offset: int = 0,
                where: Column | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` after ``offset``, optionally after a filter."""
    if where is not None:
        df = df.where(where)
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n)
