"""Long item values to one column per item.

Item values stay long through aggregation and fold into one compact array per
key: ``array<struct<pos:int, v:string>>``, sorted by the item's column
position and holding only the items present that day.  Only the final
projection turns it into columns, in two steps:

1. the sparse array becomes a dense array of all N positions in one pass
   (each entry is preceded by as many nulls as the gap to the previous entry,
   the pieces are flattened, and the tail is padded), which costs O(N + k)
   per row for k present items;
2. each column reads its position from the dense array in constant time.

A map lookup per column would scan the day's entries once per column
(O(N * k) per row), and ``pivot`` on text values evaluates one conditional
aggregate per column for every input row; both degrade with thousands of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ITEMS = "_items"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def positions(spark: SparkSession, names: list[tuple[int, str]]) -> DataFrame:
    """Item id -> 1-based column position, from a collected (item id, name) list."""
    return spark.createDataFrame([(int(i), k + 1) for k, (i, _) in enumerate(names)], "itemid long, pos int")


def fold_items(long: DataFrame, keys: list[str], item: str, value: str,
               names: list[tuple[int, str]]) -> DataFrame:
    """Per key, the sorted sparse array of (column position, value).

    ``long`` must be unique on keys + item.  Items outside ``names`` are not
    columns and are left out.  The position table is built from the collected
    name list, so its size is known and it is broadcast."""
    pos = F.broadcast(positions(long.sparkSession, names))
    placed = long.join(pos, long[item] == pos["itemid"], "inner")
    entry = F.struct(F.col("pos"), F.col(value).cast("string").alias("v"))
    return placed.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias(ITEMS))


def dense_sql(column: str, n: int) -> str:
    """SQL for the dense array of ``n`` values from a sorted sparse array column."""
    c = quote(column)
    gaps = (f"flatten(transform({c}, (x, i) -> concat(array_repeat(CAST(NULL AS STRING), "
            f"x.pos - IF(i = 0, 0, {c}[i - 1].pos) - 1), array(x.v))))")
    last = f"coalesce(try_element_at({c}, -1).pos, 0)"
    return f"concat({gaps}, array_repeat(CAST(NULL AS STRING), {int(n)} - {last}))"


def column_sql(dense: str, position: int, name: str) -> str:
    return f"try_element_at({quote(dense)}, {int(position)}) AS {quote(name)}"


def unfold_items(folded: DataFrame, keys: list[str], names: list[tuple[int, str]]) -> DataFrame:
    """One column per (item id, column name), null where the key lacks the item."""
    dense = folded.selectExpr(*[quote(k) for k in keys], f"{dense_sql(ITEMS, len(names))} AS _dense")
    return dense.selectExpr(*[quote(k) for k in keys],
                            *[column_sql("_dense", p + 1, n) for p, (_, n) in enumerate(names)])


def pad_item_columns(df: DataFrame, names: list[str], dtype: str = "string") -> DataFrame:
    """Add a typed null column for each name not already present."""
    present = set(df.columns)
    return df.select("*", *[F.lit(None).cast(dtype).alias(n) for n in names if n not in present])
