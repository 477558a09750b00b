"""Collapsing duplicate keys by column-name rules, merging partial rows, and numeric-share profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careday.functions.text import plain_number, trim_blanks
from careday.operators import rollup as R


def rule_for(name: str, extra_max: tuple[str, ...] = ()) -> str:
    """Aggregate chosen from a column name; the first matching rule wins.

    1. contains ``count`` or ``total``, or ends in ``_sum``: sum
    2. contains ``max``: max
    3. contains ``amount``: sum
    4. contains ``rate`` or ``val`` (or an extra word), or ends in ``_num``: max
    5. anything else: last non-null in the given order
    """
    n = name.lower()
    if "count" in n or "total" in n or n.endswith("_sum"):
        return "sum"
    if "max" in n:
        return "max"
    if "amount" in n:
        return "sum"
    if "rate" in n or "val" in n or n.endswith("_num") or any(w in n for w in extra_max):
        return "max"
    return "last"


def collapse_by_name(df: DataFrame, keys: list[str], columns: list[str], order: list[Column],
                     extra_max: tuple[str, ...] = ()) -> DataFrame:
    """One row per key, each column aggregated by the rule its name selects."""
    measures = []
    for c in columns:
        rule = rule_for(c, extra_max)
        if rule == "sum":
            measures.append(R.exact_sum(c, F.col(c), empty=None))
        elif rule == "max":
            measures.append(R.greatest(c, F.col(c)))
        else:
            measures.append(R.last_non_null(c, F.col(c), order))
    return R.aggregate(df, keys, measures)


def numeric_share(df: DataFrame, column: str, label: str, threshold: float = 0.01) -> DataFrame:
    """One row: rows, rows whose trimmed text is a plain decimal, their share,
    and whether the share exceeds ``threshold``."""
    numeric = plain_number(trim_blanks(column)).isNotNull()
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(numeric).alias("numeric_rows"))
    share = F.when(F.col("rows") > 0, F.col("numeric_rows") / F.col("rows"))
    return agg.select(F.lit(label).alias("column_name"), "rows", "numeric_rows", share.alias("share"),
                      F.coalesce(share > threshold, F.lit(False)).alias("is_numeric"))


def consolidate(partials: DataFrame, keys: list[str], sums: list[str] = (), mins: list[str] = (),
                maxs: list[str] = (), pick_by: str | None = None, picks: list[str] = (),
                order: list[Column] | None = None) -> DataFrame:
    """Merge partial rows that were aggregated separately (for example per batch).

    Sums add, minima and maxima combine, and each picked column comes from the
    row with the greatest ``pick_by``; where that row lacks it, the first
    non-null value by ``order`` (file order by default) is used instead.  Every
    merge is a mergeable aggregate, so partial rows of a hot key combine
    before the shuffle."""
    from careday.functions.ordering import by_file, keyed
    order = order or by_file()
    aggs = [F.sum(c).alias(c) for c in sums]
    aggs += [F.min(c).alias(c) for c in mins]
    aggs += [F.max(c).alias(c) for c in maxs]
    for c in picks:
        top = F.max(F.struct(F.col(pick_by).alias("k0"), F.col(c).alias("v")))["v"]
        first = F.min(F.when(F.col(c).isNotNull(), keyed(order, F.col(c))))["v"]
        aggs.append(F.coalesce(top, first).alias(c))
    return partials.groupBy(*keys).agg(*aggs)
