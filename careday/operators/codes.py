"""Code lists and dictionary lookups.

Dictionaries (ICD titles, item labels) are fixed-size dimension tables; they are
broadcast only after their row count has been checked, and joined by shuffle
otherwise.  Ordered lists are built with ``array_sort(collect_list(struct))``,
whose sort key comes first in the struct, so no window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careday.functions.text import col_
from careday.keys import SRC

# Largest dimension broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


_FITS: dict[tuple, bool] = {}


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the dimension has at most ``max_rows`` rows.

    The row count is checked with a small job (at most ``max_rows + 1`` rows
    are counted); beyond the bound the join is left to the planner, which
    shuffles both sides.  The outcome is remembered per session and plan, so a
    dictionary used by several feature tables is counted once.
    """
    return F.broadcast(dim) if broadcast_fits(dim, max_rows) else dim


def broadcast_fits(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether the table has at most ``max_rows`` rows (counted once per session, plan and set of files)."""
    key = (id(dim.sparkSession), dim.semanticHash(), frozenset(dim.inputFiles()), max_rows)
    if key not in _FITS:
        _FITS[key] = dim.limit(max_rows + 1).count() <= max_rows
    return _FITS[key]


def last_per_key(dictionary: DataFrame, keys: list[str], value: str, order: str = SRC) -> DataFrame:
    """One row per key; of repeated keys the last in ``order`` wins, even with a null value."""
    best = dictionary.groupBy(*keys).agg(
        F.max(F.struct(F.col(order).alias("k0"), F.col(value).alias("v"))).alias("best"))
    return best.select(*keys, F.col("best.v").alias(value))


def fallback_candidates(code: Column) -> Column:
    """Lookup keys in priority order: exact; without leading zeros; zero-padded
    to 3, 4 and 5 characters when the code is all digits and shorter."""
    c = col_(code)
    stripped = F.regexp_replace(c, r"^0+", "")
    digits = c.rlike(r"^[0-9]+\z")
    cands = [F.struct(F.lit(0).alias("prio"), c.alias("cand")),
             F.struct(F.lit(1).alias("prio"), stripped.alias("cand"))]
    for i, width in enumerate((3, 4, 5)):
        padded = F.when(digits & (F.length(c) < width), F.lpad(c, width, "0"))
        cands.append(F.struct(F.lit(2 + i).alias("prio"), padded.alias("cand")))
    return F.array(*cands)


def fallback_lookup(codes: DataFrame, dictionary: DataFrame, code: str = "code", version: str = "version",
                    title: str = "title") -> DataFrame:
    """Title of each distinct (code, version), trying the fallback keys in order.

    ``dictionary`` has one row per (code, version) with ``title``.  The first key
    found wins even when its title is null; a null version finds nothing.
    Returns code, version, found, title.
    """
    distinct = codes.select(code, version).distinct()
    cands = distinct.select(code, version, F.explode(fallback_candidates(F.col(code))).alias("c"))
    cands = cands.select(code, version, F.col("c.prio").alias("prio"), F.col("c.cand").alias("cand"))
    dim = bounded_broadcast(dictionary.select(F.col(code).alias("cand"), F.col(version).alias("_ver"),
                                              F.col(title).alias("_title"), F.lit(True).alias("_hit")))
    hits = cands.join(dim, (cands["cand"] == dim["cand"]) & (cands[version] == dim["_ver"]), "left")
    best = hits.groupBy(code, version).agg(
        F.min(F.when(F.col("_hit"), F.struct(F.col("prio").alias("k0"), F.col("_title").alias("v")))).alias("b"))
    return best.select(code, version, F.col("b").isNotNull().alias("found"), F.col("b.v").alias(title))


def ordered_list(df: DataFrame, keys: list[str], order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Per group, the values as arrays sorted by ``order`` (duplicates kept)."""
    entry = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], *[c.alias(n) for n, c in values.items()])
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("_l"))
    return grouped.select(*keys, *[F.col("_l")[n].alias(n) for n in values])


def top_k_slots(arr: Column, k: int, pattern: str) -> list[Column]:
    """Entries 1..k of an array as columns named by ``pattern.format(i)``; null beyond its end."""
    return [F.try_element_at(arr, F.lit(i)).alias(pattern.format(i)) for i in range(1, k + 1)]


def titles_for_code_lists(lists: DataFrame, keys: list[str], codes: str, dictionary: DataFrame,
                          code: str = "code", title: str = "title") -> DataFrame:
    """Per row, the titles of a sorted code array in code order.

    Unknown codes and null or empty titles are omitted.  Returns keys and
    ``titles`` (array).
    """
    exploded = lists.select(*keys, F.posexplode(codes).alias("pos", "_code"))
    dim = bounded_broadcast(dictionary.select(F.col(code).alias("_code"), F.col(title).alias("_title")))
    named = exploded.join(dim, "_code", "left").where(F.coalesce(F.col("_title"), F.lit("")) != "")
    grouped = named.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos").alias("k0"), F.col("_title").alias("v")))).alias("_t"))
    return grouped.select(*keys, F.col("_t")["v"].alias("titles"))
