"""Safe, unique feature names for dictionary items.

Base name: the abbreviation, else the label.  Whitespace runs become ``_``;
everything but Unicode letters, digits, ``_`` and ``-`` is deleted; repeated
``_`` collapse; the result is cut to 80 characters; an empty result becomes
``item_<itemid>``.  In item id order the first item with a base keeps it and
later ones get ``<base>__<itemid>``.  Because repeated underscores collapse, no
base contains ``__``, so a suffixed name can never equal another item's base;
suffixed names are unique because item ids are.  Uniqueness is therefore
settled by one aggregate per base name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MAX_NAME_LEN = 80


def sanitize(c: Column, max_len: int = MAX_NAME_LEN) -> Column:
    s = F.regexp_replace(c, r"(?U)\s+", "_")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_\-]", "")
    s = F.regexp_replace(s, r"_+", "_")
    return F.substring(s, 1, max_len)


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def item_feature_names(items: DataFrame, prefix: str) -> DataFrame:
    """(itemid, feature_name) for dictionary rows ``itemid, label, abbreviation``.

    Each step is its own projection, so no cleaning expression is evaluated
    twice; the first item of each base name keeps it (a window over the
    dictionary, whose size is fixed)."""
    trimmed = items.select("itemid", strip_space(F.col("abbreviation")).alias("_a"),
                           strip_space(F.col("label")).alias("_l"))
    chosen = trimmed.select("itemid", sanitize(F.when(F.coalesce(F.col("_a"), F.lit("")) != "", F.col("_a"))
                                               .otherwise(F.coalesce(F.col("_l"), F.lit("")))).alias("_s"))
    based = chosen.select("itemid", F.when(F.col("_s") != "", F.col("_s"))
                          .otherwise(F.concat(F.lit("item_"), F.col("itemid").cast("string"))).alias("base"))
    first = F.row_number().over(Window.partitionBy("base").orderBy("itemid")) == 1
    named = based.select("itemid", F.when(first, F.col("base"))
                         .otherwise(F.concat(F.col("base"), F.lit("__"), F.col("itemid").cast("string"))).alias("name"))
    return named.select("itemid", F.concat(F.lit(prefix), F.col("name")).alias("feature_name"))
