"""Column-level reshaping: renames, prefixes, index columns, item relabelling,
and attaching per-admission summaries to daily rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careday.keys import AK

# Headers of leftover row-index columns: blank, "Unnamed: <n>" from spreadsheet
# exports, and Spark's "_c<n>" for a blank CSV header.
INDEX_HEADER = re.compile(r"^\s*$|^Unnamed:.*$|^_c[0-9]+$")


def is_index_column(name: str) -> bool:
    return bool(INDEX_HEADER.match(name))


def project_columns(df: DataFrame, rename: dict[str, str] | None = None, prefix: str = "",
                    keep_unprefixed: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """Drop index columns, rename, prefix (except ``keep_unprefixed``) and
    put ``order`` first, in one projection."""
    rename = rename or {}
    plain = set(keep_unprefixed or [])
    named = []
    for c in df.columns:
        if is_index_column(c):
            continue
        new = rename.get(c, c)
        named.append((c, new if c in plain else prefix + new))
    first = [n for n in (order or []) if n in {new for _, new in named}]
    ordered = [(c, n) for n in first for c, m in named if m == n] + [(c, n) for c, n in named if n not in first]
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in ordered])


ITEM_HEADER = re.compile(r"^\s*([0-9]+)(?:\.0*)?\s*$")


def relabel_items(wide: DataFrame, names: dict[int, str], prefix: str = "") -> DataFrame:
    """Rename item-id headers (``220045`` or ``220045.0``) to their feature names.

    A name that is already taken (ignoring case) becomes ``<name>__orig_<header>``,
    then gets a counter.  Other columns keep their names.  Only the schema
    changes: no pass over the data."""
    taken = {c.lower() for c in wide.columns if not ITEM_HEADER.match(c)}
    out = []
    for c in wide.columns:
        m = ITEM_HEADER.match(c)
        if not m or int(m.group(1)) not in names:
            out.append((c, c))
            continue
        new = prefix + names[int(m.group(1))]
        if new.lower() in taken:
            base = f"{new}__orig_{c.strip()}"
            new, k = base, 1
            while new.lower() in taken:
                new, k = f"{base}_{k}", k + 1
        taken.add(new.lower())
        out.append((c, new))
    return wide.select(*[F.col(f"`{c}`").alias(n) for c, n in out])


class ManyToOneError(ValueError):
    """A per-admission summary has more than one row for an admission."""


def attach_static(daily: DataFrame, summary: DataFrame, keys: list[str] = AK, validate: bool = True) -> DataFrame:
    """Repeat a per-admission summary on each daily row (left join on ``keys``).

    With ``validate``, first check that the summary has at most one row per key
    (one aggregate over the summary), and fail otherwise."""
    if validate:
        repeated = summary.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
        if repeated:
            raise ManyToOneError(f"summary has repeated keys {keys}")
    return daily.join(summary, keys, "left")
