"""Mergeable aggregates and the daily rollup.

A ``Measure`` is an aggregate written as partial buffers, a merge rule per
buffer (``sum``, ``min``, ``max`` or ``union``) and final output expressions.
Every measure used by the feature tables is associative, so the same measure
serves several plans:

* ``day_buffers`` / ``rollup_by_day``: per admission day.  With admission
  bounds that pass the broadcast size check, events are placed on their day in
  the scan and aggregated once (map-side combined before the one shuffle).
  Otherwise events are aggregated by (admission, event date) first, the much
  smaller partials meet the admission bounds, and are merged per day.  Either
  way no raw event row is shuffled to meet its admission, and a hot admission
  is combined inside every map task.
* ``merge_buffers`` / ``merge_partials``: fold already aggregated batches
  (batch merges, incremental refresh).
* ``aggregate``: one pass, as used by streaming aggregation.

Sums run over ``DECIMAL(38,12)`` so that results do not depend on the order in
which Spark adds partitions.  If a value does not survive the conversion
unchanged, or a total leaves the range, the double sum is used instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careday.functions.ordering import keyed
from careday.functions.text import day_index as _day_index
from careday.keys import AK

EXACT = "decimal(38,12)"


@dataclass(frozen=True)
class Measure:
    partial: tuple[tuple[str, Column], ...]
    merge: tuple[tuple[str, str], ...]
    outputs: tuple[tuple[str, Column], ...]


def _one(buf: str, agg: Column, how: str, out: str, final: Column) -> Measure:
    return Measure(((buf, agg),), ((buf, how),), ((out, final),))


def row_count(name: str) -> Measure:
    """Rows of the group."""
    return _one(name, F.count(F.lit(1)), "sum", name, F.col(name).cast("long"))


def non_null_count(name: str, c: Column) -> Measure:
    """Rows where the column is set."""
    return _one(name, F.count(c), "sum", name, F.col(name).cast("long"))


def true_count(name: str, predicate: Column) -> Measure:
    """Rows where the predicate holds (null counts as false)."""
    return _one(name, F.count_if(F.coalesce(predicate, F.lit(False))), "sum", name, F.col(name).cast("long"))


def _exact_buffers(name: str, c: Column) -> tuple[tuple[tuple[str, Column], ...], tuple[tuple[str, str], ...]]:
    x = c.cast("double")
    unchanged = F.when(x.try_cast(EXACT).cast("double") == x, F.lit(1))
    dec = F.try_sum(x.try_cast(EXACT))
    overflow = F.when(dec.isNull() & (F.count(x) > 0), F.lit(1)).otherwise(F.lit(0)).cast("long")
    parts = ((f"{name}__d", dec), (f"{name}__f", F.sum(x)), (f"{name}__n", F.count(x)),
             (f"{name}__e", F.count(unchanged)), (f"{name}__o", overflow))
    merges = ((f"{name}__d", "try_sum"), (f"{name}__f", "sum"), (f"{name}__n", "sum"), (f"{name}__e", "sum"),
              (f"{name}__o", "sum"))
    return parts, merges


def _exact_total(name: str) -> Column:
    """The decimal sum when ``EXACT`` holds every value unchanged and the total, else the double sum."""
    fits = ((F.col(f"{name}__e") == F.col(f"{name}__n")) & F.col(f"{name}__d").isNotNull()
            & (F.col(f"{name}__o") == 0))
    return F.when(F.col(f"{name}__n") > 0,
                  F.when(fits, F.col(f"{name}__d").cast("double")).otherwise(F.col(f"{name}__f")))


def exact_sum(name: str, c: Column, empty: float | None = 0.0) -> Measure:
    """Sum; ``empty`` is the result when every value is null."""
    parts, merges = _exact_buffers(name, c)
    final = _exact_total(name)
    if empty is not None:
        final = F.coalesce(final, F.lit(float(empty)))
    return Measure(parts, merges, ((name, final),))


def least(name: str, c: Column) -> Measure:
    """Smallest value."""
    return _one(name, F.min(c), "min", name, F.col(name))


def greatest(name: str, c: Column) -> Measure:
    """Largest value."""
    return _one(name, F.max(c), "max", name, F.col(name))


def mean(name: str, c: Column) -> Measure:
    """Mean of the set values (exact sum over count); null when none is set."""
    parts, merges = _exact_buffers(name, c)
    final = _exact_total(name) / F.col(f"{name}__n").cast("double")
    return Measure(parts, merges, ((name, final),))


def last_non_null(name: str, c: Column, order: list[Column]) -> Measure:
    """The last non-null value of the column by ``order`` (per column)."""
    return _one(name, F.max(F.when(c.isNotNull(), keyed(order, c))), "max", name, F.col(name)["v"])


def first_non_null(name: str, c: Column, order: list[Column]) -> Measure:
    """The first non-null value of the column by ``order`` (per column)."""
    return _one(name, F.min(F.when(c.isNotNull(), keyed(order, c))), "min", name, F.col(name)["v"])


def last_row_value(name: str, c: Column, order: list[Column]) -> Measure:
    """The value of the last row by ``order``, even when it is null."""
    return _one(name, F.max(keyed(order, c)), "max", name, F.col(name)["v"])


def first_row_value(name: str, c: Column, order: list[Column]) -> Measure:
    """The value of the first row by ``order``, even when it is null."""
    return _one(name, F.min(keyed(order, c)), "min", name, F.col(name)["v"])


def pick_row(buf: str, columns: dict[str, Column], order: list[Column], how: str = "min",
             where: Column | None = None) -> Measure:
    """Several columns taken together from the first (``min``) or last (``max``) row."""
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    value = keyed(order, row)
    if where is not None:
        value = F.when(where, value)
    agg = F.min(value) if how == "min" else F.max(value)
    outs = tuple((n, F.col(buf)["v"][n]) for n in columns)
    return Measure(((buf, agg),), ((buf, how),), outs)


def code_set(name: str, c: Column) -> Measure:
    """Distinct non-null values as a sorted array."""
    return _one(name, F.collect_set(c), "union", name, F.array_sort(F.col(name)))


def _merge(buf: str, how: str) -> Column:
    if how == "union":
        return F.array_distinct(F.flatten(F.collect_list(buf))).alias(buf)
    return getattr(F, how)(buf).alias(buf)


def partial_columns(measures: Iterable[Measure]) -> list[Column]:
    """The partial aggregate columns of the measures."""
    return [e.alias(n) for m in measures for n, e in m.partial]


def merge_columns(measures: Iterable[Measure]) -> list[Column]:
    """The columns that merge partial buffers of the measures."""
    return [_merge(n, how) for m in measures for n, how in m.merge]


def output_columns(measures: Iterable[Measure]) -> list[Column]:
    """The final value columns of the measures, from their buffers."""
    return [e.alias(n) for m in measures for n, e in m.outputs]


def aggregate(df: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """One-pass aggregation of the measures by ``keys``."""
    return df.groupBy(*keys).agg(*partial_columns(measures)).select(*keys, *output_columns(measures))


def partial_aggregate(df: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """The measures' partial buffers per ``keys``."""
    return df.groupBy(*keys).agg(*partial_columns(measures))


def merge_partials(partials: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Merge partial buffers of several batches into final values."""
    return partials.groupBy(*keys).agg(*merge_columns(measures)).select(*keys, *output_columns(measures))


def place_on_days(df: DataFrame, bounds: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Attach ``day_index`` by the admission bounds; drop orphans and days past the last."""
    j = df.join(bounds, AK, "inner")
    j = j.withColumn("day_index", _day_index(F.col(date_col), F.col("admit_date")))
    return j.where(F.col("day_index") <= F.col("last_day")).drop("admit_date", "last_day", date_col)


def day_buffers(events: DataFrame, bounds: DataFrame, time: Column, measures: list[Measure],
                extra_keys: list[str] | None = None) -> DataFrame:
    """Per admission day (and extra keys), the unfinished aggregate buffers of the measures.

    ``time`` gives each event's day: whole calendar days from the admit date,
    null or negative giving 0.  Events of unknown admissions and events past the
    admission's last spine day are dropped.  ``bounds`` has AK, admit_date,
    last_day.

    When the bounds pass the broadcast row-count check, every event is placed on
    its day inside the scan (a broadcast hash join, no shuffle) and one
    aggregate per day runs, combined map-side before its single shuffle.
    Beyond the bound, events are first aggregated per (admission, event date),
    so only those partials are shuffled to meet the bounds, and merged per day.
    Buffers of several batches merge with ``merge_buffers``.
    """
    from careday.operators.codes import broadcast_fits
    keys = AK + ["day_index"] + list(extra_keys or [])
    dated = events.withColumn("event_date", F.to_date(time))
    if broadcast_fits(bounds):
        placed = place_on_days(dated, F.broadcast(bounds))
        return placed.groupBy(*keys).agg(*partial_columns(measures))
    partial = partial_aggregate(dated, AK + ["event_date"] + list(extra_keys or []), measures)
    return place_on_days(partial, bounds).groupBy(*keys).agg(*merge_columns(measures))


def merge_buffers(buffers: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Merge aggregate buffers of the same keys (from several batches) into one
    row per key; the merged buffers keep the input buffer types, so they can be
    stored beside unmerged ones."""
    merged = buffers.groupBy(*keys).agg(*merge_columns(measures))
    return merged.select(*keys, *[F.col(n).cast(buffers.schema[n].dataType).alias(n)
                                  for m in measures for n, _ in m.merge])


def finish(buffers: DataFrame, keys: list[str], measures: list[Measure]) -> DataFrame:
    """Final measure values from aggregate buffers."""
    return buffers.select(*keys, *output_columns(measures))


def rollup_by_day(events: DataFrame, bounds: DataFrame, time: Column, measures: list[Measure],
                  extra_keys: list[str] | None = None) -> DataFrame:
    """Per admission day (and extra keys), the measures over the events of that day
    (see ``day_buffers`` for the plan)."""
    keys = AK + ["day_index"] + list(extra_keys or [])
    return finish(day_buffers(events, bounds, time, measures, extra_keys), keys, measures)
