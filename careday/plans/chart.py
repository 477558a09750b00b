"""Bedside observation features.

The item profile (missingness) runs over every chart row before any join.
Items whose present fraction is strictly below one half are dropped; the
remaining dictionary items are reduced per admission day to the greatest
number, else the last charted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careday.functions.names import item_feature_names
from careday.functions.ordering import by_time
from careday.functions.text import (CHART_TEXT_MISSING, NUMERIC_MISSING, null_if_in, real,
                                    resolve_numeric_first, trim_blanks)
from careday.keys import AK, DK
from careday.operators import codes as sized
from careday.operators import rollup as R
from careday.operators.pivot import fold_items, unfold_items
from careday.operators.ranking import global_rank
from careday.plans.common import bounds, raw, table

SPARSE_BELOW = 0.5


def present(value: str = "value", valuenum: str = "valuenum"):
    """An observation carries a value: a number, or text that is no placeholder."""
    text_ok = F.coalesce(~trim_blanks(value).isin(NUMERIC_MISSING), F.lit(False))
    return real(valuenum).isNotNull() | text_ok


def item_missingness(events: DataFrame) -> DataFrame:
    """Per item: total, present and missing counts and the present fraction."""
    agg = events.groupBy("itemid").agg(F.count(F.lit(1)).alias("total_count"),
                                       F.count_if(present()).alias("present_count"))
    return agg.select("itemid", "total_count", "present_count",
                      (F.col("total_count") - F.col("present_count")).alias("missing_count"),
                      (F.col("present_count") / F.col("total_count")).alias("present_fraction"))


def sparse_items(missingness: DataFrame, below: float = SPARSE_BELOW) -> DataFrame:
    """Items whose present fraction is strictly below ``below``: dropped from the chart features."""
    return missingness.where(F.col("present_fraction") < below).select("itemid", "present_fraction")


def dictionary_slice(d_items: DataFrame, linksto: str) -> DataFrame:
    """Distinct item ids whose ``linksto``, trimmed and ignoring case, names the table."""
    return (d_items.where(F.lower(trim_blanks("linksto")) == linksto.lower())
            .select("itemid").where(F.col("itemid").isNotNull()).distinct())


def kept_chart_items(d_items: DataFrame, events: DataFrame, drop_sparse: bool = True) -> DataFrame:
    """Chart item ids of the dictionary, minus the sparse ones when ``drop_sparse``."""
    items = dictionary_slice(d_items, "chartevents")
    if drop_sparse:
        items = items.join(sparse_items(item_missingness(events)), "itemid", "left_anti")
    return items


# Breaks ties of rows charted at the same time without looking at file order, so
# that the outcome does not depend on how rows arrive.
ARRIVAL_FREE = ("storetime", "value")


def item_value_measures(tie: Column | None = None) -> list[R.Measure]:
    """Per day and item: the greatest number (stored number first, then the number in the text), and
    the last row's text by chart time (null times last, ties by ``tie``)."""
    order = by_time("charttime") if tie is None else by_time("charttime", tie)
    number = resolve_numeric_first("valuenum", "value")
    return [R.greatest("value_num", number),
            R.last_row_value("_last_text", null_if_in(F.col("value"), CHART_TEXT_MISSING), order)]


def finish_item_values(daily: DataFrame, keys: list[str]) -> DataFrame:
    """The text value is kept only where the day has no number."""
    text = F.when(F.col("value_num").isNull(), F.col("_last_text"))
    return daily.select(*keys, "value_num", text.alias("value_text"))


def chart_items_by_day(bounds_df: DataFrame, events: DataFrame, items: DataFrame, dictionary: DataFrame | None = None,
                       tie: Column | None = None) -> DataFrame:
    """Per admission day and kept item: the greatest number (stored number first,
    then the number in the text), else the last row's text by chart time.

    ``dictionary`` is a table at least as long as ``items`` that is cheap to
    count; its size decides whether the items are broadcast."""
    fits = sized.broadcast_fits(items if dictionary is None else dictionary)
    kept = events.join(F.broadcast(items) if fits else items, "itemid", "left_semi")
    daily = R.rollup_by_day(kept, bounds_df, F.col("charttime"), item_value_measures(tie), extra_keys=["itemid"])
    return finish_item_values(daily, DK + ["itemid"])


def chart_item_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chart item, over every chart row: total, present and missing counts and the present fraction."""
    return item_missingness(raw(spark, data_dir, "chartevents"))


def chart_sparse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart items whose present fraction is strictly below one half."""
    return sparse_items(item_missingness(raw(spark, data_dir, "chartevents")))


def chart_missingness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item profile ranked from best to worst filled (ties by item id)."""
    m = item_missingness(raw(spark, data_dir, "chartevents"))
    ranked = global_rank(m, [F.col("present_fraction").desc(), F.col("itemid").asc()], "rank")
    return ranked.select("rank", "itemid", "total_count", "present_count", "missing_count", "present_fraction")


def chart_item_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day and kept chart item: the day's largest number, else the last charted text."""
    events = table(spark, data_dir, "chartevents")
    items = kept_chart_items(raw(spark, data_dir, "d_items"), raw(spark, data_dir, "chartevents"))
    return chart_items_by_day(bounds(spark, data_dir), events, items, dictionary=raw(spark, data_dir, "d_items"))


def carry_forward(bounds_df: DataFrame, daily: DataFrame) -> DataFrame:
    """Per admission, item and spine day: the latest value charted so far and its age in days.

    An item's rows run from its first day with a value to the admission's last
    spine day.  Number and text both come from the same day.  Each value is
    repeated up to the day before the next one, so a window only ever orders
    the days of one item in one admission."""
    item = AK + ["itemid"]
    known = daily.where(F.col("value_num").isNotNull() | F.col("value_text").isNotNull())
    following = F.lead("day_index").over(Window.partitionBy(*item).orderBy("day_index"))
    held = (known.withColumn("_next", following)
            .join(sized.bounded_broadcast(bounds_df.select(*AK, "last_day")), AK)
            .withColumn("_until", F.coalesce(F.col("_next") - 1, F.col("last_day"))))
    days = held.select(*AK, F.col("day_index").alias("_since"), "itemid", "value_num", "value_text",
                       F.explode(F.sequence("day_index", "_until")).alias("day_index"))
    return days.select(*DK, "itemid", "value_num", "value_text", (F.col("day_index") - F.col("_since")).alias("days_old"))


def chart_items_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily chart items without gaps: the latest value known on each day and its age (see ``carry_forward``)."""
    return carry_forward(bounds(spark, data_dir), chart_item_daily(spark, data_dir))


def chart_item_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique, safe ``chartevents_`` column name for every kept chart item."""
    events = raw(spark, data_dir, "chartevents")
    d_items = raw(spark, data_dir, "d_items")
    items = kept_chart_items(d_items, events).join(d_items.select("itemid", "label", "abbreviation"), "itemid")
    return item_feature_names(items, "chartevents_")


def item_dictionary_slice(spark: SparkSession, data_dir: str, linksto: str = "chartevents") -> DataFrame:
    """The distinct item ids the dictionary assigns to one event table (trimmed, ignoring case)."""
    return dictionary_slice(raw(spark, data_dir, "d_items"), linksto)


def cell_text(value_num: str = "value_num", value_text: str = "value_text"):
    """One text cell per item: the number, else the text."""
    return F.coalesce(F.col(value_num).cast("string"), F.col(value_text))


def item_cells(long: DataFrame, names: list[tuple[int, str]], cell=None) -> DataFrame:
    """Per day key, the sorted sparse array of (column position, cell text) for
    the named items; the cell is the number, else the text, by default."""
    cells = long.select(*DK, "itemid", (cell_text() if cell is None else cell).alias("cell"))
    return fold_items(cells, DK, "itemid", "cell", names)


def wide_items(spine_keys: DataFrame, long: DataFrame, names: list[tuple[int, str]],
               cell=None) -> DataFrame:
    """One column per item (named), one row per spine day; null where unobserved.

    The compact per-day array is joined to the spine (hash-partitioned by the
    day key, so the flattening runs spread over all partitions) and flattened
    last."""
    joined = spine_keys.repartition(*DK).join(item_cells(long, names, cell), DK, "left")
    return unfold_items(joined, DK, names)


def collect_names(names: DataFrame) -> list[tuple[int, str]]:
    """The (item id, column name) list of a dictionary slice, in item id order.

    Dictionaries are fixed-size, so the list is bounded by the dictionary.
    Spark resolves column names ignoring case, so a name equal to an earlier
    one apart from case (``pH`` and ``PH``) gets ``__<itemid>`` appended."""
    out, seen = [], set()
    for itemid, name in sorted((r["itemid"], r["feature_name"]) for r in names.collect()):
        if name.lower() in seen:
            name = f"{name}__{itemid}"
        seen.add(name.lower())
        out.append((itemid, name))
    return out


def named_items(spark: SparkSession, names: list[tuple[int, str]]) -> DataFrame:
    """The item ids of a collected name list, as a small local table."""
    return spark.createDataFrame([(int(i),) for i, _ in names], "itemid long")


def chart_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spine day, one ``chartevents_<name>`` column per kept chart item."""
    from careday.operators.spine import day_spine, spine_keys
    names = collect_names(chart_item_feature_names(spark, data_dir))
    long = chart_items_by_day(bounds(spark, data_dir), table(spark, data_dir, "chartevents"),
                              named_items(spark, names))
    keys = spine_keys(day_spine(table(spark, data_dir, "admissions")))
    return wide_items(keys, long, names)


def chart_head_sample(spark: SparkSession, data_dir: str, itemid: int = 300101, n: int = 20) -> DataFrame:
    """The first ``n`` observations of one item by chart time (a top-n: each task
    keeps its own first ``n`` rows and only those are merged)."""
    from careday.operators.ranking import head_sample
    order = [F.col(c).asc_nulls_last() for c in
             ("charttime", "storetime", "subject_id", "hadm_id", "value", "valuenum")]
    return head_sample(raw(spark, data_dir, "chartevents"), order, n,
                       where=(F.col("itemid") == itemid) & F.col("charttime").isNotNull())


def busiest_admission(events: DataFrame) -> int | None:
    """The hadm_id with the most rows (ties to the smallest)."""
    top = (events.where(F.col("hadm_id").isNotNull()).groupBy("hadm_id").count()
           .orderBy(F.col("count").desc(), F.col("hadm_id").asc()).limit(1).collect())
    return top[0]["hadm_id"] if top else None


def admission_events_extract(spark: SparkSession, data_dir: str, hadm_id: int | None = None) -> DataFrame:
    """Every chart row of one admission, unchanged; the busiest one by default."""
    ev = raw(spark, data_dir, "chartevents").drop("src_order")
    if hadm_id is None:
        hadm_id = busiest_admission(ev)
    return ev.where(F.col("hadm_id") == F.lit(hadm_id).cast("long"))


def sparse_item_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped and kept by the sparse item filter, and items dropped."""
    m = item_missingness(raw(spark, data_dir, "chartevents"))
    sparse = F.col("present_fraction") < SPARSE_BELOW
    agg = m.agg(F.sum("total_count").alias("rows_read"),
                F.sum(F.when(sparse, F.col("total_count")).otherwise(0)).alias("rows_dropped"),
                F.count_if(sparse).alias("items_dropped"))
    return agg.select(F.coalesce(F.col("rows_read"), F.lit(0)).cast("long").alias("rows_read"),
                      F.coalesce(F.col("rows_dropped"), F.lit(0)).cast("long").alias("rows_dropped"),
                      (F.coalesce(F.col("rows_read"), F.lit(0)) - F.coalesce(F.col("rows_dropped"), F.lit(0)))
                      .cast("long").alias("rows_kept"),
                      F.col("items_dropped").cast("long").alias("items_dropped"))

