"""Line deduplication by how common a line is on its own site.

Menus, notices and footers stand on a large share of a site's pages; real content
does not.  A line is dropped on a site if more than ``ratio`` of the site's pages
hold it.  Copies of a page, also slightly changed ones, count as one page, so a text
that was published many times is not taken for a menu.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careday.session import checkpoint_root

#: Share of a site's pages above which a line is boilerplate.
RATIO = 0.05
#: A line on fewer pages than this is never boilerplate, however small the site.
LEAST_PAGES = 5
#: Boilerplate lines, over all sites, that are sent to every task; more are joined by shuffle.
BROADCAST_LINES = 200_000
#: Words in a row that are compared to find changed copies of a page.
SHINGLE_WORDS = 3
#: A page's shingles fall into 2 ** 5 bins by their hashes; 2 ** 3 bands hold four bins each.
BIN_BITS, BAND_BITS = 5, 3


def _hashed(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def _bare(line: Column) -> Column:
    """The line without outer white space, such as the carriage returns of Windows texts."""
    return F.btrim(line, F.lit(" \t\r\f\v"))


def _key(line: Column) -> Column:
    """128 bits that stand for a line, outer white space aside."""
    return _hashed(_bare(line))


def _page(text: Column) -> Column:
    return _hashed(F.coalesce(text, F.lit("")))


def distinct_pages(docs: DataFrame, site_column: str = "source", text_column: str = "text") -> DataFrame:
    """Each distinct text (``page``, a key) of a ``site``, and the page it is a copy of (``original``, maybe itself).

    The smallest hash in each bin of a page's shingles is kept.  Pages that agree on
    all bins of any band are copies: nearly certain if they share nine tenths of their
    shingles, rare if they share less than a third.  Texts too short to fill a band
    are copies only if they are equal.
    """
    texts = docs.select(F.col(site_column).alias("site"), _page(F.col(text_column)).alias("page"),
                        F.transform(F.split(text_column, r"\s+"), lambda word: F.xxhash64(word)).alias("words")).where("site is not null")
    shingle = lambda word, at: F.xxhash64(word, *[F.get("words", at + k) for k in range(1, SHINGLE_WORDS)])
    # Sorted among the hashes, the lower bound of a bin stands right before the bin's smallest hash.  Spark compiles
    # these searches and sorts once for all of them; it would interpret a filter, hash by hash.
    bounds = [F.lit((k << 64 - BIN_BITS) - (k >> BIN_BITS - 1 << 64)).cast("long") for k in range(2**BIN_BITS)]
    hashes = F.sort_array(F.concat(F.transform("words", shingle), F.array(*bounds)))
    least = texts.select("site", "page", F.array(*[F.get(hashes, F.array_position(hashes, bound).cast("int")) for bound in bounds]).alias("least"))
    width = 2 ** (BIN_BITS - BAND_BITS)
    filled = lambda k: F.shiftrightunsigned(F.get("least", F.lit(k)), 64 - BIN_BITS) == k
    bands = [F.when(reduce(and_, map(filled, range(first, first + width))), F.xxhash64(F.slice("least", first + 1, width)))
             for first in range(0, 2**BIN_BITS, width)]
    pages = least.select("site", "page", F.array(*bands).alias("bands"))
    pages = pages.groupBy("site", "page").agg(F.first("bands").alias("bands")).checkpoint()
    banded = pages.select("site", "page", F.explode("bands").alias("band")).where("band is not null")
    firsts = banded.groupBy("site", "band").agg(F.min("page").alias("original"), F.count("*").alias("n")).where("n > 1")
    copies = banded.join(firsts, ["site", "band"]).groupBy("site", "page").agg(F.min("original").alias("original"))
    return (pages.select("site", "page").join(copies, ["site", "page"], "left")
            .select("site", "page", F.coalesce("original", "page").alias("original")).checkpoint())


def _beside(docs: DataFrame, lists: DataFrame, site_column: str, lines_column: str) -> DataFrame:
    """The documents with their site's list of lines, null if it has none."""
    total = lists.agg(F.sum(F.size("lines"))).first()[0] or 0
    site = "_".join(["site", *docs.columns])  # no column has this name
    lists = lists.select(F.col("site").alias(site), F.col("lines").alias(lines_column))
    return docs.join(F.broadcast(lists) if total <= BROADCAST_LINES else lists, F.col(f"`{site_column}`") == F.col(f"`{site}`"), "left")


def boilerplate_lines(docs: DataFrame, site_column: str = "source", text_column: str = "text", ratio: float = RATIO,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """Each site's boilerplate ``lines`` (as keys), one row per site that has any.

    A page counts once for a line, however often it repeats it, and all copies of a
    page count once (see ``distinct_pages``), for the line as for the site.  Blank
    lines and pages without a site are ignored.
    """
    distinct = distinct_pages(docs, site_column, text_column)
    sizes = distinct.groupBy("site").agg(F.count_distinct("original").alias("pages"))
    pages = docs.select(F.col(site_column).alias("site"), F.col(text_column).alias("text")).where("site is not null")
    keys = F.transform(F.array_distinct(F.array_remove(F.transform(F.split("text", "\n"), _bare), "")), _hashed)

    def common(seen: DataFrame) -> DataFrame:
        held = seen.groupBy("site", "line").agg(F.count("*").alias("holding")).where(F.col("holding") >= least_pages)
        return (held.join(sizes, "site").where(F.col("holding") > ratio * F.col("pages"))
                .groupBy("site").agg(F.collect_list("line").alias("lines")))

    # Few lines are common even with every copy counted; only for those the copies are told apart.
    possible = common(pages.select("site", F.explode(keys).alias("line"))).checkpoint()
    held = _beside(pages, possible, "site", "lines").where("lines is not null")
    held = held.select("site", _page(F.col("text")).alias("page"), F.explode(F.array_intersect(keys, "lines")).alias("line")).distinct()
    return common(held.join(distinct, ["site", "page"]).select("site", "original", "line").distinct())


def drop_boilerplate(docs: DataFrame, site_column: str = "source", text_column: str = "text", ratio: float = RATIO,
                     least_pages: int = LEAST_PAGES, dropped_column: str | None = None) -> DataFrame:
    """The documents without their site's boilerplate lines; all rows and columns stay.

    Null texts stay null, and a text of boilerplate alone becomes empty.
    Documents without a site keep their text.  ``dropped_column`` adds the
    number of lines taken from each document.
    """
    checkpoint_root(docs.sparkSession)
    common = boilerplate_lines(docs, site_column, text_column, ratio, least_pages).checkpoint()
    lines = "_".join(["lines", *docs.columns])  # no column has this name
    joined = _beside(docs, common, site_column, lines)
    own = F.split(F.col(f"`{text_column}`"), "\n")
    known = F.col(f"`{lines}`")
    kept = F.filter(own, lambda line: ~F.array_contains(known, _key(line)))
    cleaned = F.when(known.isNull(), F.col(f"`{text_column}`")).otherwise(F.array_join(kept, "\n"))
    columns = [cleaned.alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns]
    if dropped_column:
        dropped = F.when(known.isNull() | own.isNull(), 0).otherwise(F.size(own) - F.size(kept))
        columns.append(dropped.cast("long").alias(dropped_column))
    return joined.select(*columns)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that are common on its source, and how many were dropped."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return drop_boilerplate(docs, dropped_column="lines_dropped")
