"""Audit how sources of one language differ in their words.

A source's share of a term depends only on how often it holds the term, its count
level.  So the divergence of two sources needs no pass over terms: it needs to know how
many terms have level a in one and level b in the other, and the price of each such
pair.  These joint tables of all sources come from one matrix product.  Each term is a
row with a one in the column of every (source, level) that it has; the columns'
products count the terms that two levels share.  The rows are multiplied in blocks of
terms with similar totals, which have few levels.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careday.llm.arrow import slices
from careday.session import checkpoint_root

#: A term counts if at least so many documents of its language hold it.
LEAST_DOCUMENTS = 10
#: Terms returned for each source.
BEST_TERMS = 10
#: Shares are given in parts of this.
UNIT = 1_000_000_000
#: Distinct terms that a task counts before it passes them on.
KNOWN_TERMS = 300_000
#: Terms in a block, and columns of a matrix product.
BLOCK_TERMS, BLOCK_LEVELS = 64, 2048

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _parts(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text in parts that end at spaces, so that only one part is held as words."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each lang, source and term the occurrences and documents; each group also has a row for the empty term."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    holding: dict[tuple, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for group, found in counts.items():
            terms, docs = list(found), holding[group]
            columns = [pa.array([name] * len(terms), pa.string()) for name in group]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(terms, pa.binary()), pa.array(found.values(), pa.int64()), pa.array([docs[t] for t in terms], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

    for batch in (part for whole in batches for part in slices(whole)):
        texts = batch.column(2).cast(pa.binary()).to_pylist()
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            found, distinct = counts[lang, source], set()
            found[b""] += 0
            for part in _parts((text or b"").translate(_TERM_BYTES)):
                words = part.split()
                found.update(words)
                distinct.update(words)
            holding[lang, source].update(distinct)
        if sum(map(len, counts.values())) > KNOWN_TERMS:
            yield from rows()
            counts.clear()
            holding.clear()
    yield from rows()


def term_counts(docs: DataFrame, lang_column: str, source_column: str, text_column: str, least_documents: int) -> DataFrame:
    """One row per ``lang`` and kept ``term``: its ``total`` and its count ``n`` in each ``source`` that holds it.

    A row with an empty term lists all sources of the language.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))])
    found = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    # By source first: a frequent term has a row from every task.
    by_source = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                                  F.collect_list(F.struct("source", "n")).alias("sources"))
    return (terms.where((F.col("docs") >= least_documents) | (F.length("term") == 0))
            .select("lang", F.col("term").cast("string").alias("term"), "total", "sources"))


def _share(n: Column, all_terms: Column, kept: Column) -> Column:
    """The smoothed share of a term with ``n`` of ``all_terms`` occurrences, if ``kept`` terms count; exact at any size."""
    above = (n.cast("decimal(20,0)") + 2) * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", above, all_terms.cast("decimal(20,0)") + 2 * kept.cast("decimal(17,0)")) + 1


def _divergence(p, q):
    """What a term adds: the squared difference of two shares over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


class LanguagePairs:
    """Sums the divergences between all sources of a language, block of terms by block."""

    def __init__(self, sizes: list[int], kept: int):
        """``sizes``: each source's occurrences of kept terms; ``kept``: the number of these terms."""
        self.below = [size + 2 * kept for size in sizes]
        self.sums = np.zeros((len(sizes), len(sizes)), np.int64)

    def add(self, counts: np.ndarray) -> None:
        """``counts`` has a row for each term and a column for each source."""
        owner, price, place = [], [], np.empty(counts.shape, np.int64)
        for source, column in enumerate(counts.T):
            levels, of = np.unique(column, return_inverse=True)
            place[:, source] = len(owner) + of
            owner += [source] * len(levels)
            price += [1 + UNIT * (level + 2) // self.below[source] for level in levels.tolist()]
        owner, price = np.array(owner), np.array(price, np.int64)
        has = np.zeros((len(counts), len(owner)), np.float32)
        has[np.arange(len(counts))[:, None], place] = 1
        starts = range(0, len(owner), BLOCK_LEVELS)
        for a, b in ((a, b) for a in starts for b in starts):
            joint = has[:, a:a + BLOCK_LEVELS].T @ has[:, b:b + BLOCK_LEVELS]  # whole numbers up to BLOCK_TERMS: exact
            left, right = np.nonzero(joint)
            terms = joint[left, right].astype(np.int64)
            left, right = left + a, right + b
            np.add.at(self.sums, (owner[left], owner[right]), terms * _divergence(price[left], price[right]))


def _compare(groups: Broadcast):
    """Sum the divergences of all pairs of sources over a partition's terms."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, LanguagePairs] = {}
        at: dict[str, dict[str, int]] = {}
        for batch in (whole.slice(k, BLOCK_TERMS) for whole in batches for k in range(0, len(whole), BLOCK_TERMS)):
            by_lang = defaultdict(list)
            for lang, term, sources in zip(*(batch.column(name).to_pylist() for name in ("lang", "term", "sources"))):
                by_lang[lang].append((term, sources))
            for lang, rows in by_lang.items():
                if lang not in pairs:
                    kept, sizes = groups.value[lang]
                    pairs[lang] = LanguagePairs(list(sizes.values()), kept)
                    at[lang] = {source: k for k, source in enumerate(sizes)}
                rows = [sources for term, sources in rows if term]
                counts = np.zeros((len(rows), len(at[lang])), np.int64)
                for row, sources in enumerate(rows):
                    for x in sources:
                        counts[row, at[lang][x["source"]]] = x["n"]
                pairs[lang].add(counts)
        for lang, found in pairs.items():
            names, size = list(at[lang]), len(at[lang])
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size**2, pa.string()), pa.array([a for a in names for _ in names], pa.string()),
                 pa.array(names * size, pa.string()), pa.array(found.sums.ravel())], names=["lang", "source", "item", "value"])
    return compare


def source_divergence(docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text",
                      least_documents: int = LEAST_DOCUMENTS, best_terms: int = BEST_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source.

    Terms are runs of ASCII letters and non-ASCII characters, A-Z lower-cased, that
    ``least_documents`` of a language hold.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``:

    * part ``pair``: ``item`` is another source of the language, ``value`` their divergence;
    * part ``term``: ``item`` is one of the ``best_terms`` terms that add most to the
      divergence of the source from its whole language, among those it uses more.

    The greatest value ranks first; equal ones go by ``item``.  A null text, language or
    source is an empty one.  Sources without terms have pairs too, with shares as if each
    term occurred twice.  Repeated rows count each.

    Every task holds one number for each source, and one for each pair of sources, which
    is also the size of the result.  Term counts are stored in the checkpoint folder.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    terms = term_counts(docs, lang_column, source_column, text_column, least_documents).checkpoint()
    held = terms.select("lang", "term", "total", F.explode("sources").alias("held")).select("lang", "term", "total", "held.*")
    kept = {row.lang: row.n for row in terms.groupBy("lang").agg((F.count("*") - 1).alias("n")).collect()}
    sizes: dict[str, dict[str, int]] = {lang: {} for lang in kept}
    for row in held.groupBy("lang", "source").agg(F.sum("n").alias("n")).orderBy("lang", "source").collect():
        sizes[row.lang][row.source] = row.n
    groups = spark.sparkContext.broadcast({lang: (kept[lang], sizes[lang]) for lang in kept})

    # Sorted by total, the terms of a block have few levels.
    pairs = (terms.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total")
             .mapInArrow(_compare(groups), "lang string, source string, item string, value long")
             .where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    table = spark.createDataFrame([(lang, source, n, sum(of.values()), kept[lang]) for lang, of in sizes.items() for source, n in of.items()],
                                  "lang string, source string, source_size long, lang_size long, kept long")
    p, q = _share(F.col("n"), F.col("source_size"), F.col("kept")), _share(F.col("total"), F.col("lang_size"), F.col("kept"))
    marks = (held.where("n > 0").join(F.broadcast(table), ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div (p + q) AS value"))

    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int").alias("rank"))
    return ranked(pairs, "pair").union(ranked(marks, "term").where(F.col("rank") <= best_terms))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence audit of all documents."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
