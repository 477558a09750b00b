"""Ranked lexical search without an index: the documents that best match each of a set of items.

All terms of the items form one automaton (Aho and Corasick, 1975) that every task
holds.  A single pass over a text finds every occurrence of every term; spaces on both
sides of each pattern keep it from matching inside a longer word.  Two passes over the
documents suffice: the first counts in how many documents each term occurs, the second
scores and keeps the best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careday.llm.arrow import texts_of
from careday.session import checkpoint_root

#: Documents returned for each item.
BEST = 10
#: Characters of item text in one automaton; more items are searched for one block after another.
BLOCK_CHARS = 1_000_000
#: Scores held at once, documents times items.
SCORES = 2_000_000
#: The best documents of an item are merged in so many parts first.
MERGE_PARTS = 64

_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


class ItemTerms:
    """The terms of some items as an automaton, and which items hold each term."""

    def __init__(self, texts: list[bytes]):
        from ahocorasick import Automaton

        numbers: dict[bytes, int] = {}
        held = Counter((numbers.setdefault(term, len(numbers)), item)
                       for item, text in enumerate(texts) for term in text.translate(_TERM_BYTES).split())
        pairs = np.array([(*pair, repeats) for pair, repeats in sorted(held.items())], np.int64).reshape(-1, 3)
        #: Items of term t: ``items[first[t]:first[t + 1]]``, which hold it ``repeats`` times.
        self.first = np.searchsorted(pairs[:, 0], np.arange(len(numbers) + 1))
        self.items, self.repeats = pairs[:, 1], pairs[:, 2]
        self.size, self.n_items = len(numbers), len(texts)
        self.automaton = Automaton()
        for term, number in numbers.items():  # one character for each byte, so that no text has to be decoded
            self.automaton.add_word(f" {term.decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, dict[int, int]]:
        """The number of terms in a text, and how often each term of an item occurs."""
        clean = b" %b " % text.translate(_TERM_BYTES)
        filled = np.frombuffer(clean, np.uint8) != 32
        total = int(np.count_nonzero(filled[1:] > filled[:-1]))
        return total, Counter(map(itemgetter(1), self.automaton.iter(clean.decode("latin-1")))) if self.size else {}


def _blocks(items: DataFrame, item_column: str, text_column: str, block_chars: int) -> Iterator[list]:
    """The items with their whole text, in lists of about ``block_chars`` characters by their measured size."""
    texts = (items.select(F.col(item_column).alias("item"), F.col(text_column).cast("string").alias("text")).dropna()
             .groupBy("item").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, -(-chars // block_chars))
    for number in range(count):
        yield [(row.item, row.text.encode()) for row in texts.where(F.pmod(F.xxhash64("item"), F.lit(count)) == number).collect()]


def _count_documents(block: Broadcast):
    """For each term the documents that hold it; as term -1 all documents with terms, as -2 all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ItemTerms([text for _, text in block.value])
        seen: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch.column(0)):
                total, found = terms.count(text or b"")
                if total:
                    seen.update(found.keys())
                    seen.update({-1: 1, -2: total})
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.int32()), pa.array(seen.values(), pa.int64())], names=["term", "n"])
    return count


class BestDocuments:
    """The best documents of each item so far: by score, then by id, null ids last."""

    def __init__(self, n_items: int, best: int):
        self.best = best
        self.found: list[list[tuple]] = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, np.int64)

    def add(self, ids: list, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        least = self.least
        if len(ids) > self.best:
            least = np.maximum(least, np.partition(scores, len(ids) - self.best, axis=0)[len(ids) - self.best])
        changed = set()
        for row, item in np.argwhere(scores >= least).tolist():
            self.found[item].append((-int(scores[row, item]), ids[row] is None, ids[row]))
            changed.add(item)
        for item in changed:
            self.found[item] = sorted(self.found[item], key=lambda x: x[:2] if x[1] else x)[:self.best]
            if len(self.found[item]) == self.best:
                self.least[item] = -self.found[item][-1][0]


def _score(block: Broadcast, weights: Broadcast, documents: int, all_terms: int, best: int, kinds: list[pa.DataType]):
    """Score a partition's documents and return its best for each item."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight = ItemTerms([text for _, text in block.value]), weights.value
        top, at_once = BestDocuments(terms.n_items, best), max(1, SCORES // max(1, terms.n_items))
        for batch in (whole.slice(at, at_once) for whole in batches for at in range(0, len(whole), at_once)):
            scores = np.zeros((len(batch), terms.n_items), np.int64)
            for row, text in enumerate(texts_of(batch.column(1))):
                total, found = terms.count(text or b"")
                if found:
                    long = 25 + 75 * total * documents // all_terms
                    term, tf = np.array([*found.items()], np.int64).T
                    value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * long))
                    first, sizes = terms.first[term], terms.first[term + 1] - terms.first[term]
                    # The places in ``items`` of all items that hold one of these terms.
                    place = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                    np.add.at(scores[row], terms.items[place], np.repeat(value, sizes) * terms.repeats[place])
            top.add(batch.column(0).to_pylist(), scores)
        rows = [(block.value[item][0], doc, -score) for item, found in enumerate(top.found) for score, _, doc in found]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["item", "doc", "score"])
    return score


def best_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", best: int = BEST,
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each item's ``best`` documents: the item's id, ``rank`` (from 1), the document's id and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.
    A score is the sum of the weights of the item's terms, repeats included: rare terms
    weigh more, and occurrences count less the more there are and the longer the
    document is (BM25 in whole numbers).  Only scores above 0 are returned; equal scores
    rank by ascending id, null ids last.

    Null and empty texts match nothing.  Every document row counts, also with a repeated
    id.  Item rows with the same id form one item; those without id or text are ignored.
    The driver and the tasks hold the items of one block (``block_chars``) at a time,
    and each block's results are stored in the checkpoint folder.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    spark = docs.sparkSession
    checkpoint_root(spark)
    kinds = {"item": items.schema[item_column].dataType, "doc": docs.schema[id_column].dataType}
    schema = ", ".join(f"{name} {kind.simpleString()}" for name, kind in kinds.items()) + ", score long"
    arrow = [*map(to_arrow_type, kinds.values()), pa.int64()]
    text = F.col(text_column).cast("string").alias("text")
    order = [F.desc("score"), F.col("doc").isNull(), F.col("doc")]
    part = F.pmod(F.xxhash64("doc"), F.lit(MERGE_PARTS))
    results = []
    for held in _blocks(items, item_column, item_text_column, block_chars):
        block = spark.sparkContext.broadcast(held)
        seen = dict(docs.select(text).mapInArrow(_count_documents(block), "term int, n long")
                    .groupBy("term").agg(F.sum("n")).collect())
        documents = seen.get(-1, 0)
        weights = np.zeros(max(seen, default=-1) + 1, np.int64)
        for term, n in seen.items():
            if term >= 0:
                weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
        shared = spark.sparkContext.broadcast(weights)
        found = docs.select(F.col(id_column).alias("id"), text).mapInArrow(
            _score(block, shared, documents, seen.get(-2, 1), best, arrow), schema)
        # First the best of each part, so that no task reads what all tasks found for an item.
        for window in (Window.partitionBy("item", part), Window.partitionBy("item")):
            found = found.withColumn("rank", F.row_number().over(window.orderBy(*order))).where(F.col("rank") <= best)
        results.append(found.select(F.col("item").alias(item_column), F.col("rank").cast("int").alias("rank"),
                                    F.col("doc").alias(id_column), "score").checkpoint())
        block.destroy()
        shared.destroy()
    return reduce(DataFrame.union, results)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return best_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
