"""Benchmark decontamination: find and remove passages of test items in a corpus.

The windows of the benchmark, runs of ``window`` consecutive words, form a hash
set that every task holds.  Documents are scanned window by window; a hit in the
hash set is verified word by word.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from careday.llm.arrow import map_texts, texts_of
from careday.session import checkpoint_root

WINDOW = 10
#: Characters of benchmark text whose windows a task holds at once, in about 150 MB; a
#: larger benchmark is scanned for in several passes.
PASS_CHARS = 2_000_000
#: A document with at least this share of hit words is dropped, not cut.
DROP_SHARE = 0.5

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(_WORD_BYTES).split()


class WindowIndex:
    """The windows of some benchmark items, by rolling hash and word for word."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, set[int]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            size = min(window, len(words))
            ids = np.array(words, np.uint64)
            for at, value in enumerate(self._hashes(ids, size) if size else ()):
                hashes[size].add(int(value))
                self.items[ids[at:at + size].tobytes()].add(item)
        #: For each window size, its hashes and a table of their upper bits that sorts out most misses.
        self.sizes = {}
        for size, found in hashes.items():
            values = np.array(sorted(found), np.uint64)
            shift = np.uint64(64 - max(16, math.ceil(math.log2(len(values))) + 5))
            marks = np.zeros(1 << int(np.uint64(64) - shift), bool)
            marks[values >> shift] = True
            self.sizes[size] = values, shift, marks

    @staticmethod
    def _hashes(ids: np.ndarray, size: int) -> np.ndarray:
        value = ids[: len(ids) - size + 1] * _FACTOR
        for k in range(1, size):
            value = (value + ids[k: len(ids) - size + 1 + k]) * _FACTOR
        return value

    def scan(self, text: bytes) -> tuple[int, list[int], list[str]]:
        """The number of words, the positions of hit words, and the items that occur."""
        words = words_of(text)
        ids = np.fromiter((self.numbers.get(w, 0) for w in words), np.uint64, len(words))
        hit, items = None, set()
        for size, (values, shift, marks) in self.sizes.items():
            if size > len(ids):
                continue
            hashes = self._hashes(ids, size)
            for at in np.flatnonzero(marks[hashes >> shift]).tolist():
                place = np.searchsorted(values, hashes[at])
                if place < len(values) and values[place] == hashes[at]:
                    found = self.items.get(ids[at:at + size].tobytes())
                    if found:
                        items |= found
                        hit = np.zeros(len(ids), bool) if hit is None else hit
                        hit[at:at + size] = True
        return len(words), [] if hit is None else np.flatnonzero(hit).tolist(), sorted(items)


def _parts(benchmark: DataFrame, item_column: str, item_text_column: str, pass_chars: int) -> list[DataFrame]:
    """The benchmark's items (id as text, text) in parts of about ``pass_chars`` characters by its measured size."""
    items = (benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
             .dropna())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, -(-chars // pass_chars))
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == number) for number in range(count)]


def _share(part: DataFrame) -> Broadcast:
    return part.sparkSession.sparkContext.broadcast([(row.item, row.text.encode()) for row in part.toLocalIterator()])


def _scan(docs: DataFrame, id_column: str, text_column: str, items: Broadcast | None, window: int) -> DataFrame:
    results = StructType([StructField("n_words", LongType()), StructField("words", ArrayType(LongType())),
                          StructField("items", ArrayType(StringType()))])
    return map_texts(docs, id_column, text_column, results, lambda: WindowIndex(items.value if items else [], window).scan)


def _with_key(docs: DataFrame, id_column: str | None, text_column: str) -> tuple[DataFrame, str]:
    """The documents with a key for their text and id; equal rows share it, and so do their findings."""
    key, text = "_".join(["key", *docs.columns]), F.col(f"`{text_column}`")  # no column has this name
    own = [F.col(f"`{id_column}`").alias("id")] if id_column else []
    return docs.withColumn(key, F.struct(*own, F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))), key


def _hits_of_all(keyed: DataFrame, key: str, text_column: str, parts: list[DataFrame], window: int) -> DataFrame:
    """What all parts of the benchmark find together, one row per key that is hit.

    One part is held at a time; its findings are stored before the next is loaded."""
    checkpoint_root(keyed.sparkSession)
    found = []
    for part in parts:
        items = _share(part)
        found.append(_scan(keyed, key, text_column, items, window).where(F.size("words") > 0).checkpoint())
        items.destroy()
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name) for name in ("words", "items")]
    return reduce(DataFrame.union, found).groupBy(key).agg(F.max("n_words").alias("n_words"), *merged)


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
                  pass_chars: int = PASS_CHARS) -> DataFrame:
    """Each document's ``n_words``, hit ``words`` (positions from 0) and ``items`` (ids as text, sorted).

    A word is hit if it lies inside any occurrence of a window.  An item with
    fewer words than a window, but not none, is one shorter window.  Null texts
    have no words; items without id or text are ignored.  The documents are
    scanned once for every ``pass_chars`` characters of the benchmark; the result
    does not depend on that number.
    """
    parts = _parts(benchmark, item_column, item_text_column, pass_chars)
    if len(parts) == 1:
        return _scan(docs, id_column, text_column, _share(parts[0]), window)
    keyed, key = _with_key(docs.select(F.col(id_column), F.col(text_column).cast("string")), id_column, text_column)
    hits = _hits_of_all(keyed, key, text_column, parts, window).select(key, F.col("words").alias("hit"), F.col("items").alias("of"))
    filled = [F.coalesce(new, old).alias(old) for new, old in (("hit", "words"), ("of", "items"))]
    return (_scan(keyed, key, text_column, None, window).join(hits, key, "left")
            .select(F.col(f"`{key}`.id").alias(id_column), "n_words", *filled))


def remove_words(text: bytes, positions: list[int]) -> bytes:
    """The text without the words at these positions and what stands between neighbours among them.

    A line break takes the place of each removed passage."""
    spans, wanted = [], set(positions)
    for at, word in enumerate(_WORD.finditer(text)):
        if at in wanted:
            if at - 1 in wanted:
                spans[-1][1] = word.end()
            else:
                spans.append([word.start(), word.end()])
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = end
    return b"\n".join([*kept, text[at:]])


def _cleaner(items: Broadcast, window: int, drop_share: float) -> Callable:
    """A column function that returns whether a text is kept, and the text without its hits."""
    index: list[WindowIndex] = []

    def clean(text: bytes | None) -> tuple[bool, bytes | None]:
        total, hit, _ = index[0].scan(text or b"")
        if hit and len(hit) >= drop_share * total:
            return False, None
        while hit:  # words that a cut brings together can form another window
            text = remove_words(text, hit)
            _, hit, _ = index[0].scan(text)
        return True, text

    def cleaned(texts: pa.Array) -> pa.Array:
        if not index:
            index.append(WindowIndex(items.value, window))
        rows = [clean(text) for text in texts_of(texts)]
        kept, left = (list(column) for column in zip(*rows, strict=True)) if rows else ([], [])
        return pa.StructArray.from_arrays([pa.array(kept, pa.bool_()), pa.array(left, pa.binary()).cast(pa.string())],
                                          ["kept", "text"])

    return F.arrow_udf(cleaned, "kept boolean, text string")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", window: int = WINDOW, drop_share: float = DROP_SHARE,
                  pass_chars: int = PASS_CHARS) -> DataFrame:
    """The documents without benchmark passages, all columns kept.

    Hit words are cut out of the text.  A document of which ``drop_share`` or
    more is hit is dropped.  Documents without a hit stay as they are, null and
    empty texts included.  The result does not depend on ``pass_chars``.
    """
    columns = [F.col(f"`{name}`") for name in docs.columns]
    parts = _parts(benchmark, item_column, item_text_column, pass_chars)
    if len(parts) > 1:
        return _decontaminate_in_passes(docs, text_column, parts, window, drop_share)
    verdict = "_".join(["cleaned", *docs.columns])  # no column has this name
    clean = _cleaner(_share(parts[0]), window, drop_share)
    return (docs.withColumn(verdict, clean(F.col(text_column))).where(F.col(f"`{verdict}`.kept"))
            .withColumn(text_column, F.col(f"`{verdict}`.text")).select(*columns))


@F.arrow_udf(StringType())
def _without_words(texts: pa.Array, positions: pa.Array) -> pa.Array:
    left = [remove_words(text, words) for text, words in zip(texts_of(texts), positions.to_pylist(), strict=True)]
    return pa.array(left, pa.binary()).cast(pa.string())


def _decontaminate_in_passes(docs: DataFrame, text_column: str, parts: list[DataFrame], window: int, drop_share: float) -> DataFrame:
    """Gather the hits of all parts, then drop or cut; cut texts are searched again, since a cut can join words to a window."""
    clean, left, columns = [], docs, [F.col(f"`{name}`") for name in docs.columns]
    while True:
        keyed, key = _with_key(left, None, text_column)
        found = "_".join(["found", *keyed.columns])
        hits = _hits_of_all(keyed, key, text_column, parts, window).select(key, F.struct("n_words", "words").alias(found)).checkpoint()
        clean.append(keyed.join(hits, key, "left_anti").select(*columns))
        if hits.isEmpty():
            return reduce(DataFrame.union, clean)
        words = F.col(f"`{found}`.words")
        hit = keyed.join(hits, key)
        if left is docs:
            hit = hit.where(F.size(words) < drop_share * F.col(f"`{found}`.n_words"))
        left = hit.withColumn(text_column, _without_words(F.col(f"`{text_column}`"), words)).select(*columns).checkpoint()


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stems from the benchmark, and a digest of the items found."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.size("words").cast("long")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
