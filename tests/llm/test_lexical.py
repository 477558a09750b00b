"""Ranked search against a plain count of every term in every document."""

import math
import random
import re
from collections import Counter

from careday.llm.lexical import best_documents, benchmark_matches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], items: dict, best: int = 10) -> list[tuple]:
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    filled = [c for _, c in counts if c]
    n, total = len(filled), sum(map(Counter.total, filled))
    df = Counter(t for c in filled for t in c)
    rows = []
    for item, text in items.items():
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n // total if c else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            if score:
                scores.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if unnamed else doc, -score) for rank, (score, unnamed, doc) in enumerate(sorted(scores)[:best], 1)]
    return rows


def test_given_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = dict(map(tuple, spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()))
    found = benchmark_matches(spark, sf0001)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items))


def test_odd_rows_and_many_blocks(spark):
    rng = random.Random(5)
    words = ["the", "The", "tHe.", "a1", "1", "ÉTÉ", "été", "日本", "x_y", "a-b", "rare", "@", "\x00"]
    text = lambda: rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.randrange(30)))
    docs = [(i, text()) for i in range(150)] + [(150 + i, "the rare a1") for i in range(40)]
    docs += [(None, "the rare"), (None, "the rare"), (7, "rare"), (900, None), (901, ""), (902, "the rare " * 40_000)]
    items = {i: text() for i in range(15)} | {50: "", 51: "unseen", 52: "rare rare the", 53: "RARE"}
    rows = [(*item, "clash") for item in items.items()] + [(None, "rare", ""), (60, None, "")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string").repartition(6)
    benchmark = spark.createDataFrame(rows, "item_id long, text string, score string")
    wanted = sorted(map(str, ranked(docs, items)))
    for size in (1_000_000, 60):
        assert sorted(str(tuple(r)) for r in best_documents(table, benchmark, block_chars=size).collect()) == wanted


def test_rows_of_one_item_count_together(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "c")], "doc_id long, text string")
    item = lambda *texts: spark.createDataFrame([("x", t) for t in texts], "item_id string, text string")
    assert best_documents(docs, item("a", "b")).collect() == best_documents(docs, item("a b")).collect()


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert best_documents(none, items).collect() == best_documents(docs, items.limit(0)).collect() == []
