"""The audit of sources against sums over every term."""

import random
import re
from collections import Counter, defaultdict

from careday.llm import divergence
from careday.llm.divergence import source_audit, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(docs: list[tuple], least: int = 10) -> set[tuple]:
    counts, holding = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for lang, source, text in docs:
        found = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or ""][source or ""].update(found)
        holding[lang or ""].update(set(found))
    rows = set()
    for lang, groups in counts.items():
        kept = sorted(t for t, n in holding[lang].items() if n >= least)

        def shares(found):
            below = sum(found[t] for t in kept) + 2 * len(kept)
            return [1 + 10**9 * (found[t] + 2) // below for t in kept]

        price = lambda p, q: (p - q) ** 2 // (p + q)
        own, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(map(price, p, q)), other.encode()) for other, q in own.items() if other != source]
            marks = [(-price(a, b), t.encode()) for t, a, b in zip(kept, p, whole) if groups[source][t] and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:10])):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "source", "text").collect()
    found = source_audit(spark, sf001)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == audited(docs) and len(set(rows)) == len(rows)


def test_odd_rows_in_small_blocks(spark, monkeypatch):
    rng = random.Random(6)
    words = ["the", "The", "ÉTÉ", "été", "日本", "x_y", "a1b", "rare", "𝒳", "～", "1"]
    rows = [(rng.choice(["en", "", None, "fr"]), rng.choice(["s", "S", None, "", "hot", "hot"]),
             " ".join(rng.choices(words, k=rng.randrange(12))), "clash") for _ in range(300)]
    rows += [("en", "only blanks", " ", ""), ("de", "a", None, ""), ("de", "b", "few", ""), ("en", "hot", "the rare " * 200_000, "")]
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    monkeypatch.setattr(divergence, "BLOCK_LEVELS", 4)
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term string").repartition(5)
    assert {tuple(r) for r in source_divergence(docs).collect()} == audited([r[:3] for r in rows])


def test_counts_beyond_64_bits_of_product_are_priced_exactly():
    pairs = divergence.LanguagePairs([3 * 10**12, 10**12], 2)
    import numpy as np
    pairs.add(np.array([[2 * 10**12, 10**12], [10**12, 0]]))
    p = [[1 + 10**9 * (n + 2) // (total + 4) for n in column] for column, total in (((2 * 10**12, 10**12), 3 * 10**12), ((10**12, 0), 10**12))]
    assert pairs.sums[0, 1] == pairs.sums[1, 0] == sum((a - b) ** 2 // (a + b) for a, b in zip(*p))


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
