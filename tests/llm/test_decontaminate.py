"""Benchmark hits against a search of every window, and the removal of passages."""

import hashlib
import random
import re

import pytest

from careday.llm import decontaminate as module

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, window=10):
    have, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(have) - size + 1):
            if tuple(have[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(have), sorted(hit), sorted(found)


def corpus():
    """Made-up texts; some hold whole, cut, re-cased or repeated benchmark passages."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choices([f"wörd{i}" for i in range(60)] + ["a", "B", "1"], k=n))
    items = [(i, say(rng.choice([10, 11, 25]))) for i in range(12)] + [(20, "Unique short-item"), (21, None), (22, "!!"), (3, say(15)), (None, say(12))]
    docs = [None, "", "...", "only unique, SHORT item here", items[0][1], items[1][1].upper()]
    for _ in range(40):
        passage = words(rng.choice(items[:12])[1])
        cut = passage[rng.randrange(3):][: rng.choice([8, 10, 30])]
        docs.append(f"{say(30)}. {', '.join(cut)}! {say(5)}\n{' '.join(cut)} {say(20)}")
    return list(enumerate(docs)), items


@pytest.mark.parametrize("pass_chars", [module.PASS_CHARS, 300])
def test_hits_equal_a_search_of_every_window(spark, pass_chars):
    docs, items = corpus()
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.words, r.items) for r in module.contamination(frame, bench, pass_chars=pass_chars).collect()}
    want = {i: plain_hits(t, [x for x in items if x[0] is not None]) for i, t in docs}
    assert got == want
    assert sum(bool(hit) for _, hit, _ in want.values()) > 10


@pytest.mark.parametrize("pass_chars", [module.PASS_CHARS, 300])
def test_passages_are_cut_and_the_rest_stays(spark, pass_chars):
    docs, items = corpus()
    items = [x for x in items if x[0] is not None]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, kept string")
    cleaned = module.decontaminate(frame, spark.createDataFrame(items, "item_id long, text string"), pass_chars=pass_chars)
    assert cleaned.columns == frame.columns
    got = {r.doc_id: r.text for r in cleaned.collect()}
    for i, text in docs:
        total, hit, _ = plain_hits(text, items)
        if not hit:
            assert got[i] == text
        elif len(hit) >= total / 2:
            assert i not in got
        elif i in got:
            assert not plain_hits(got[i], items)[1]
            kept = [w for k, w in enumerate(words(text)) if k not in hit]
            assert len(words(got[i])) <= len(kept) and set(words(got[i])) <= set(kept)


def test_one_pass_and_many_give_equal_results(spark):
    rng = random.Random(9)
    docs, items = corpus()
    passages = [" ".join(words(text)) for item, text in items if item is not None and len(words(text)) > 9]
    filler = lambda n: " ".join(rng.choices(["so", "it", "goes"], k=n))
    # Texts of which several items make up more than half only together; repeated rows, ids and null ids.
    mixed = [(100 + k, f"{filler(k)} {a} {filler(4)} {b} {filler(k)}") for k, (a, b) in enumerate(zip(passages * 2, passages[1:] * 2))]
    # The cut joins two halves to another window.
    half = words(passages[0])
    mixed.append((300, f"{filler(40)} {' '.join(half[:5])} {passages[1]} {' '.join(half[5:])} {filler(40)}"))
    rows = [*docs, *mixed, *mixed[:3], (100, "another text"), (None, mixed[0][1]), (None, "clean"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for function in (module.contamination, module.decontaminate):
        once, often = (sorted(map(str, function(frame, bench, pass_chars=n).collect())) for n in (10**6, 150))
        assert once == often and len(once) > len(docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in module.contamination(docs, none).collect()] == [(1, 2, [], [])]
    assert module.contamination(docs.limit(0), none).collect() == []
    assert module.decontaminate(docs, none).collect() == docs.collect()


def test_digest_of_given_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    rows = {r.doc_id: r for r in module.benchmark_hits(spark, folder).collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(docs)
    for doc, text in docs:
        total, hit, found = plain_hits(text, items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert tuple(rows[doc]) == (doc, total, len(hit), len(found), digest, bool(hit))
