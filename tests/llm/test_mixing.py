"""The mix against targets worked out step by step, and seats against the plain highest-quotient method."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from careday.llm.mixing import BLOCK_WORDS, apportion, mix, source_mix, word_count


def targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    """Divide by weight, stop sources at their limit, divide the rest again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: weights[k % 3] for k, name in enumerate(names)}
    full, left = {}, sum(sizes.values()) * share
    while True:
        open_ = [n for n in names if n not in full]
        shares = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
        over = [n for n in open_ if shares[n] > most * sizes[n]]
        if not over:
            return full | shares
        full |= {n: most * sizes[n] for n in over}
        left -= sum(most * sizes[n] for n in over)


def check(rows, texts: dict) -> None:
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    wanted = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for source, size in sizes.items():
        assert abs(taken[source] - wanted[source]) <= 2 * BLOCK_WORDS, source


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_given_documents_meet_their_targets(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    check(source_mix(spark, f"{data_root}/{folder}").collect(), {r.doc_id: r.text for r in docs.collect()})


def test_odd_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "a", " a\x0bb ", "é\xa0f", *["w " * rng.randrange(900) for _ in range(200)], "long " * 50_000]
    rows = [(i, t, rng.choice(["b", "a", "é", "", None, "hot", "hot", "hot"]), "clash", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string, place int").write.parquet(f"{tmp_path}/documents.parquet")
    first = source_mix(spark, str(tmp_path)).collect()
    check(first, dict(enumerate(texts)))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").repartition(7)
    again = mix(docs).select("doc_id", "passages").collect()
    assert {r.doc_id: sum(p.words * p.times for p in r.passages) for r in again} == {r.doc_id: r.taken for r in first}


def test_passages_lie_in_their_document_and_other_seeds_differ(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = mix(docs).collect()
    for r in rows:
        ends = [0]
        for p in r.passages:
            assert p.first >= ends[-1] and p.words > 0 and p.times in (1, 2)
            ends.append(p.first + p.words)
        assert ends[-1] <= r.size
    assert sorted(rows) != sorted(mix(docs, seed=1).collect())


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, source string"
    rows = [(1, "a b c", "x")] * 40 + [(None, "d e", None)] * 40
    found = mix(spark.createDataFrame(rows, schema), block_words=4).collect()
    assert Counter((r.doc_id, r.size) for r in found) == {(1, 3): 40, (None, 2): 40}
    assert mix(spark.createDataFrame([], schema)).collect() == []
    nothing = mix(spark.createDataFrame([(1, None, None)], schema)).first()
    assert (nothing.size, nothing.target, nothing.passages) == (0, 0.0, [])


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(2)
    rows = [(group, party, rng.choice([0.0, 3.0, rng.random() * 10 ** rng.randrange(5)])) for group in range(12) for party in range(1 + group)]
    seats = {group: rng.randrange(400) for group in range(12)}
    votes = defaultdict(dict)
    for group, party, claim in rows:
        votes[group][party] = claim
    table = spark.createDataFrame([(*r, seats[r[0]]) for r in rows], "g int, p int, claim double, s int")
    got = {(r.g, r.p): r.quota for r in apportion(table, "claim", F.col("s"), ["g"], ["p"]).collect()}
    for group, claims in votes.items():
        won = dict.fromkeys(claims, 0)
        for _ in range(seats[group] if sum(claims.values()) else 0):
            best = min((p for p in claims if claims[p]), key=lambda p: (-claims[p] / (2 * won[p] + 1), p))
            won[best] += 1
        assert won == {p: got[group, p] for p in claims}


def test_words_are_counted_without_python_workers(spark):
    rows = [("",), (" ",), ("a",), (" a  b\r\n",), ("a\xa0b",), (None,)]
    counts = spark.createDataFrame(rows, "t string").select(word_count(F.col("t")).alias("n"))
    assert [r.n for r in counts.collect()] == [0, 0, 1, 2, 1, 0]
    assert "Python" not in mix(spark.createDataFrame([(1, "a", "b")], "doc_id long, text string, source string"))._jdf.queryExecution().toString()
