"""SimHash groups against a comparison of every pair."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from careday.llm import simhash
from careday.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=4):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in prints}


def documents():
    """Made-up word salads with exact copies, light edits, empty and missing texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 60, 300]))) for _ in range(40)]
    texts = [None, "", " \n ", "ÀB c", "àB C", *base, *base[:10]]
    for text in base[:25]:
        changed = text.split(" ")
        changed[-1] = "edited"
        texts.append(" ".join(changed).upper())
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark):
    rows = documents()
    frame = spark.createDataFrame([(i, t, t) for i, t in rows], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(frame).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    assert {i: (p % 2**64, c) for i, (p, c) in got.items()} == {i: (prints[i], groups[i]) for i, _ in rows}


def test_null_ids_are_grouped_like_others(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (None, "v w x y z"), (7, "v w x y z"), (3, "v w x y z")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(None, None): 2, (None, 3): 1, (7, 3): 1, (3, 3): 1}


@pytest.mark.parametrize("tile,small", [(4096, 48), (16, 4)])
def test_dense_and_tiled_runs_lose_no_link(spark, tile, small):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 12).tolist()
    values = set(rng.integers(0, 2**63, 100).tolist())
    for k in range(600):
        value = centres[k % 12 if k % 3 else 0]
        for bit in rng.integers(0, 63, rng.integers(0, 7)).tolist():
            value ^= 1 << bit
        values.add(value)
    prints = dict(enumerate(sorted(values)))
    nodes = spark.createDataFrame([(v, i) for i, v in prints.items()], "fingerprint long, id long")
    found = connected_components(simhash.similar_fingerprints(nodes, tile=tile, small=small))
    got = {r.node: r.component for r in found.collect()}
    want = plain_groups(prints)
    assert {i: got.get(i, i) for i in prints} == want
    assert max(Counter(want.values()).values()) > 20


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 260)] + [(7, 7), (300, None), (301, 300)]
    found = connected_components(spark.createDataFrame(links, "x long, y long"))
    assert {r.node: r.component for r in found.collect()} == {
        **{i: 0 for i in range(1, 61)}, **{i: 200 for i in range(201, 260)}, 301: 300}


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(frame).collect() == []
