"""Embedding links against the cosine of every pair."""

import math

import numpy as np
import pytest

from careday.llm.embeddings import candidates, encode, similar_vectors


def vectors():
    """Made-up vectors: clusters, chains, exact copies, and ones that must not link."""
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for centre in rng.normal(size=(12, 32)):
            for _ in range(rng.integers(1, 12)):
                rows.append(((centre + rng.normal(size=32) * rng.choice([0.0, 0.1, 0.14, 0.2])).tolist(), label))
    rows += [(rows[0][0], 0)] * 30 + [(rows[0][0], 1), ([x * 1e30 for x in rows[0][0]], 0), ([x * 1e-30 for x in rows[0][0]], 0)]
    rows += [(None, 0), ([], 0), ([0.0] * 32, 0), ([math.nan] * 32, 0), ([math.inf] + [1.0] * 31, 0), ([None] + [1.0] * 31, 0), (rows[0][0], None),
             ([1.0, 0.0], 0), ([1.0, 0.01], 0)]
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


@pytest.mark.parametrize("tile", [2048, 7])
def test_links_equal_all_pairs(spark, tile):
    rows = vectors()
    sound = [(i, np.array(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, a, la in sound:
        for j, b, lb in sound:
            if i < j and la == lb and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    group = {i: i for i in links}
    for _ in links:
        group = {i: min(group[j] for j in (i, *links[i])) for i in links}
    frame = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, id string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(frame, tile=tile).collect()}
    assert got == {i: (len(links[i]), group[i], group[i] == i) for i in links}


def test_null_ids_are_grouped_like_others(spark):
    rows = [(None, [1.0, 0.0], 0), (None, [1.0, 0.01], 0), (None, [0.0, 1.0], 0), (5, [0.01, 1.0], 0), (None, None, 0)]
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 1, None, True), (None, 1, None, True), (None, 1, 5, False), (5, 1, 5, True), (None, 0, None, True)]))


def test_codes_never_rule_out_a_link():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = a + rng.normal(size=a.shape) * 0.026
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    possible = candidates(*encode(a), b, 0.98)
    assert possible[a @ b.T >= 0.98].all() and (a @ b.T >= 0.98).sum() > 100
    assert possible.mean() < 0.02


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
