"""Hard negatives against a search through all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tejado.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, anchor_id string"


def plain(rows, k=5, low=80, high=100):
    """All results for rows (id, vector, label) whose id is divisible by 10."""
    out = []
    for a, va, la in rows:
        if a % 10:
            continue
        scores = sorted((-float(np.dot(va, v)), i, label) for i, v, label in rows if i != a)
        for p, pid, _ in [s for s in scores if s[2] == la][:k]:
            fits = [s for s in scores if s[2] != la and low * -p <= 100 * -s[0] <= high * -p][:k]
            out += [(a, pid, n + 1, nid, -p, -s) for n, (s, nid, _) in enumerate(fits)]
    return sorted(out)


def mined(df):
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("id") % 10 == 0).collect())


@pytest.fixture(scope="module")
def vectors():
    """Made-up whole-number vectors: close groups, copies, ties and zero vectors."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-60, 60, (12, 6))
    rows = [(i, (centres[i % 12] + rng.integers(-3, 4, 6) * (i % 5 > 0)).astype(float), int(rng.integers(0, 3))) for i in range(900)]
    rows += [(900 + i, np.zeros(6), i % 3) for i in range(30)]
    return rows


def test_equals_a_search_through_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 250)
    monkeypatch.setattr(hard_negatives, "LEAF", 10)
    odd = [(None, [1.0] * 6, 1), (2000, None, 1), (2010, [1.0] * 5 + [None], 1), (2020, [math.nan] * 6, 1), (2030, [math.inf] + [0.0] * 5, 1),
           (2040, [1.0] * 6, None), (10, vectors[10][1].tolist(), vectors[10][2])]
    df = spark.createDataFrame([(i, v.tolist(), la, "x") for i, v, la in vectors] + [(*r, None) for r in odd], SCHEMA)
    expected = plain(vectors)
    assert len(expected) > 300 and mined(df) == expected


def test_trees_skip_what_lies_outside(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 10)
    ids, v, labels = (np.array(x) for x in zip(*[(i, v, la) for i, v, la in vectors]))
    tree = hard_negatives.CoverTree.over(ids, labels, v)
    assert sorted(tree.ids) == sorted(ids) and tree.own.sum() == len(ids) and len(tree.first) > 12
    for node in range(len(tree.first)):
        rows = tree.vectors[tree.first[node]:tree.end[node]]
        q = v[:40]
        bottom, top = tree.bounds(np.array([node]), q, np.sqrt((q ** 2).sum(1)))
        scores = q @ rows.T
        assert (scores >= bottom - 1e-6).all() and (scores <= top + 1e-6).all()


def test_few_rows(spark):
    assert mined(spark.createDataFrame([], SCHEMA)) == []
    assert mined(spark.createDataFrame([(10, [1.0], 1, None), (11, [2.0], 2, None)], SCHEMA)) == []
    three = spark.createDataFrame([(10, [1.0], 1, None), (11, [10.0], 1, None), (12, [9.0], 2, None)], SCHEMA)
    assert mined(three) == [(10, 11, 1, 12, 10.0, 9.0)]
