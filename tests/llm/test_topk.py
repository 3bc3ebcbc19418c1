"""Exact top-k search against scoring every pair."""

import math
import random

import pytest

from cardlens.llm import topk


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 9, "x") for i, v in rows], "vec_id bigint, embedding array<float>, score int, slice string")


def brute(rows, asked, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if asked(q):
            ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(ranked[:k], 1)}
    return out


def found(spark, rows, k=5, step=5):
    table = topk.integer_vectors(vectors(spark, rows))
    return [tuple(r) for r in topk.exact_top_k(table, table.where(f"vec_id % {step} = 0"), k).collect()]


def test_matches_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    dice = random.Random(3)
    rows = [(i, [dice.randrange(-64, 64) / 64 for _ in range(6)]) for i in range(250)]
    rows += [(i, rows[5][1]) for i in range(300, 380)]  # many equal vectors: ties decided by id
    rows += [(400, None), (405, [0.5, None] * 3), (410, [float("nan")] * 6), (415, [float("inf")] * 6), (420, [0.0] * 6), (None, [1.0] * 6)]
    result = found(spark, rows)
    assert len(result) == len(set(result))
    assert set(result) == brute(rows, lambda q: q % 5 == 0, 5)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_fewer_candidates_than_asked(spark, n):
    rows = [(5 * i, [0.25 * i, -1.0]) for i in range(n)]
    assert set(found(spark, rows)) == brute(rows, lambda q: True, 5)


def test_vectors_too_long_for_exact_scores_are_refused(spark):
    with pytest.raises(ValueError):
        found(spark, [(0, [1e9]), (1, [1e9])])
