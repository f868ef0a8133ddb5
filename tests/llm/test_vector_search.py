"""Exact search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from payprep.llm import vector_search
from payprep.llm.vector_search import top_products


def _plain(rows, k):
    whole = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 10 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("passes", [1, 4])
@pytest.mark.parametrize("spread", [0.0, 2.0])
def test_equals_all_products(spark, monkeypatch, passes, spread):
    rng = np.random.default_rng(8)
    data = rng.normal(0, 0.3, (700, 6)) * np.exp(spread * rng.normal(0, 1, (700, 1)))
    data[100:160] = data[100]  # equal vectors, and so equal scores
    data[200] = 0
    data[:400, 0] += 2
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(710, None), (720, []), (730, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (740, [float("nan")] * 6), (750, [float("inf")] * 6), (None, [9.0] * 6)]
    monkeypatch.setattr(vector_search, "BUCKET", 50)
    monkeypatch.setattr(vector_search, "PASS_NUMBERS", 450 // passes)
    table = spark.createDataFrame([(*r, "kept out") for r in rows], "vec_id long, embedding array<double>, score string")
    found = sorted(map(tuple, top_products(table, F.col("vec_id") % 10 == 0, k=7).collect()))
    assert found == _plain(rows, 7)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 512 * 1024 + 512 * 2048)]
    assert top_products(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_short_candidates_cost_no_products():
    best, query = vector_search._Best(1, 1), (np.array([0]), np.array([[1.0, 0.0]]))
    assert vector_search.search_bucket(best, np.array([1]), np.array([[10.0, 99.0]]), *query) == 1
    shorter = np.array([[12.0, 48.0], [5.0, 0.0], [0.0, 5.0], [3.0, 4.0]])
    assert vector_search.search_bucket(best, np.arange(2, 6), shorter, *query) == 1  # only one is as long as the best score
    assert (best.ids[0].tolist(), best.scores[0].tolist()) == ([2], [12])
