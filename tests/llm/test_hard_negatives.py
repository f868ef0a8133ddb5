"""Hard negatives against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from payprep.llm import hard_negatives
from payprep.llm.hard_negatives import mine_hard_negatives, scan_columns

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score int"


def _plain(rows, positives, negatives):
    whole = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label in rows if None not in (i, label) and v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in (i for i in whole if i % 10 == 0):
        scored = sorted((-sum(x * y for x, y in zip(whole[a][1], v, strict=True)), i) for i, (_, v) in whole.items() if i != a)
        for s, p in [x for x in scored if whole[x[1]][0] == whole[a][0]][:positives]:
            fits = [(n, i) for n, i in scored if whole[i][0] != whole[a][0] and 30 * -s <= 100 * -n <= 90 * -s]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("numbers", [10_000, 150])
def test_equals_all_products(spark, monkeypatch, numbers):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.4, (4, 20))
    labels = rng.choice(4, 600, p=[0.6, 0.2, 0.15, 0.05])
    data = centres[labels] * rng.uniform(0.2, 1, (600, 1)) + rng.normal(0, 0.15, (600, 20))
    data[50:90] = data[50]  # equal vectors, and so equal scores
    rows = [(i, [float(x) for x in v], int((label + (i % 7 == 0)) % 4)) for i, (v, label) in enumerate(zip(data, labels, strict=True))]
    odd = [1.0] * 19
    rows += [(610, None, 1), (620, [], 1), (630, [*odd, None], 1), (640, [*odd, float("nan")], 1), (650, [*odd, float("inf")], 1), (None, [*odd, 9.0], 1), (660, [*odd, 1.0], None), (670, [*odd, 1.0], 9)]
    monkeypatch.setattr(hard_negatives, "PASS_NUMBERS", numbers)
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA)
    found = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()))
    assert found == _plain(rows, 3, 4) and found


def test_bitmap_shrinks_before_all_dimensions_are_read():
    rng = np.random.default_rng(1)
    columns = np.round(rng.normal(0, 10, (64, 4000)) * np.geomspace(8, 0.1, 64)[:, None])
    ranges, anchor = np.array([columns.min(axis=1), columns.max(axis=1)]), columns[:, 7]
    products = anchor @ columns
    low = np.sort(products)[-20]
    places, scores, read = scan_columns(columns, ranges, anchor, np.ones(4000, bool), low, np.inf)
    assert sorted(places) == sorted(np.flatnonzero(products >= low)) and (scores == products[places]).all()
    assert read < columns.size / 3


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0, 1.0], 1, 0, 0)] * 2 + [(1, [1.0, 1.0], 1, 0, 0), (2, [0.5, 0.5], 2, 0, 0), (2, [0.5, 0.5], 2, 0, 0)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 2, 131072, 65536), (0, 1, 2, 2, 131072, 65536)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
