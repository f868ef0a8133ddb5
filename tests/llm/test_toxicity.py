"""Toxic segments against a plain search; accuracy on held-out made-up texts; odd rows."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payprep.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity


def _plain(scores):
    """Maximal segments by definition: the best segment, then the same on both sides of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return [*_plain(scores[:a]), (a, b - 1, best[0]), *((x + b, y + b, t) for x, y, t in _plain(scores[b:]))]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1.31, 2.77, 5.03]), max_size=25))
def test_segments_equal_plain_search(weights):
    at = np.flatnonzero(weights)
    found = maximal_segments(at, np.array(weights)[at], 1.0)
    plain = _plain([w or -1.0 for w in weights])
    assert sum(t for *_, t in found) == pytest.approx(sum(t for *_, t in plain))
    assert [t for *_, t in found] == pytest.approx([t for *_, t in plain])


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("abdeiklmnorstu"), 6)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = list(rng.choice(words, rng.integers(20, 200)))
        if i % 4 == 0:  # made-up insults
            at = rng.integers(0, len(text) - 5)
            text[at : at + 3] = [f"zog{rng.choice(['', 'ling', 'wart'])}" for _ in range(3)]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return rows


def test_held_out_texts(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    out = score_toxicity(docs.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in out]) > 0.97
    hit = next(r for r in out if r.toxic and r.segments)
    assert any("zog" in hit.text[s.start : s.end + 5] for s in hit.segments)


def test_odd_rows_and_tables(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, toxic int"))
    model = fit_toxicity(docs, labels)
    odd = spark.createDataFrame([(1, None, 9), (2, "", 9), (3, "!?", 9), (4, "zogling zogling " * 20_000, 9), (None, "zog", 9)], "doc_id long, text string, score int")
    scores = {r.doc_id: r.score for r in score_toxicity(odd, model).collect()}
    assert scores[1] == scores[2] == scores[3] < 0.5 < scores[4]
    assert score_toxicity(odd.limit(0), model).collect() == []
    empty = fit_toxicity(docs.limit(0), labels.limit(0))
    assert all(0 <= r.score <= 1 for r in score_toxicity(odd, empty).collect())
