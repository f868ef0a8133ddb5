"""Quality scores learned without bad examples; odd rows."""

import numpy as np
import pyarrow as pa

from payprep.llm.quality import features, fit_quality, score_quality


def _corpus(n=1200):
    """Made-up prose, and every fifth text junk of one of three kinds."""
    rng, words = np.random.default_rng(2), "river stone walks quietly under bright morning lights while people talk about bread".split()
    rows = []
    for i in range(n):
        text = [str(w) for w in rng.choice(words, rng.integers(15, 120))]
        if i % 5 == 0:
            text = [[w.upper() + "!!" for w in text], [w + "$%&" for w in text], text[:1] * len(text)][i // 5 % 3]
        rows.append((i, " ".join(text) + ".", int(i % 5 != 0)))
    return rows


def test_held_out_texts(spark):
    docs = spark.createDataFrame(_corpus(), "doc_id long, text string, quality int")
    model = fit_quality(docs.where("doc_id < 800").drop("quality"), docs.where("doc_id < 400").select("doc_id", "quality"))
    out = score_quality(docs.where("doc_id >= 800"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in out]) > 0.95


def test_odd_rows_and_tables(spark):
    docs = spark.createDataFrame(_corpus(60), "doc_id long, text string, quality int")
    model = fit_quality(docs.drop("quality"), docs.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (4, None)], "doc_id long, quality int")))
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "\n \n", "x"), (4, "word " * 60_000, "x"), (4, "é", "x")], "doc_id long, text string, score string")
    scores = [r.score for r in score_quality(odd, model).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert score_quality(odd.limit(0), model).collect() == []
    blank = fit_quality(docs.limit(0), docs.limit(0))
    assert all(0 <= r.score <= 1 for r in score_quality(odd, blank).collect())


def test_features_stand_alone():
    texts = ["one two two\nthree", None, "AAA\n\nAAA", " ", "x"]
    together = features(pa.array(texts))
    for i, text in enumerate(texts):
        assert np.allclose(together[i], features(pa.array([text], pa.string()))[0])
