"""Language labels: best paths against a plain search, spans of mixed texts, odd rows."""

import numpy as np
import pytest

from payprep.llm import language_id
from payprep.llm.language_id import BUCKETS, SCRIPTS, LanguageModel, fit_languages, label_languages

# Made-up sentences in three languages of two scripts.
TEXTS = {
    "en": ["the cat was sitting on the old mat with a hat", "this is the house that they have built for the king"],
    "de": ["der alte Hund schläft nicht auf dem großen Stuhl", "wir haben das Haus für den König gebaut und gestrichen"],
    "ru": ["старая собака спит на большом стуле", "мы построили этот дом для короля"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, t, lang) for lang, texts in TEXTS.items() for i, t in enumerate(texts * 20)]
    return fit_languages(spark.createDataFrame([*rows, (1, None, "fr"), (2, "sans langue", None)], "doc_id long, text string, lang string"))


def _gain(scores, path):
    return scores[np.arange(len(path)), path].sum() - language_id.SWITCH_PENALTY * (np.diff(path) != 0).sum()


def test_labels_are_best_paths():
    rng = np.random.default_rng(5)
    for spread in (1, 6, 20):
        model = LanguageModel(["a", "b", "c"], rng.normal(0, spread, (BUCKETS, 3)).astype(np.float32), np.ones((len(SCRIPTS) + 1, 3), bool))
        texts = [" ".join("abcdefg"[i] * rng.integers(1, 4) for i in rng.integers(0, 7, n)) for n in (1, 2, 30, 7, 200)]
        words, labels = model.label(texts)
        scores = np.add.reduceat(model.scores[words.triples], words.first, axis=0).astype(float)
        for row in range(len(texts)):
            own = scores[words.text == row]
            best = own[0]
            for more in own[1:]:
                best = np.maximum(best, best.max() - language_id.SWITCH_PENALTY) + more
            assert _gain(own, labels[words.text == row]) == pytest.approx(best.max())


def test_two_halves_win_over_a_language_that_fits_both():
    half = language_id.SWITCH_PENALTY * 0.9
    model = LanguageModel(["a", "b", "c"], np.zeros((BUCKETS, 3), np.float32), np.ones((len(SCRIPTS) + 1, 3), bool))
    first, second = (np.unique(model.label([word])[0].triples) for word in ("xyz", "uvw"))
    assert not set(first) & set(second)
    model.scores[first] = np.array([half, -3 * half, 0], np.float32) / 3
    model.scores[second] = np.array([-3 * half, half, 0], np.float32) / 3
    assert list(model.label(["xyz uvw"])[1]) == [0, 1]


def test_mixed_text_has_a_span_of_each_language(spark, model):
    parts = [TEXTS["en"][0] + ". ", TEXTS["de"][1] + ". ", TEXTS["ru"][1]]
    row = label_languages(spark.createDataFrame([("".join(parts),)], "text string"), model).first()
    assert [s.lang for s in row.spans] == ["en", "de", "ru"]
    assert row.text[row.spans[2].start : row.spans[2].end] == parts[2]


def test_odd_rows(spark, model):
    texts = [None, "", "12 !?", "Haus und Hund", "Haus und Hund", "der König " * 20_000, "ελληνικά"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    out = [(r.lang_pred, r.score) for r in label_languages(docs, model).orderBy("doc_id").collect()]
    assert out[:3] == [("und", 0.0)] * 3
    assert out[3:6] == [("de", 1.0)] * 3
    assert out[6][0] in TEXTS


def test_empty_table_and_empty_model(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = fit_languages(none)
    assert label_languages(none, model).collect() == []
    assert label_languages(spark.createDataFrame([("some words",)], "text string"), model).first().lang_pred == "und"
