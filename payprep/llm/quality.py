"""Text quality learned from trusted good texts and unlabelled ones.

Bad texts are too varied to collect, so only good ones are trusted; the rest
of the web is a mixture in which a share, the class prior, is good too. A
small network minimises the non-negative unbiased risk: the loss of trusted
texts as good ones, plus the loss of unlabelled texts as bad ones less the
part that their good texts cause. When that difference falls below zero, the
network has begun to learn single texts by heart, and the step is reversed.
Features are counts that hold for any language: shares of kinds of
characters, lengths, and how often words and lines repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from payprep.llm.arrays import add_columns, text_bytes
from payprep.llm.samples import labelled_sample

#: Trusted texts, and as many unlabelled ones, that a model learns from, about.
TRAINING_DOCUMENTS = 20_000
HIDDEN = 24
STEPS = 3000
BATCH = 1000

#: Kind of each byte: every ASCII mark has its own; capitals, small letters, digits, controls and non-ASCII share.
_MARKS = [b for b in range(32, 127) if not chr(b).isalnum()]
_KIND = np.zeros(256, np.int64)
_KIND[_MARKS] = range(5, 5 + len(_MARKS))
_KIND[ord("A") : ord("Z") + 1], _KIND[ord("a") : ord("z") + 1], _KIND[ord("0") : ord("9") + 1], _KIND[128:] = 1, 2, 3, 4
_KINDS = 5 + len(_MARKS)


def _repeats(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of parts between ``breaks`` in each text, how many are different, and the most frequent one's count."""
    n = len(offsets) - 1
    inside = ~breaks
    opens = inside.copy()
    opens[1:] &= breaks[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    opens[edge] = inside[edge]
    first = np.flatnonzero(opens)
    if not len(first):
        return np.zeros(n), np.zeros(n), np.zeros(n)
    at = _since(first, len(data))
    mixed = (data.astype(np.uint64) + np.uint64(1)) * (at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0xBF58476D1CE4E5B9))
    mixed ^= mixed >> np.uint64(29)
    mixed[breaks] = 0
    hashes = np.add.reduceat(mixed, first)
    text = np.searchsorted(offsets, first, side="right") - 1
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])]))
    most = np.zeros(n)
    np.maximum.at(most, text[new], np.diff(new, append=len(text)))
    return np.bincount(text, minlength=n), np.bincount(text[new], minlength=n), most


def _since(first: np.ndarray, size: int) -> np.ndarray:
    """Distance of each place from the last start at or before it."""
    starts = np.zeros(size, np.int64)
    starts[first] = first
    return np.arange(size) - np.maximum.accumulate(starts)


def features(column: pa.Array) -> np.ndarray:
    """One row of features for each text; null counts as empty."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    text = np.repeat(np.arange(len(size)), size)
    kinds = np.bincount(text * _KINDS + _KIND[data], minlength=len(size) * _KINDS).reshape(len(size), _KINDS)
    words, own_words, top_word = _repeats(data, offsets, data <= 32)
    lines, own_lines, top_line = _repeats(data, offsets, data == 10)
    some, letters = np.maximum(size, 1), np.maximum(kinds[:, 1] + kinds[:, 2] + kinds[:, 4], 1)
    rest = [
        np.log1p(size),
        np.log1p(size / np.maximum(words, 1)),
        own_words / np.maximum(words, 1),
        np.log1p(words) - np.log1p(own_words),
        top_word / np.maximum(words, 1),
        own_lines / np.maximum(lines, 1),
        top_line / np.maximum(lines, 1),
        kinds[:, 1] / letters,
        letters / some,
    ]
    return np.concatenate([np.sqrt(kinds / some[:, None]), np.stack(rest, axis=1)], axis=1).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]

    def _hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.layers[0] + self.layers[1], 0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._hidden(x) @ self.layers[2] + self.layers[3]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.scaled(x)), -30, 30).astype(np.float64)))

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradient of the weights for the loss's slope at each row's logit."""
        hidden = self._hidden(x)
        back = np.outer(slope, self.layers[2]) * (hidden > 0)
        return [x.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]


def learn(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    rng = np.random.default_rng(seed)
    both = np.concatenate([good, unlabelled]) if len(good) + len(unlabelled) else np.zeros((1, _KINDS + 9), np.float32)
    width = both.shape[1]
    layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-3, layers)
    if not len(good) or not len(unlabelled):
        return model
    good, unlabelled = model.scaled(good), model.scaled(unlabelled)
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, STEPS + 1):
        p, u = good[rng.integers(0, len(good), BATCH)], unlabelled[rng.integers(0, len(unlabelled), BATCH)]
        on_p, on_u = model.logits(p), model.logits(u)
        as_bad = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        sure_p, sure_u = 1 / (1 + np.exp(-on_p)), 1 / (1 + np.exp(-on_u))
        bad = [a - b for a, b in zip(model.gradient(u, sure_u / BATCH), model.gradient(p, prior * sure_p / BATCH), strict=True)]
        if as_bad >= 0:
            slopes = [a + b for a, b in zip(bad, model.gradient(p, prior * (sure_p - 1) / BATCH), strict=True)]
        else:
            slopes = [-g for g in bad]
        rate = 3e-3 * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(layers, slopes, first, second, strict=True):  # Adam
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", size: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from about ``size`` documents labelled 1 and as many of ``docs`` without their labels.

    Documents labelled 0 serve only to estimate the class prior, the share of
    good texts, from the labels' mean. Without trusted texts the scores mean
    nothing, but are still given.
    """
    known = labels.where(F.col(label).isNotNull())
    prior, n = known.agg(F.avg(F.col(label).cast("double")), F.count("*")).first()
    prior = min(0.98, max(0.02, prior if n else 0.5))
    share = min(1.0, size / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1_000_000)) < int(1_000_000 * share))
    return learn(_measured(labelled_sample(docs, known.where(F.col(label) == 1), label, size, key, text), F.col("text")), _measured(drawn, F.col(text)), prior)


def _measured(docs: DataFrame, text: Column) -> np.ndarray:
    """Features of a bounded sample, in the driver."""

    def measure(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = features(batch.column(0).slice(at, 500))
                yield pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))], ["x"])

    table = docs.select(text.alias("text")).mapInArrow(measure, "x array<float>").toArrow()
    return table["x"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, _KINDS + 9), np.float32)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good.

    Null and empty texts are scored alike, by their features. Equal texts get
    equal scores; a column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text, [StructField("score", DoubleType())], lambda column: [pa.array(shared.value.probability(features(column)))])
