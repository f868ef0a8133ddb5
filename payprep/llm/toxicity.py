"""Toxic passages as maximum-scoring segments, and a toxicity score for each text.

Tokens are runs of five letters, word edges included, so inflected and
disguised forms of a word share tokens. A token's weight is its log-odds
between toxic and other texts under a Dirichlet prior that follows its
overall rate, less two standard errors; tokens that are not clearly and
strongly toxic cost a little each. One linear scan then finds every maximal segment
of positive total. How often chance gives a segment of some total in clean
text falls off exponentially (an extreme-value law); the rate and the decay
are estimated from held-back clean texts. A text's evidence is how far its
strongest segment lies beyond what chance gives in a text of that length, and
a logistic curve turns it into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from payprep.llm.arrays import add_columns, code_points
from payprep.llm.language_id import letter_tables
from payprep.llm.samples import labelled_sample

#: Labelled documents that a model learns from, about.
TRAINING_DOCUMENTS = 24_000
TOKEN_BITS = 20
#: Texts that the prior of a token's rates weighs.
PRIOR_TEXTS = 20.0
#: Log-odds, after the standard errors are taken off, from which a token has weight.
LEAST_ODDS = 1.5
#: Cost of a token without toxic weight.
DRIFT = 0.05
#: One document in so many is held back from the weights to calibrate the scores.
HELD_BACK = 3

SEGMENT = StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("total", DoubleType())])


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each token, its text, and the place of its second character in that text."""
    _, script, lower = letter_tables()
    codes, begins = code_points(texts)
    folded = np.concatenate([np.where(script[codes] >= 0, lower[codes], np.uint32(0)), np.zeros(3, np.uint32)])
    at = np.flatnonzero(folded[:-3])
    mixed = np.zeros(len(at), np.uint32)
    for step in range(-1, 4):
        mixed = (mixed ^ folded[at + step]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, begins)))
    return mixed >> np.uint32(32 - TOKEN_BITS), text, at - begins[text]


def maximal_segments(at: np.ndarray, weights: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal segments of positive total: first and last place, and total.

    ``at`` has the places of the positive weights in ascending order; every
    other place costs ``drift``. No segment can be made longer or shorter to
    gain, and segments don't touch. Each weight is added and removed once.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, last one with a lower sum before
    total, last = 0.0, -1
    for place, weight in zip(at.tolist(), weights.tolist(), strict=True):
        low = total - drift * (place - last - 1)
        first, total, last = place, low + weight, place
        i = len(found) - 1
        while True:
            while i >= 0 and found[i][2] >= low:
                i = found[i][4]
            if i < 0 or found[i][3] >= total:
                break
            first, _, low, _, before = found[i]
            del found[i:]
            i = before
        found.append((first, place, low, total, i))
    return [(first, end, after - low) for first, end, low, after, _ in found]


@dataclass
class ToxicityModel:
    """Token weights, the chance law of segments, and the logistic curve over a text's evidence."""

    weights: np.ndarray
    rate: float = 1e-3
    decay: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def segments(self, texts: list[str | None]) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Number of tokens and segments of each text; places count its code points."""
        buckets, text, place = _tokens(texts)
        weights = self.weights[buckets]
        hit = np.flatnonzero(weights > 0)
        cuts = np.searchsorted(text[hit], np.arange(len(texts) + 1))
        found = [maximal_segments(place[hit[a:b]], weights[hit[a:b]], DRIFT) if b > a else [] for a, b in zip(cuts, cuts[1:], strict=False)]
        return np.bincount(text, minlength=len(texts)), found

    def evidence(self, tokens: int, totals: list[float]) -> float:
        """How far a text's strongest segment lies beyond what chance gives in so many tokens."""
        return max(0.0, float(self.decay * max(totals, default=0.0) - np.log1p(self.rate * tokens)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", size: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from about ``size`` labelled documents (1: toxic, 0: not).

    Without a toxic or without a clean document, no token has a weight and
    every text gets the share of toxic labels.
    """
    sample = labelled_sample(docs, labels, label, size, key, text)
    held_back = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(HELD_BACK)) == 0

    def count(batches):
        sums = np.zeros((2, (1 << TOKEN_BITS) + 1), np.int32)
        for batch in batches:
            for step in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                toxic = step.column("label").to_numpy() > 0
                buckets, row, _ = _tokens(step.column("text").to_pylist())
                pairs = np.unique(row << TOKEN_BITS | buckets)
                for y in (0, 1):
                    sums[y, -1] += (toxic == y).sum()
                    found, n = np.unique(pairs[toxic[pairs >> TOKEN_BITS] == y] & ((1 << TOKEN_BITS) - 1), return_counts=True)
                    sums[y, found] += n.astype(np.int32)
        at = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([at, sums[0, at].astype(np.int64), sums[1, at].astype(np.int64)], ["bucket", "clean", "toxic"])

    counts = sample.where(~held_back).mapInArrow(count, "bucket long, clean long, toxic long")
    counts = counts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 0 or bucket = 1 << %d" % TOKEN_BITS).toArrow()
    bucket, clean, toxic = (counts[c].to_numpy() for c in counts.column_names)
    model = ToxicityModel(np.zeros(1 << TOKEN_BITS, np.float32))
    whole = bucket == 1 << TOKEN_BITS
    n_clean, n_toxic = (int(x[whole].sum()) for x in (clean, toxic))
    if n_clean and n_toxic:
        prior = PRIOR_TEXTS * (clean + toxic) / (n_clean + n_toxic)
        a, b = toxic + prior, clean + prior
        odds = np.log(a / np.maximum(n_toxic + PRIOR_TEXTS - a, 0.5)) - np.log(b / np.maximum(n_clean + PRIOR_TEXTS - b, 0.5))
        sure = odds - 2 * np.sqrt(1 / a + 1 / b)
        use = ~whole & (sure > LEAST_ODDS)
        model.weights[bucket[use]] = sure[use]
    _calibrate(model, sample.where(held_back))
    return model


def _calibrate(model: ToxicityModel, sample: DataFrame) -> None:
    """Fit the chance law to clean texts, then the logistic curve to all."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            for step in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                tokens, found = shared.value.segments(step.column("text").to_pylist())
                totals = pa.array([[s[2] for s in row] for row in found], pa.list_(pa.float64()))
                yield pa.record_batch([step.column("label"), tokens, totals], ["label", "tokens", "totals"])

    rows = sample.mapInArrow(measure, "label int, tokens long, totals array<double>").toArrow()
    label, tokens, totals = rows["label"].to_numpy() > 0, rows["tokens"].to_numpy(), rows["totals"].to_pylist()
    chance = [x for y, row in zip(label, totals, strict=True) if not y for x in row]
    model.decay = (len(chance) + 1) / (sum(chance) + 1)
    model.rate = (len(chance) + 1) / (tokens[~label].sum() + 1000)
    x = np.array([model.evidence(n, row) for n, row in zip(tokens, totals, strict=True)])
    curve = np.zeros(2)
    data, y = np.stack([x, np.ones(len(x))], axis=1), label.astype(float)
    for _ in range(30):  # Newton's method, with a weak pull to 0
        p = 1 / (1 + np.exp(-np.clip(data @ curve, -30, 30)))
        slope = data.T @ (y - p) - 0.1 * curve
        curve += np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.1 * np.eye(2), slope)
    model.slope, model.offset = float(max(0.0, curve[0])), float(curve[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``segments``, its toxic passages.

    A passage has its first and last code point and its total weight; only
    passages beyond chance are listed. A text that is null, empty or without
    letters has no evidence and the lowest score. Equal texts get equal
    results; columns with the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        tokens, found = model.segments(column.to_pylist())
        evidence = np.array([model.evidence(n, [s[2] for s in row]) for n, row in zip(tokens, found, strict=True)])
        beyond = [[{"start": a, "end": b, "total": x} for a, b, x in row if model.decay * x > np.log1p(model.rate * n)] for n, row in zip(tokens, found, strict=True)]
        return [pa.array(model.probability(evidence)), pa.array(beyond, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())])))]

    return add_columns(docs, text, [StructField("score", DoubleType()), StructField("segments", ArrayType(SEGMENT))], score)
