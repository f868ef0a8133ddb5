"""Language of texts and of the spans within them.

The script of a word, known from Unicode ranges, narrows its candidate
languages; the letter triples around each of its letters score them. A
Viterbi path over the words, with a penalty for each change of language,
labels spans, so a foreign word alone changes nothing while a foreign
sentence does. Most texts have one language throughout. Where no stretch of
words gains another language more than the penalty, one label is the best
path, and the word-by-word search is left out.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from payprep.llm.arrays import add_columns, code_points, text_steps

#: Texts of each language that the model learns from, about; all of them where there are fewer.
TEXTS_PER_LANGUAGE = 3000
#: Counters for letter triples; rare collisions only blur the scores a little.
BUCKETS = 1 << 15
#: Log-likelihood that another language must gain before a text changes to it.
SWITCH_PENALTY = 12.0
#: A language is a candidate in a script that has this share of its letters.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"

#: Unicode ranges of scripts, first and last code point; letters outside them are one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F), (0xA8E0, 0xA8FF)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

SPAN = StructType([StructField("lang", StringType()), StructField("start", LongType()), StructField("end", LongType())])


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, the script of a letter or mark (else -1), and its lower case."""
    letter, script, lower = np.zeros(0x110000, bool), np.full(0x110000, -1, np.int8), np.arange(0x110000, dtype=np.uint32)
    for code in range(0x32400):
        kind = unicodedata.category(chr(code))
        letter[code] = kind[0] == "L"
        if kind[0] in "LM":
            script[code] = len(SCRIPTS)
            lower[code] = ord(chr(code).lower()[0])
    for number, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            part = script[first : last + 1]
            part[part >= 0] = number
    return letter, script, lower


@dataclass
class _Words:
    """The words of some texts: runs of letters and marks."""

    triples: np.ndarray  # bucket of each of their characters
    first: np.ndarray  # place of each word's first character in ``triples``
    script: np.ndarray
    text: np.ndarray
    start: np.ndarray  # in its text, in code points
    length: np.ndarray
    has_letter: np.ndarray  # of each text


def _words(texts: list[str | None]) -> _Words:
    letter, script, lower = letter_tables()
    codes, begins = code_points(texts)
    scripts = script[codes]
    inside = scripts >= 0
    folded = np.where(inside, lower[codes], np.uint32(0))
    at = np.flatnonzero(inside)
    mixed = folded[at - 1] * np.uint32(0x9E3779B1) ^ folded[at] * np.uint32(0x85EBCA77) ^ folded[np.minimum(at + 1, len(codes) - 1)] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    first = np.flatnonzero(~inside[at - 1])
    text = np.searchsorted(begins, at[first], side="right") - 1
    known = np.zeros(len(texts), bool)
    known[np.searchsorted(begins, np.flatnonzero(letter[codes]), side="right") - 1] = True
    return _Words(mixed >> np.uint32(17), first, scripts[at[first]], text, at[first] - begins[text], np.diff(first, append=len(at)), known)


@dataclass
class LanguageModel:
    """Scores of letter triples in each language, and the scripts that each is written in."""

    languages: list[str]
    scores: np.ndarray  # triple x language
    scripts: np.ndarray  # script x language: whether it is a candidate

    def label(self, texts: list[str | None]) -> tuple[_Words, np.ndarray]:
        """The words of all texts, and the number of each word's language."""
        words = _words(texts)
        if not len(words.first) or not self.languages:
            return words, np.zeros(len(words.first), np.int64)
        scores = np.add.reduceat(self.scores[words.triples], words.first, axis=0).astype(np.float64)
        scores[~self.scripts[words.script]] -= 10 * SWITCH_PENALTY
        begins = np.flatnonzero(np.diff(words.text, prepend=-1))
        counts = np.diff(begins, append=len(words.text))
        best = np.add.reduceat(scores, begins, axis=0).argmax(axis=1)
        labels = np.repeat(best, counts)
        row = np.repeat(np.arange(len(begins)), counts)
        gain = scores - scores[np.arange(len(labels)), labels][:, None]
        total = np.cumsum(gain, axis=0)
        drop = (np.abs(gain).sum(axis=0) + 1) * (row[:, None] + 1)  # keeps each text's running minimum apart from those before it
        least = np.minimum.accumulate(total - gain - drop, axis=0)
        # With k switches there are k + 1 stretches, so one must gain more than k / (k + 1) of the penalty to pay for them.
        mixed = np.maximum.reduceat((total - drop - least).max(axis=1), begins) > SWITCH_PENALTY / 2
        for i, path in self._paths(scores, begins[mixed], counts[mixed]):
            labels[begins[mixed][i] : begins[mixed][i] + len(path)] = path
        return words, labels

    @staticmethod
    def _paths(scores: np.ndarray, begins: np.ndarray, counts: np.ndarray):
        """Best path of each run of words, all runs side by side."""
        order = np.argsort(-counts, kind="stable")
        begins, counts = begins[order], counts[order]
        if not len(counts):
            return
        stays, tops = np.ones(scores.shape, bool), np.zeros(len(scores), np.int64)
        held, live = scores[begins].copy(), len(begins)
        open_ = np.searchsorted(-counts, -np.arange(counts[0]))  # runs that have a word number t
        for t in range(1, counts[0]):
            live = open_[t]
            at, before = begins[:live] + t, held[:live]
            top = before.max(axis=1)
            tops[at] = before.argmax(axis=1)
            changed = (top - SWITCH_PENALTY)[:, None]
            stays[at] = before >= changed
            held[:live] = np.maximum(before, changed) + scores[at]
        label = held.argmax(axis=1)
        path = np.zeros(len(scores), np.int64)
        for t in range(counts[0] - 1, -1, -1):
            live = open_[t]
            at = begins[:live] + t
            path[at] = label[:live]
            label[:live] = np.where(stays[at, label[:live]], label[:live], tops[at])
        for i, begin, count in zip(order, begins, counts, strict=True):
            yield i, path[begin : begin + count]


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: Column | None = None, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages that column ``lang`` names.

    About ``texts_per_language`` texts of each are used, chosen by a hash of
    ``key`` (by default the text), so the choice is the same in every run.
    Rows with a null text or language teach nothing; an empty table gives a
    model without languages.
    """
    docs = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in docs.groupBy(lang).count().collect()}
    languages = sorted(counts)
    scores, scripts = np.zeros((BUCKETS, len(languages)), np.float32), np.ones((len(SCRIPTS) + 1, len(languages)), bool)
    if not languages:
        return LanguageModel(languages, scores, scripts)
    shares = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, texts_per_language / counts[name]))))
    chosen = docs.where(F.pmod(F.xxhash64(key if key is not None else F.col(text)), F.lit(1_000_000)) < 1_000_000 * shares[F.col(lang)])

    def count(batches):
        sums = {}
        for step in (step for batch in batches for step in text_steps(batch)):
            for name in step.column("lang").unique().to_pylist():
                words = _words(step.filter(pa.compute.equal(step.column("lang"), name)).column("text").to_pylist())
                found = np.bincount(words.triples, minlength=BUCKETS), np.bincount(words.script, words.length, len(SCRIPTS) + 1).astype(np.int64)
                sums[name] = sums.get(name, 0) + np.concatenate(found)
        for name, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.record_batch([[name] * len(at), at, n[at]], ["lang", "bucket", "n"])

    rows = chosen.select(F.col(lang).alias("lang"), F.col(text).alias("text")).mapInArrow(count, "lang string, bucket long, n long")
    table = rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    sums[table["bucket"].to_numpy(), [languages.index(x) for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    triples, letters = sums[:BUCKETS], sums[BUCKETS:]
    usual = (triples / np.maximum(triples.sum(axis=0), 1)).mean(axis=1, keepdims=True)
    weight = 100.0  # of the languages' mean in each language's rates
    rates = (triples + weight * usual) / (triples.sum(axis=0) + weight)
    np.log(rates, out=scores, where=usual > 0, casting="same_kind")
    scores -= np.where(usual > 0, np.log(np.maximum(usual, 1e-30)), 0)
    scripts = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=0), 1)
    return LanguageModel(languages, scores, scripts | ~scripts.any(axis=1, keepdims=True))


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans``.

    ``lang_pred`` is the language of most letters, ``score`` its share of
    them, ``spans`` the stretches of one language each, in code points. A text
    that is null, empty or without a letter is ``und`` with score 0 and no
    spans. Languages with equal shares: the first by name. Equal texts get
    equal results; columns with the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("spans", ArrayType(SPAN))]

    def label(column: pa.Array) -> list[pa.Array]:
        model, texts = shared.value, column.to_pylist()
        words, labels = model.label(texts)
        n = max(1, len(model.languages))
        letters = np.bincount(words.text * n + labels, words.length, len(texts) * n).reshape(len(texts), n)
        top, total = letters.argmax(axis=1), letters.sum(axis=1)
        known = words.has_letter & bool(model.languages)
        names = np.array([*model.languages, UNDETERMINED], object)
        score = np.where(known, letters.max(axis=1) / np.maximum(total, 1), 0.0)
        opens = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0)) if known.any() else np.zeros(0, np.int64)
        opens = opens[known[words.text[opens]]]
        closes = np.append(opens[1:], len(labels))[: len(opens)] - 1
        closes = np.minimum(closes, np.searchsorted(words.text, words.text[opens], side="right") - 1)
        spans = pa.StructArray.from_arrays(
            [pa.array(names[labels[opens]], pa.string()), pa.array(words.start[opens]), pa.array((words.start + words.length)[closes])], ["lang", "start", "end"]
        )
        cuts = pa.array(np.searchsorted(words.text[opens], np.arange(len(texts) + 1)), pa.int32())
        return [pa.array(names[np.where(known, top, len(model.languages))], pa.string()), pa.array(score), pa.ListArray.from_arrays(cuts, spans)]

    return add_columns(docs, text, fields, label, 2_000_000 // (1 + len(model.languages) // 8))
