"""Drawing the documents that look most like a target collection, by importance resampling.

Texts are reduced to hashed runs of words. A bucket that is more frequent in
the target than in the corpus gains a document score, and the reverse; random
noise that follows from each document's key turns the highest scores into a
draw without replacement, in which every document's chance is proportional to
its importance weight.

Features come from overlapped scanning: separators are collapsed to single
spaces, and one pattern per run length matches from every word start, so each
match is already the text whose checksum names the bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from payprep.llm.arrays import add_columns
from payprep.llm.running_totals import with_running_totals
from payprep.llm.tables import saved

#: ASCII digits and letters, lower-cased, and all bytes of other characters; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_GAPS = regex.compile(rb"  +")


def run_pattern(words: int) -> regex.Pattern:
    """Matches exactly ``words`` whole words in text whose words lie one space apart."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (words - 1))


def hash_runs(column: pa.Array, patterns: list[regex.Pattern], buckets: int) -> tuple[list[bytes], list[int]]:
    """Each text's buckets, one for every run of words, as 32-bit integers, and its number of words."""
    hashed, words = [], []
    for text in column.cast(pa.large_binary()).to_pylist():
        text = _GAPS.sub(b" ", (text or b"").translate(_WORD_BYTES)).strip(b" ")
        found = [crc32(match.group()) % buckets for pattern in patterns for match in pattern.finditer(text, overlapped=True)]
        hashed.append(np.array(found, "<u4").tobytes())
        words.append(text.count(b" ") + 1 if text else 0)
    return hashed, words


def _features(docs: DataFrame, longest: int, buckets: int, label: str) -> DataFrame:
    patterns = [run_pattern(n) for n in range(1, longest + 1)]
    fields = [StructField("text", BinaryType()), StructField("n_words", LongType())]

    def compute(column: pa.Array) -> list[pa.Array]:
        hashed, words = hash_runs(column, patterns, buckets)
        return [pa.array(hashed, pa.binary()), pa.array(words, pa.int64())]

    return saved(add_columns(docs, "text", fields, compute), label)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all documents fall into each bucket; each task sends one row per bucket at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(np.frombuffer(text.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([used, counts[used]], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in features.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, with one added to all counts."""
    corpus, target = corpus.tolist(), target.tolist()
    n, m, k = sum(corpus), sum(target), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (n + k) / ((s + 1) * (m + k)))) for s, t in zip(corpus, target, strict=True)], np.int64)


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` % of the documents with at least ``least_words`` words, those most like ``target``.

    Features are all runs of up to ``longest`` words. Gives every document's
    ``key``, ``n_features``, ``weight`` (its importance), ``score`` (that with
    noise from the key and ``seed``) and ``rank``: 1, 2, 3... for those drawn,
    by score, ties to the smaller key, else null. Other columns don't matter.

    Null and empty texts have no features, the weight 0 and no rank. Rows that
    repeat are scored and drawn each by itself. A document with a null key
    counts in the corpus but has neither score nor rank. An empty target, or
    an empty corpus, has counts of 0.
    """
    features = _features(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), longest, buckets, "features")
    wanted = _features(target.select(F.col(text).alias("text")), longest, buckets, "target-features")
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weigh(column: pa.Array) -> list[pa.Array]:
        found = [np.frombuffer(text.as_buffer(), "<u4") for text in column]
        return [pa.array([len(f) for f in found], pa.int64()), pa.array([int(gains[f].sum()) for f in found], pa.int64())]

    weighed = add_columns(features, "text", [StructField("n_features", LongType()), StructField("weight", LongType())], weigh).drop("text")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 2.0**32)))
    scored = saved(weighed.withColumn("score", F.col("weight") + noise), "scores")
    open_ = (F.col("n_words") >= least_words) & F.col("key").isNotNull()
    ranked = with_running_totals(scored.where(open_), [F.desc("score"), F.asc("key")], {"rank": F.lit(1).cast("long")})
    drawn = scored.where(open_).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~open_).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
