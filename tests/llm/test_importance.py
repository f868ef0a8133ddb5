"""Importance resampling against plain counting."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from payprep.llm.importance import draw_like_target

WORDS = "river stone cloud Tree 7up café naïve night light train house".split()
TEXTS = [" -- ".join(WORDS[(i * j) % (3 + i % 8)] for j in range(i % 60)) for i in range(150)]
TEXTS += [None, "", "...", "word " * 3000, "İ Ünal's ſ x", TEXTS[59], TEXTS[59]]
TARGET = ["river stone cloud", "Cloud, cloud; TREE café!", None, "", "ghost"]


def _features(text, longest):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_counting(spark, longest):
    docs = [(i, text) for i, text in enumerate(TEXTS)] + [(None, "river stone")]
    table = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, score int, part int")
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    result = draw_like_target(table, target, percent=30, longest=longest, buckets=50, least_words=5)
    found = sorted((r for r in map(tuple, result.collect()) if r[0] is not None))

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(_features(text, longest)[1])
    for text in TARGET:
        wanted.update(_features(text, longest)[1])
    n, m = corpus.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (n + 50) / ((corpus[b] + 1) * (m + 50)))) for b in range(50)]
    rows = {}
    for i, text in docs[:-1]:
        words, features = _features(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in features)
        rows[i] = (words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((i for i in rows if rows[i][0] >= 5), key=lambda i: (-rows[i][3], i))
    ranks = {i: rank for rank, i in enumerate(order[: len(order) * 30 // 100], 1)}
    assert found == [(i, *rows[i][1:], ranks.get(i)) for i in sorted(rows)]


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(none, docs).collect() == []
    assert draw_like_target(docs, none, percent=100).first()["rank"] == 1
