"""Repeated strings against a plain search for all windows."""

from collections import Counter

import numpy as np
import pytest

from payprep.llm.queries import repeated_passages
from payprep.llm.repeated_text import remove_repeats


def _plain(texts, length):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("length", [12, 40])
def test_equals_plain_search(spark, length):
    rng = np.random.default_rng(length)
    passages = ["".join(rng.choice(list("abcdeé "), rng.integers(length - 3, 4 * length))) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(rng.integers(1, 6)):
            parts.append(str(rng.choice(passages)) if rng.random() < 0.5 else "".join(rng.choice(list("abcdeé "), rng.integers(0, 3 * length))))
            if rng.random() < 0.3:
                parts[-1] = parts[-1][rng.integers(0, 9) :]
        texts.append("".join(parts))
    texts += [None, "", "x" * (length - 1), "ab" * length, "z" * 5 * length, texts[0], texts[0], texts[3] + "!", "q" * (length + 1)]
    docs = spark.createDataFrame([(i, t, "kept?") for i, t in enumerate(texts)], "doc_id long, text string, id string").repartition(5)
    rows = remove_repeats(docs, length=length).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == _plain(texts, length)
    for row in rows:
        data = (row.text or "").encode()
        assert b"".join(data[a:b] for a, b in zip([0, *(s.end for s in row.spans)], [*(s.start for s in row.spans), len(data)], strict=True)) == bytes(row.kept)


def test_runs_of_words_equal_plain_search(spark):
    rng = np.random.default_rng(3)
    passages = [[str(w) for w in rng.choice(["a", "bé", "cd", "e,"], rng.integers(8, 30))] for _ in range(9)]
    lists = []
    for _ in range(120):
        parts = [passages[rng.integers(9)] if rng.random() < 0.5 else [str(w) for w in rng.choice(["a", "bé", "cd", "e,"], rng.integers(0, 20))] for _ in range(4)]
        lists.append([w for p in parts for w in p])
    lists += [[], ["a"] * 9, ["a"] * 10, ["x"] * 30, lists[0], list("中文字没有空格的长句子也算")]
    texts = [" \n" * (i % 2) + "".join(w + str(rng.choice([" ", "\n", "  "])) for w in words) for i, words in enumerate(lists[:-1])] + ["".join(lists[-1]), None]
    lists.append([])
    counts = Counter(tuple(t[i : i + 10]) for t in lists for i in range(len(t) - 9))
    expected = []
    for t in lists:
        gone = {j for i in range(len(t) - 9) if counts[tuple(t[i : i + 10])] > 1 for j in range(i, i + 10)}
        expected.append([w for i, w in enumerate(t) if i not in gone])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = remove_repeats(docs, length=10, words=True).orderBy("doc_id").collect()
    assert [bytes(r.kept).decode().split() for r in rows[:-2]] == expected[:-2]
    assert [bytes(r.kept).decode() for r in rows[-2:]] == [texts[-2], ""]


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "w" * 30), (None, None)], "doc_id long, text string")
    assert remove_repeats(docs.limit(0), length=10).collect() == []
    assert sorted(bytes(r.kept) for r in remove_repeats(docs, length=10).collect()) == [b"", b""]


def test_query_returns_the_text_that_is_left(spark, scratch):
    passage = "".join(f"{i:04d}" for i in range(100))
    texts = [f"One {passage}", f"{passage} two", f"\u00e9{passage[1:]}", f"\u0169{passage[1:]}", "three", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = repeated_passages(spark, scratch).orderBy("doc_id").collect()
    # The third and fourth text share all bytes but the first one of their first letter.
    assert [r.text for r in rows] == ["One ", " two", "\ufffd", "\ufffd", "three", ""]
    assert [r.n_removed for r in rows] == [400, 400, 400, 400, 0, 0]
