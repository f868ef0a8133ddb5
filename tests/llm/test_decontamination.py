"""Benchmark passages against a plain search over word lists."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from payprep.llm import decontamination
from payprep.llm.decontamination import build_patterns, find_items, mark_benchmark_text

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items):
    """Covered word numbers and numbers of occurring items."""
    words, covered, found = _words(text), set(), set()
    for n, item in enumerate(items):
        own = _words(item)
        for i in range(max(1, len(own) - 9) if own else 0):
            window = own[i : i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    covered.update(range(j, j + len(window)))
                    found.add(n)
    return words, covered, found


TEXT = st.lists(st.sampled_from(["a", "b", "A", "ab", "ÄÖ", "é", "x9", "longerword", "-", "\n", "\x01", "_"]), max_size=60).map(" ".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT | st.none(), min_size=1, max_size=6), st.lists(TEXT | st.none(), max_size=4))
def test_search_equals_plain_search(texts, items):
    texts.append(f"x {items[0]} y" if items else "")
    words, covered, pairs = find_items(texts, build_patterns(items))
    start = 0
    for row, text in enumerate(texts):
        own, hit, found = _plain(text, items)
        assert words[row] == len(own)
        assert set((covered[start : start + len(own)].nonzero()[0]).tolist()) == hit
        assert {b for a, b in pairs.tolist() if a == row} == found
        start += len(own)


def test_passes_give_the_same_as_one(spark, monkeypatch):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, passage), (2, "Short item"), (3, None), (None, "no id here"), (2, "ten eleven twelve"), (9, "!")], "item_id long, text string")
    rows = [(1, f"start {passage.upper()}, short item"), (2, None), (3, "..."), (4, "nothing in this one"), (4, "no id here"), (None, "short. ITEM short item ten eleven twelve")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, items string")
    once = sorted(map(str, mark_benchmark_text(docs, items).collect()))
    monkeypatch.setattr(decontamination, "PASS_BYTES", 30)
    assert sorted(map(str, mark_benchmark_text(docs, items).collect())) == once
    found = {(r.doc_id, r.text): r for r in mark_benchmark_text(docs, items).collect()}
    first = found[rows[0]]
    assert (first.n_words, first["items"], [tuple(s) for s in first.spans]) == (15, ["1", "2"], [(1, 15)])
    assert found[rows[1]].n_words == 0 and found[rows[3]].spans == []
    assert found[rows[4]]["items"] == [] and [tuple(s) for s in found[rows[4]].spans] == [(0, 3)]


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.spans) for r in mark_benchmark_text(docs, items).collect()] == [(2, [])]
    assert mark_benchmark_text(docs.limit(0), items).collect() == []
