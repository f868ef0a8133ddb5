"""Near-duplicate groups against all pairs of sets; components against a plain search."""

import re

import numpy as np

from payprep.llm.near_duplicates import group_near_duplicates
from payprep.llm.tables import components

WORD = re.compile("[^\x20\x09-\x0d]+")


def _set(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _plain(links, nodes):
    """Smallest node that each node leads to."""
    low = {n: n for n in nodes}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    vocabulary, texts = [f"w{i}" for i in range(400)], []
    for _ in range(25):  # made-up originals with copies that differ in a few words
        words = [str(w) for w in rng.choice(vocabulary, 120)]
        texts.append(" ".join(words))
        for _ in range(rng.integers(0, 7)):
            copy = list(words)
            for at in rng.integers(0, 120, rng.choice([0, 1, 3, 25])):
                copy[at] = "changed"
            texts.append(" ".join(copy).upper())
    texts += [None, "", " \n", None, "one", "One", "one two", "x " * 30_000]
    order = rng.permutation(len(texts))
    rows = [(int(i), t, "extra") for i, t in zip(order, texts, strict=True)]
    sets = {i: _set(t, 2) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = _plain(links, sets)
    docs = spark.createDataFrame([*rows, (None, texts[0], "extra")], "doc_id long, text string, component_id string")
    found = {r.doc_id: r for r in group_near_duplicates(docs, shingle_words=2).collect()}
    assert len(found) == len(rows) + 1
    assert {i: len(s) for i, s in sets.items()} == {i: r.n_shingles for i, r in found.items() if i is not None}
    assert expected == {i: r.component_id for i, r in found.items() if i is not None}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())
    assert group_near_duplicates(docs.limit(0)).collect() == []


def test_copies_that_only_link_to_their_original(spark):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(200)]
    texts = []
    for number, edits in enumerate([5] * 2000 + [10] * 200 + [0]):  # made-up copies; the original comes last
        copy = list(words)
        for at in rng.choice(np.arange(1, 199, 2), edits, replace=False):
            copy[at] = f"x{number}-{at}"
        texts.append(" ".join(copy))
    original = _set(texts[-1], 2)
    assert all(100 * len(original & s) >= 80 * len(original | s) for s in (_set(t, 2) for t in texts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in group_near_duplicates(docs, shingle_words=2).collect()} == {0}


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(9)
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(int(a), int(b)) for a, b in rng.integers(300, 400, (70, 2))]
    links += [(5, 5), (101, 100)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == _plain([x for x in links if x[0] != x[1]], nodes)
    assert found.count() == len(nodes)
