"""Mixes of sources against targets shared out step by step."""

import pytest

from payprep.llm.mixing import mix_sources


def _targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        part = {name: left * weight[name] / sum(weight[o] for o in open_) for name in open_}
        full = {name for name in open_ if part[name] >= most * sizes[name]}
        if not full:
            return targets | part
        for name in full:
            targets[name] = most * sizes[name]
            left -= targets[name]
        open_ -= full
    return targets


@pytest.fixture(scope="module")
def rows():
    out = [(i, "w " * (i % 40), f"s{i % 7}") for i in range(700)]
    out += [(1000 + i, "a b\tc\n" * (i % 30), "hot") for i in range(900)]
    out += [(3000 + i, "x y", None) for i in range(40)] + [(4000, None, "void"), (4001, "", "void"), (4002, "long " * 20000, "s1")]
    return out + [(5, "w " * 5, "s5"), (None, "no key", "s2")]


def _table(spark, rows):
    return spark.createDataFrame([(*r, 1.0, 2) for r in rows], "doc_id long, text string, source string, target double, part int")


def test_sources_reach_their_targets(spark, rows):
    found = mix_sources(_table(spark, rows)).collect()
    assert len(found) == len(rows)
    sizes, taken, longest = {}, {}, {}
    names = {(r[0], len((r[1] or "").replace(" ", "_").split())): r[2] for r in rows}
    for r in found:
        name = names[r["doc_id"], r["size"]]
        sizes[name] = sizes.get(name, 0) + r["size"]
        taken[name] = taken.get(name, 0) + r["size"] * len(r["places"])
        longest[name] = max(longest.get(name, 0), r["size"])
        assert len(r["places"]) <= 2 and r["places"] == sorted(r["places"])
    want = _targets(sizes, (5, 2, 1), 1.5, 2)
    for r in found:
        name = names[r["doc_id"], r["size"]]
        assert r["source_size"] == sizes[name] and r["target"] == pytest.approx(want[name])
    for name in sizes:
        assert abs(taken[name] - want[name]) <= 2 * longest[name], name
    assert sum(taken.values()) <= sum(want.values())


def test_runs_and_partitions_agree(spark, rows):
    first, second = (sorted(map(str, mix_sources(_table(spark, r).repartition(n)).collect())) for r, n in ((rows, 3), (rows[::-1], 11)))
    assert first == second


def test_every_part_of_the_mix_has_the_same_shares(spark):
    rows = [(i, "w " * (1 + i % 5), "ab"[i % 2]) for i in range(2000)]
    places = [(p, r["size"], r["doc_id"] % 2) for r in mix_sources(_table(spark, rows), weights=(3, 1), share=0.5).collect() for p in r["places"]]
    half = sorted(places)[: len(places) // 2]
    words = [sum(size for _, size, source in half if source == s) for s in (0, 1)]
    assert 2.8 < words[0] / words[1] < 3.2


def test_empty_tables(spark):
    assert mix_sources(_table(spark, [])).collect() == []
    assert [r["places"] for r in mix_sources(_table(spark, [(1, None, "a"), (2, "", None)])).collect()] == [[], []]
