"""The whole pipeline over a small folder that the test writes."""

import numpy as np

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = np.random.default_rng(4)
    words = {"en": "the river runs through green valleys while people work and sing".split(), "de": "der Fluss fließt durch grüne Täler während Menschen arbeiten und singen".split()}

    def prose(lang, n):  # made-up sentences
        return " ".join(str(rng.choice(words[lang])) + str(rng.integers(0, 50) or "") for _ in range(n))

    rows = [(i, prose("de" if i % 3 == 0 else "en", 80), "de" if i % 3 == 0 else "en") for i in range(60)]
    passage, leak = prose("en", 90), prose("en", 15)
    rows += [(100, rows[1][1] + " more", "en"), (101, "?! 123", "en"), (102, None, None), (103, "", "de")]
    rows += [(110 + i, f"{prose('en', 60)} {passage} {prose('en', 60)}", "en") for i in range(2)]
    rows += [(120, f"{prose('en', 50)} {leak} {prose('en', 50)}", None)]
    docs = [(i, t, lang, "src", None if t is None else len(t)) for i, t, lang in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    columns, ids = kept.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == columns
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    everything = {r[0] for r in rows}
    assert everything - ids[0] == {101, 102, 103}
    assert ids[0] - ids[1] == {100}
    assert ids[1] == ids[2]
    assert ids[2] - ids[3] == {120}
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert passage[20:-20] not in texts[110] and len(texts[110]) > 200
    assert texts[5] == rows[5][1]

    final = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in final.collect()} == ids[3]
    assert final.where("not intact or n_tokens = 0").isEmpty()


def test_one_row_stays_of_repeated_rows_and_null_ids(spark, scratch):
    rng = np.random.default_rng(5)
    a, b, c, d = (" ".join(f"w{i}" for i in rng.integers(0, 10**6, 100)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c + " more"), (4, d), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "src", None if t is None else len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        docs = stage(spark, docs, scratch)
        assert sorted(((r.doc_id, r.text or None) for r in docs.collect()), key=str) == sorted([(1, a), (None, b), (3, c), (4, d), (5, None), (5, None)], key=str)


def test_passages_of_over_50_words_are_cut(spark, scratch):
    rng = np.random.default_rng(6)

    def prose(n):
        return " ".join(f"w{i}" for i in rng.integers(0, 1000, n))

    long, short = prose(51), prose(50)
    parts = [(prose(60), prose(60)) for _ in range(4)]
    texts = [f"{x} {p} {y}" for (x, y), p in zip(parts, [long, long, short, short], strict=True)]
    docs = spark.createDataFrame([(i, t, "en", "src", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch).collect()}
    assert found == {0: " ".join(parts[0]), 1: " ".join(parts[1]), 2: texts[2], 3: texts[3]}


def test_other_columns_and_short_benchmark_items_change_nothing(spark, scratch):
    rng = np.random.default_rng(7)
    names = ["score", "row", "kept", "n_words", "lang_pred", "spans", "items", "id"]
    texts = [" ".join(["Paris", *(f"w{i}" for i in rng.integers(0, 10**6, 60))]) for _ in range(8)] + ["x " * 30_000]
    rows = [(i, t, "en", None, len(t), *(f"{name} {i}" for name in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {', '.join(f'{n} string' for n in names)}")
    spark.createDataFrame([(1, "Paris"), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns[5:] == names
    found = {r.doc_id: r for r in docs.collect()}
    assert set(range(8)) <= set(found)
    assert all(r[name] == f"{name} {i}" for i, r in found.items() for name in names)
    assert corpus_pipeline.encode_tokens(spark, docs, scratch).count() == len(found)


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.isEmpty()
