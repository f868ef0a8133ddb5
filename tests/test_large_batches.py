"""Steps that keep a task's share of a large table small."""

import datetime as dt
import random

from payprep.operators import profile, sampling
from payprep.schema import TRANSACTION_SCHEMA
from payprep.sources.tables import with_batch_date
from payprep.streaming import stream_audit, stream_clean

DAY0 = dt.date(2021, 6, 1)


def _delivered(spark, n=40, name="2021-06-01.txt"):
    """Made-up payments of one file."""
    rows = [(i, f"{DAY0} 10:00:00", i % 7, i % 3, float(i), 5_270_400 + i, 61, 0, 0, name) for i in range(n)]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRANSACTION_SCHEMA)
    return spark.createDataFrame(rows, f"{fields}, source_file string")


def test_first_rows_are_found_without_ranking_the_late_ones(spark):
    rng = random.Random(5)
    ids = {"ids": lambda: rng.randrange(4000), "ties": lambda: rng.choice([1, 2, 3]), "mostly null": lambda: rng.choice([None] * 99 + [7])}
    rows = [(batch, value(), rng.randrange(50)) for batch, value in ids.items() for _ in range(6000)] + [("small", 3, 1), (None, None, 2)]
    table = spark.createDataFrame(rows, "batch string, id long, other int")
    found = sampling.sample_batches(table, 100, by=["batch"], order_cols=["id", "other"]).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2]))
    want = [r for batch in [*ids, "small", None] for r in [r for r in ordered if r[0] == batch][:100]]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)
    assert sampling._leading_rows(table, 100, ["batch"], "id").where("batch = 'ids'").count() < 600


def test_busiest_hours_group_no_rows_before_these_are_together(spark):
    found = profile.customer_velocity(with_batch_date(_delivered(spark)))
    text = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in text and "Aggregate" not in text[text.rindex("Exchange"):]


def test_a_micro_batch_of_one_file_is_audited_on_all_cores(spark, scratch, monkeypatch):
    parts, run_checks = [], stream_audit.audit.run_checks
    monkeypatch.setattr(stream_audit.audit, "run_checks", lambda rows, checks: parts.append(rows.rdd.getNumPartitions()) or run_checks(rows, checks))
    stream_audit.audit_partials(_delivered(spark).coalesce(1), 0, scratch)
    assert parts == [spark.sparkContext.defaultParallelism]


def test_a_micro_batch_is_staged_without_being_held(spark, scratch, monkeypatch):
    rows = _delivered(spark).union(_delivered(spark, 3, "no date"))
    held = []
    monkeypatch.setattr(type(rows), "persist", lambda self, *_: held.append(self) or self)
    stream_clean.stage_rows(rows, 4, f"{scratch}/rows", f"{scratch}/arrivals")
    assert not held and spark.read.parquet(f"{scratch}/rows").count() == 43
    found = {tuple(r) for r in spark.read.parquet(f"{scratch}/arrivals").select("batch_date", stream_clean.EPOCH).collect()}
    assert found == {(DAY0, 4), (None, 4)}
