"""Fraud investigation on small made-up payments, against plain searches."""

import datetime as dt
import os
import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from payprep.operators.components import connected_groups
from payprep.plans import investigation
from payprep.schema import TRANSACTION_SCHEMA
from payprep.sources.tables import with_batch_date
from payprep.streaming import stream_dedup

DAY0 = dt.date(2021, 6, 1)


def _payments(spark, rows):
    """Payments from (seconds since the first day, customer, terminal, amount, scenario) with a running id."""
    out = []
    for n, (t, customer, terminal, amount, scenario) in enumerate(rows):
        day = str(DAY0 + dt.timedelta(days=t // 86400))
        out.append((n, f"{day} 10:00:00", customer, terminal, amount, t, t // 86400, int(scenario > 0), scenario, f"{day}.txt"))
    table = spark.createDataFrame(out, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TRANSACTION_SCHEMA)}, source_file string")
    return with_batch_date(table)


def test_groups_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    random.Random(1).shuffle(chain)
    hub = [(5000, 1000 + i) for i in range(2000)]
    found = dict(map(tuple, connected_groups(spark.createDataFrame([*chain, *hub, (7, 7)], "a long, b long")).collect()))
    want = {i: 100 for i in range(100, 401)} | {i: 1000 for i in [*range(1000, 3000), 5000]} | {7: 7}
    assert found == want


def test_a_busy_terminal_links_like_others(spark):
    rng = random.Random(2)
    busy = [(rng.randrange(40 * 86400), rng.randrange(3000), 1, 5.0, 3) for _ in range(1500)]
    rows = busy + [(600, 9001, 2, 5.0, 1), (0, 9002, 2, 5.0, 1), (1201, 9003, 2, 5.0, 1), (601, 9004, 3, 5.0, 1), (1200, 9001, 3, 5.0, 0)]
    found = {r["customer_id"]: r["group_id"] for r in investigation.linked_accounts(_payments(spark, rows)).collect()}
    group = {c: c for _, c, _, _, s in rows if s}
    frauds = sorted(r for r in rows if r[4])
    changed = True
    while changed:
        changed = False
        for a, b in combinations(frauds, 2):
            if a[2] == b[2] and b[0] - a[0] <= 600 and group[a[1]] != group[b[1]]:
                group[a[1]] = group[b[1]] = min(group[a[1]], group[b[1]])
                changed = True
    assert found == group and found[9001] == found[9002] == 9001 and found[9003] == 9003


def test_planted_changes_are_found_and_quiet_terminals_are_not(spark):
    rng = random.Random(3)
    rows = [(day * 86400 + rng.randrange(86400), rng.randrange(500), terminal, 9.0, 2 * (terminal < 3 and 10 + terminal <= day < 18)) for day in range(30) for terminal in range(20) for _ in range(4)]
    rows += [(day * 86400 + 5, 1, 50, 9.0, 2 * (day % 3 == 0)) for day in range(30)]
    found = investigation.compromised_terminals(_payments(spark, rows)).orderBy("terminal_id").collect()
    days = [(DAY0 + dt.timedelta(days=10 + i), DAY0 + dt.timedelta(days=17)) for i in range(3)]
    assert [tuple(r) for r in found] == [(i, *days[i], 4 * (8 - i), 4 * (8 - i)) for i in range(3)]


def _shown(events, longest):
    """All patterns of an account's (time, size) events, by trying every choice of payments."""
    out = set()
    for n in range(1, longest + 1):
        for chosen in combinations(sorted(events), n):
            times = [t for t, _ in chosen]
            if all(a < b for a, b in zip(times, times[1:], strict=False)) and times[-1] - times[0] < 86400:
                out.add(",".join(str(s) for _, s in chosen))
    return out


def test_repeats_are_dropped_across_restarts(spark, scratch):
    days = {1: [(1, 5.0), (2, 1.0), (2, 2.0), (None, 3.0), (None, 3.0)], 2: [(3, 1.0)], 4: [(1, 6.0), (4, None)], 5: [(2, 7.0)], 7: [(1, 8.0), (3, 9.0)], 11: [(1, 9.0)]}
    schema = "transaction_id long, tx_amount double, source_file string"
    watch, state, out = (f"{scratch}/{name}" for name in ("in", "state", "out"))
    for place, (day, rows) in enumerate(days.items()):
        table = spark.createDataFrame([(*r, f"2021-06-{day:02}.txt") for r in rows], schema)
        for field in TRANSACTION_SCHEMA.fields:
            if field.name not in table.columns:
                table = table.withColumn(field.name, F.lit(None).cast(field.dataType))
        table.coalesce(1).write.mode("append").parquet(watch)
        for name in os.listdir(watch):
            if name.endswith(".parquet") and os.path.getmtime(f"{watch}/{name}") > 2_000_000:
                os.utime(f"{watch}/{name}", (1_000_000 + place, 1_000_000 + place))
        if place % 2:  # a new run for every second day
            rows = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(watch)
            stream_dedup.run_stream_dedup(spark, rows, state, out)
    found = [(int(r["source_file"][8:10]), r["transaction_id"], r["tx_amount"]) for r in stream_dedup.read_passed_on(spark, out).collect()]
    want = [(1, 1, 5.0), (1, 2, 2.0), (1, None, 3.0), (1, None, 3.0), (2, 3, 1.0), (4, 4, None), (5, 2, 7.0), (7, 3, 9.0), (11, 1, 9.0)]
    assert sorted(found, key=str) == sorted(want, key=str)
    remembered = spark.read.parquet(f"{state}/seen/{(len(days) - 1) % 2}")
    assert [r["transaction_id"] for r in remembered.collect()] == [1]
