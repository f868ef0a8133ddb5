"""Hand-written edge rows read from a real file and cleaned, with ANSI mode on and off."""

import os

import pytest

from payprep.plans import cleaning
from payprep.sources import files
from payprep.operators import audit

# Made-up rows for the test; the header has no comma on purpose.
EDGE_FILE = """# id | datetime | customer | terminal | amount | seconds | days | fraud | scenario
1,2019-08-22 00:01:00,10,5,12.5,60,0,0,0
1,2019-08-22 00:01:00,10,5,12.5,60,0,0,0
2,2019-08-22 00:02:00,0,-5,-20.0,120,0,1,2
3,2019-08-22 00:03:00,-7,5,10.0,180,0,0,0
4,2019-08-22 00:04:00,,5,10.0,240,0,0,0
5,2019-08-22 00:05:00,10,abc,10.0,300,0,0,0
6,2019-08-22 00:06:00,10,5,10.0,172799,,0,0
7,2019-08-22 00:07:00,10,5,10.0,,2,0,0
8,2019-08-22 00:08:00,10,5,10.0,,,0,0
9,,10,5,10.0,540,0,0,0
10,2019-08-23 00:10:00,10,5,10.0,87000,1,0,0
11,2019-08-22 24:00:00,10,5,10.0,86400,1,0,0
12,2019-08-22 00:12:00,10,5,NaN,720,0,0,0
13,2019-08-22 00:13:00,10,5,,780,0,0,0
14,2019-08-22 00:14:00,10,5,10.0,840,3,2,0
15,2019-08-22 00:15:00,10,5,10.0,,24856,0,0
16,2019-08-22 00:16:00,10
"""


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.fixture
def edge_dir(scratch):
    folder = os.path.join(scratch, "gw")
    os.makedirs(folder)
    with open(os.path.join(folder, "2019-08-22.txt"), "w") as fh:
        fh.write(EDGE_FILE)
    with open(os.path.join(folder, "train.csv"), "w") as fh:
        fh.write("customer_id,terminal_id,tx_amount,tx_hour,tx_weekday,label\n1,2,3.0,4,5,0\n")
    open(os.path.join(folder, "2019-07-31.txt"), "w").close()
    with open(os.path.join(folder, "2019-13-45.txt"), "w") as fh:
        fh.write("header\n99,2019-13-45 00:00:00,1,1,1.0,1,1,0,0\n")
    return folder


def test_reader_keeps_every_data_line(spark, ansi, edge_dir):
    rows = files.read_batches(spark, edge_dir).collect()
    assert len(rows) == 17
    assert {r["source_file"] for r in rows} == {"2019-08-22.txt"}
    by_id = {}
    for r in rows:
        by_id.setdefault(r["transaction_id"], r)
    assert by_id[5]["terminal_id"] is None
    assert by_id[16]["customer_id"] == 10 and by_id[16]["tx_amount"] is None


def test_main_job_on_edge_rows(spark, ansi, edge_dir):
    raw = files.read_batches(spark, edge_dir)
    out = cleaning.clean_capped(raw).collect()
    ids = sorted(r["transaction_id"] for r in out)
    assert ids == [1, 1, 2, 6, 7, 9, 11, 12, 13, 14, 15]
    by_id = {r["transaction_id"]: r for r in out}
    assert by_id[6]["tx_time_days"] == 1
    assert by_id[7]["tx_time_seconds"] == 172800
    assert by_id[9]["tx_datetime"] == "2019-08-22 00:00:00"
    assert by_id[12]["tx_amount"] == 12.5
    assert by_id[13]["tx_amount"] is None
    assert by_id[15]["tx_time_seconds"] is None and by_id[15]["tx_time_days"] == 24856
    assert by_id[2]["terminal_id"] == -5


def test_unpadded_midnight_drops_the_repaired_row(spark, ansi, edge_dir):
    raw = files.read_batches(spark, edge_dir)
    ids = sorted(r["transaction_id"] for r in cleaning.clean_capped(raw, zero_pad=False).collect())
    assert 9 not in ids and len(ids) == 10


def test_audit_flags_edge_rows(spark, ansi, edge_dir):
    raw = files.read_batches(spark, edge_dir)
    found = {(r["check_name"], r["column_name"]): r["n_bad"] for r in audit.audit_findings(raw).collect()}
    assert found[("nan", "tx_amount")] == 1
    assert found[("negative", "customer_id")] == 1
    assert found[("label_domain", "tx_fraud")] == 1
    assert found[("date_mismatch", "tx_datetime")] == 1
    assert found[("null", "tx_time_days")] == 3
    # Both counters present and disagreeing: ids 10 (1 vs 1 is fine), 14 (0 vs 3).
    assert found[("time_mismatch", "tx_time_days")] == 1
    assert len(found) == 24
