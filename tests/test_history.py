"""The transaction history after updates in any order."""

import os

from pyspark.sql import types as T

from payprep.plans import history
from payprep.schema import TRANSACTION_SCHEMA

SCHEMA = T.StructType([*TRANSACTION_SCHEMA.fields, T.StructField("source_file", T.StringType())])


def _row(number, when, amount, day):
    return (number, when, 5, 6, amount, 7, 8, 0, 0, f"{day}.txt")


FILES = {
    "2021-06-01": [_row(1, "2021-06-01 10:00:00", 5.0, "2021-06-01"), _row(2, None, 1.0, "2021-06-01"), _row(None, None, 3.0, "2021-06-01")],
    # Number 1 is sent again for another day, number 3 twice with different amounts.
    "2021-06-02": [_row(1, "2021-05-31 10:00:00", 6.0, "2021-06-02"), _row(3, "2021-06-02T10:00", None, "2021-06-02"), _row(3, "2021-06-02T10:00", float("nan"), "2021-06-02")],
}


def test_any_order_gives_the_same_history(spark, scratch):
    results = []
    for n, order in enumerate((["2021-06-01", "2021-06-02"], ["2021-06-02", "2021-06-01", "2021-06-01"])):
        root = os.path.join(scratch, str(n))
        for day in order:
            history.update_history(spark, spark.createDataFrame(FILES[day], SCHEMA), root)
        rows = history.read_history(spark, root).orderBy("transaction_id").collect()
        results.append([(r.transaction_id, str(r.tx_amount), str(r.event_date)) for r in rows])
        assert spark.read.parquet(f"{root}/unidentified").count() == 1
    assert results[0] == results[1] == [(1, "6.0", "2021-05-31"), (2, "1.0", "2021-06-01"), (3, "nan", "2021-06-02")]


def test_payments_without_any_date_stay(spark, scratch):
    for number in (1, 2):
        history.update_history(spark, spark.createDataFrame([_row(number, None, 1.0, "resent")], SCHEMA), scratch)
    assert [(r.transaction_id, r.event_date) for r in history.read_history(spark, scratch).orderBy("transaction_id").collect()] == [(1, None), (2, None)]
    # Both get a date, so nothing is left among the undated ones.
    history.update_history(spark, spark.createDataFrame([_row(n, "2021-06-03 10:00:00", 2.0, "resent2") for n in (1, 2)], SCHEMA), scratch)
    assert [(r.transaction_id, str(r.event_date)) for r in history.read_history(spark, scratch).orderBy("transaction_id").collect()] == [(1, "2021-06-03"), (2, "2021-06-03")]
