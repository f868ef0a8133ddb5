"""Percentile definition and the laws of capping, trimming and mean filling on small batches."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payprep.operators import audit, outliers
from payprep.operators.quantiles import batch_quantiles
from payprep.schema import CLEAN_COLUMNS, TRANSACTION_SCHEMA
from payprep.plans import batch_jobs
from tests.helpers import data_dir

DAY = dt.date(2021, 6, 1)
SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("batch_date", T.DateType())]
)


def batch(spark, amounts, day=DAY):
    """Rows of one batch that differ only in amount and id (made up for the test)."""
    rows = [
        (i, f"{day} 00:00:00", 1, 1, a, 100 + i, 0, 0, 0, f"{day}.txt", day)
        for i, a in enumerate(amounts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def amounts(df):
    return sorted((r["tx_amount"] for r in df.collect()), key=lambda v: (v is None, v if v is not None and not math.isnan(v) else float("inf")))


def test_p99_of_one_to_thousand(spark):
    df = batch(spark, [float(v) for v in range(1, 1001)])
    q = {r["column_name"]: r for r in batch_quantiles(df, ["tx_amount"]).collect()}
    assert q["tx_amount"]["quantile_value"] == 990.0 and q["tx_amount"]["max_value"] == 1000.0
    capped = outliers.cap_outliers(df, ["tx_amount"])
    assert capped.where(F.col("tx_amount") == 990.0).count() == 11
    assert outliers.trim_outliers(df, ["tx_amount"]).count() == 989


def test_p_one_is_the_maximum(spark):
    df = batch(spark, [float(v) for v in range(1, 1001)])
    assert outliers.cap_outliers(df, ["tx_amount"], p=1.0).where(F.col("tx_amount") == 1000.0).count() == 1
    assert outliers.trim_outliers(df, ["tx_amount"], p=1.0).count() == 999


def test_outlier_flag_depends_on_the_percentile(spark):
    df = batch(spark, [float(v) for v in range(1, 1001)])
    at_p99 = audit.audit_outliers(df, ["tx_amount"]).first()["n_bad"]
    at_min = audit.audit_outliers(df, ["tx_amount"], p=0.0).first()["n_bad"]
    assert at_p99 == 0 and at_min == 900


def test_constant_column(spark):
    df = batch(spark, [5.0] * 50)
    assert outliers.cap_outliers(df, ["tx_amount"]).where(F.col("tx_amount") == 5.0).count() == 50
    assert outliers.trim_outliers(df, ["tx_amount"]).count() == 0


def test_nan_and_null(spark):
    df = batch(spark, [1.0, 2.0, float("nan"), None])
    assert amounts(outliers.cap_outliers(df, ["tx_amount"])) == [1.0, 2.0, 2.0, None]
    assert amounts(outliers.trim_outliers(df, ["tx_amount"])) == [1.0]
    assert amounts(outliers.fill_mean(df, ["tx_amount"])) == [1.0, 1.5, 1.5, 2.0]


@pytest.mark.parametrize("values", [[None, None], []])
def test_no_values(spark, values):
    df = batch(spark, values)
    assert outliers.cap_outliers(df, ["tx_amount"]).count() == len(values)
    assert outliers.trim_outliers(df, ["tx_amount"]).count() == 0
    assert amounts(outliers.fill_mean(df, ["tx_amount"])) == values


def test_int_columns_keep_their_type(spark):
    df = batch(spark, [1.0, 2.0])
    capped = outliers.cap_outliers(df)
    assert dict(capped.dtypes)["tx_time_seconds"] == "int"
    assert dict(capped.dtypes)["tx_amount"] == "double"


def test_batches_together_equal_batches_alone(spark):
    a = batch(spark, [float(v) for v in range(1, 301)], dt.date(2021, 6, 1))
    b = batch(spark, [float(v) * 3 for v in range(1, 151)], dt.date(2021, 6, 2))
    together = outliers.cap_outliers(a.unionByName(b))
    alone = outliers.cap_outliers(a).unionByName(outliers.cap_outliers(b))
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0


def test_capping_keeps_rows_and_nulls(spark):
    root = data_dir("sf0.01")
    raw = batch_jobs.read_payments(spark, root)
    capped = batch_jobs.cap_outliers(spark, root)
    assert capped.count() == raw.count()
    for c in ["tx_amount", "tx_time_seconds", "tx_time_days"]:
        assert capped.where(F.col(c).isNull()).count() == raw.where(F.col(c).isNull()).count()


def test_trimming_returns_a_subset(spark):
    root = data_dir("sf0.01")
    trimmed = batch_jobs.trim_outliers(spark, root)
    raw = batch_jobs.read_payments(spark, root).select(*CLEAN_COLUMNS)
    assert trimmed.exceptAll(raw).count() == 0


def _rank_ok(values, q, p, slack_div=10000):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(vals)
    if n == 0:
        return q is None
    k = math.ceil(round(p * n, 9))
    positions = [i + 1 for i, v in enumerate(vals) if v == q]
    return bool(positions) and min(abs(pos - k) for pos in positions) <= math.ceil(n / slack_div)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_percentiles_within_rank_bound(spark, scale):
    root = data_dir(scale)
    approx = batch_jobs.batch_quantiles_approx(spark, root).collect()
    raw = batch_jobs.read_payments(spark, root).select("batch_date", "tx_amount", "tx_time_seconds", "tx_time_days").collect()
    by_batch = {}
    for r in raw:
        by_batch.setdefault(r["batch_date"], []).append(r)
    for row in approx:
        values = [float(x[row["column_name"]]) if x[row["column_name"]] is not None else None for x in by_batch[row["batch_date"]]]
        assert _rank_ok(values, row["quantile_value"], 0.99), row
        finite = [v for v in values if v is not None and not math.isnan(v)]
        assert row["max_value"] == (max(finite) if finite else None)


def test_approximate_jobs_keep_exact_row_counts(spark):
    root = data_dir("sf0.01")
    exact = batch_jobs.clean_capped_batches(spark, root)
    approx = batch_jobs.clean_capped_batches_approx(spark, root)
    assert exact.count() == approx.count()
    keep = [c for c in CLEAN_COLUMNS if c not in ("tx_amount", "tx_time_seconds", "tx_time_days")]
    assert exact.select(*keep).exceptAll(approx.select(*keep)).count() == 0
    assert batch_jobs.audit_outliers_approx(spark, root).count() == batch_jobs.audit_outliers(spark, root).count()
    approx_trim = batch_jobs.trim_outliers_approx(spark, root)
    raw = batch_jobs.read_payments(spark, root).select(*CLEAN_COLUMNS)
    assert approx_trim.exceptAll(raw).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bracketed_equals_histogram(spark, scale):
    from payprep.operators.quantiles import exact_quantiles

    raw = batch_jobs.read_payments(spark, data_dir(scale))
    for by in (["batch_date"], ["customer_id"]):
        a = exact_quantiles(raw, by=by)
        h = exact_quantiles(raw, by=by, strategy="histogram")
        assert a.exceptAll(h).count() == 0 and h.exceptAll(a).count() == 0


def test_bracket_that_misses_falls_back_to_histogram(spark):
    from payprep.operators.quantiles import bracketed_quantiles, exact_quantiles

    df = batch(spark, [float(v) for v in range(1, 1001)]).unionByName(
        batch(spark, [float(v) for v in range(1, 11)], dt.date(2021, 6, 2))
    )
    # A negative margin puts the bracket below the percentile, so every group misses it.
    missed = bracketed_quantiles(df, ["tx_amount"], margin=-0.3)
    exact = exact_quantiles(df, ["tx_amount"], strategy="histogram")
    assert missed.exceptAll(exact).count() == 0 and exact.exceptAll(missed).count() == 0
    assert {r["quantile_value"] for r in missed.collect()} == {990.0, 10.0}


def test_trimming_with_a_row_limit_equals_the_scheduled_job(spark):
    from payprep.plans import cleaning

    root = data_dir("sf0.01")
    payments = batch_jobs.read_payments(spark, root)
    first = batch_jobs.first_batch(payments)
    limited = cleaning.clean_trimmed(first, limit=1000).select(*CLEAN_COLUMNS)
    scheduled = batch_jobs.clean_trimmed_first_batch(spark, root)
    assert limited.exceptAll(scheduled).count() == 0 and scheduled.exceptAll(limited).count() == 0
