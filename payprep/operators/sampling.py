"""Reproducible first-n rows per batch, without any task ranking a whole batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payprep.operators.smalljoin import join_stats, small_table
from payprep.schema import TRANSACTION_COLUMNS

# Number of buckets the per-task partial results are merged through.
SAMPLE_SPLIT = 256

# Spark inserts a map-side partial limit for ranked windows up to this many rows.
GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def total_order(cols: list[str] = TRANSACTION_COLUMNS) -> list[Column]:
    """Ascending on every column in schema order, NULLs last.

    Spark orders NaN above every number and strings by code point, so two
    rows tie only when they are equal in every column.
    """
    return [F.col(c).asc_nulls_last() for c in cols]


def _allow_partial_limit(df: DataFrame, n: int) -> None:
    """Let the optimizer apply a per-task partial top-``n`` before the shuffle."""
    conf = df.sparkSession.conf
    if int(conf.get(GROUP_LIMIT_CONF, "1000")) < n:
        conf.set(GROUP_LIMIT_CONF, str(n))


def _leading_rows(df: DataFrame, n: int, by: list[str], first: str) -> DataFrame:
    """``df`` without most rows whose number ``first`` is too high for the first ``n`` of their batch.

    A sketch proposes a bound for each large batch. It is used only if at least ``n`` rows
    are counted up to it; then the first ``n`` are among these.
    """
    shares = [2.0**-k for k in range(10, 0, -1)]
    sketch = df.groupBy(*by).agg(F.count(first).alias("size"), F.percentile_approx(first, shares, 10_000).alias("at"))
    bound = F.coalesce(*(F.when(F.col("size") * share >= 1.5 * n, F.col("at")[i]) for i, share in enumerate(shares)))
    bounds, _ = small_table(sketch.select(*by, bound.alias("__bound")).where("__bound IS NOT NULL"))
    if bounds.isEmpty():
        return df
    below = F.col(first) <= F.col("__bound")
    counted = join_stats(df.select(*by, first), bounds, by).where(below).groupBy(*by, "__bound").agg(F.count("*").alias("__n"))
    sure = counted.where(F.col("__n") >= n).drop("__n")
    return join_stats(df, sure, by).where(F.col("__bound").isNull() | below).drop("__bound")


def sample_batches(
    df: DataFrame,
    n: int = 10000,
    by: list[str] = ["batch_date"],
    order_cols: list[str] = TRANSACTION_COLUMNS,
    split: int = SAMPLE_SPLIT,
) -> DataFrame:
    """The first ``n`` rows of every batch (of the whole frame when ``by`` is empty) under a total order.

    Rows that come too late in a large batch, by their first column alone, are
    left out before any are sorted. Then three levels, so that no task ranks a whole batch:

    1. every input task keeps its own first ``n`` rows per batch (Spark's
       partial window group limit, before any shuffle);
    2. the tasks' results are merged in ``split`` buckets per batch, each
       keeping its first ``n``;
    3. at most ``split * n`` rows per batch are ranked for the final ``n``.

    The first ``n`` of a batch are among the first ``n`` of whichever
    task and bucket they came from, so the result is exact.
    """
    _allow_partial_limit(df, n)
    order = total_order(order_cols)
    if by and isinstance(df.schema[order_cols[0]].dataType, T.NumericType):
        df = _leading_rows(df, n, by, order_cols[0])
    bucket = F.pmod(F.spark_partition_id(), F.lit(split))
    merged = (
        df.withColumn("__bucket", bucket)
        .withColumn("__rn", F.row_number().over(Window.partitionBy(*by, "__bucket").orderBy(*order)))
        .where(F.col("__rn") <= n)
        .drop("__bucket", "__rn")
    )
    final = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return merged.withColumn("__rn", F.row_number().over(final)).where(F.col("__rn") <= n).drop("__rn")


def first_rows(df: DataFrame, n: int, order_cols: list[str] = TRANSACTION_COLUMNS) -> DataFrame:
    """The first ``n`` rows of the frame under the total order, merged in levels like ``sample_batches``."""
    return sample_batches(df, n, by=[], order_cols=order_cols)
