"""How many different customers paid in any span of days, from one small summary per day.

A summary is a HyperLogLog sketch: of fixed size however many payments it has
seen, and sketches of several days combine into that of all of them. Taking in
a day touches that day's summary only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payprep.operators.rules import apply_row_rules
from payprep.sources import sinks

#: Sketches have 2 ** PRECISION registers of a byte each; the standard error is 1.04 / sqrt of that, here 0.8%.
PRECISION = 14


def store_daily_customers(payments: DataFrame, root: str) -> None:
    """Write a summary of the cleaned customers of each batch in ``payments`` to ``root``, replacing those of the same batches."""
    daily = apply_row_rules(payments).groupBy("batch_date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))
    sinks.write_batches(daily, root)


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """The approximate number of different customers in every span from one stored day to another."""
    days = sinks.read_written(spark, root, ["batch_date", "customers"])
    first = days.select(F.col("batch_date").alias("first_day"))
    spans = days.join(first, F.col("first_day") <= F.col("batch_date"))
    grown = Window.partitionBy("first_day").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    n = F.hll_sketch_estimate(F.hll_union_agg("customers").over(grown)).cast("double")
    return spans.select("first_day", F.col("batch_date").alias("last_day"), n.alias("n_customers"))
