"""Passing on each payment once while deliveries stream in.

A payment is a repeat if its id came in the days just before. Each micro-batch
compares its rows with a table of recently seen ids and writes the
next version of that table, without the ids that are too old to matter: what is
remembered grows with the payments of a few days, not with all history. Both the
passed rows and the table belong to their micro-batch, so one that runs again
after a failure replaces its own results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payprep.schema import TRANSACTION_COLUMNS
from payprep.sources.sinks import read_if_present
from payprep.sources.tables import with_batch_date

#: An id that was absent for so many full days counts as new.
REMEMBERED_DAYS = 3
OUTPUT_COLUMNS = [*TRANSACTION_COLUMNS, "source_file"]


def pass_on_once(rows: DataFrame, seen: DataFrame | None, days: int = REMEMBERED_DAYS) -> DataFrame:
    """The rows of one or more whole days that aren't repeats.

    ``seen`` has the ids of earlier rows with their last day. A row is a
    repeat if its id came one to ``days`` days before, as a repeat or not. Of
    several rows of one id and day the greatest by its columns is passed on,
    null being lowest. Rows without an id are never repeats.
    """
    order = [c for c in OUTPUT_COLUMNS if c != "transaction_id"]
    named = with_batch_date(rows).where(F.col("transaction_id").isNotNull())
    best = named.groupBy("transaction_id", "batch_date").agg(F.max(F.struct(*order)).alias("row"))
    known = best if seen is None else best.unionByName(seen, allowMissingColumns=True)
    before = F.lag("batch_date").over(Window.partitionBy("transaction_id").orderBy("batch_date", F.isnotnull("row")))
    new = known.withColumn("before", before).where(F.col("row").isNotNull() & F.coalesce(F.date_diff("batch_date", "before") > days, F.lit(True)))
    return new.select("transaction_id", "row.*").unionByName(rows.where("transaction_id IS NULL").select(OUTPUT_COLUMNS))


def remember(rows: DataFrame, seen: DataFrame | None, days: int = REMEMBERED_DAYS) -> DataFrame:
    """The ids that a row of the next day can repeat, with their last day."""
    named = with_batch_date(rows).where(F.col("transaction_id").isNotNull()).select("transaction_id", "batch_date")
    last = (named if seen is None else named.unionByName(seen)).groupBy("transaction_id").agg(F.max("batch_date").alias("batch_date"))
    newest = named.agg(F.max("batch_date")).first()[0]
    return last.where(F.col("batch_date") > F.date_sub(F.lit(newest).cast("date"), days)) if newest else last


def run_stream_dedup(spark: SparkSession, rows: DataFrame, state_root: str, out_root: str) -> None:
    """Consume what is available of a payments stream that delivers whole days in order; a later call goes on from there."""

    def process(batch: DataFrame, number: int) -> None:
        batch = batch.select(OUTPUT_COLUMNS).persist()
        # Two versions take turns: the one before this micro-batch stays until the next is complete.
        seen = read_if_present(spark, os.path.join(state_root, "seen", str((number - 1) % 2)))
        pass_on_once(batch, seen).write.mode("overwrite").parquet(os.path.join(out_root, f"part={number}"))
        remember(batch, seen).write.mode("overwrite").parquet(os.path.join(state_root, "seen", str(number % 2)))
        batch.unpersist()

    checkpoint = os.path.join(state_root, "checkpoint")
    rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_passed_on(spark: SparkSession, out_root: str) -> DataFrame:
    """All payments passed on so far."""
    return spark.read.parquet(out_root).select(OUTPUT_COLUMNS)
