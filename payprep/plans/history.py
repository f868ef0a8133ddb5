"""A table with the current version of every transaction, kept up to date as files arrive.

A transaction may be delivered late, twice, or again with changed values. Its
current version is the one from the file with the greatest name, and among
different rows there the greatest by its columns, so the order in which files
are taken in doesn't matter. The table is partitioned by the day on which the
transaction took place; an update rewrites only the days that gain or lose a
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.functions.columns import datetime_date_part, real_date
from payprep.schema import TRANSACTION_COLUMNS
from payprep.session import scratch_path
from payprep.sources import sinks
from payprep.sources.tables import with_batch_date

HISTORY_COLUMNS = [*TRANSACTION_COLUMNS, "source_file", "event_date"]


def current_versions(rows: DataFrame) -> DataFrame:
    """One row per transaction id: the current one of its versions, with its ``event_date``.

    The event date is the date that ``tx_datetime`` begins with, or the file's
    where it begins with none; null if the file's name holds none either.
    """
    order = ["source_file", *(c for c in TRANSACTION_COLUMNS if c != "transaction_id")]
    newest = rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(F.max(F.struct(*order)).alias("v"))
    dated = with_batch_date(newest.select("transaction_id", "v.*"))
    return dated.withColumn("event_date", F.coalesce(real_date(datetime_date_part("tx_datetime")), "batch_date")).select(*HISTORY_COLUMNS)


def update_history(spark: SparkSession, rows: DataFrame, root: str) -> list:
    """Take the rows of newly delivered files into the history under ``root``; returns the days rewritten.

    Rows without an id are kept under ``<root>/unidentified`` by file. Taking
    in a file again changes nothing. The new state of the touched days is
    complete in the shared folder before any of them is replaced.
    """
    unnamed = rows.where(F.col("transaction_id").isNull()).select(*TRANSACTION_COLUMNS, "source_file")
    sinks.write_batches(unnamed, f"{root}/unidentified", by="source_file")
    fresh = current_versions(rows)
    days = fresh.select("event_date")
    known = read_history(spark, root)
    if known is not None:
        days = days.union(known.join(fresh, "transaction_id", "left_semi").select("event_date"))
    days = [r[0] for r in days.distinct().collect()]
    if known is not None:
        undated = F.isnull("event_date") & F.lit(None in days)
        fresh = fresh.union(known.where(undated | F.col("event_date").isin([day for day in days if day])))
    staged = scratch_path(spark, "history")
    current_versions(fresh).write.parquet(staged)
    sinks.write_batches(spark.read.parquet(staged), f"{root}/current", batches=days, by="event_date")
    return days


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The current versions under ``root``, or None before the first update."""
    return sinks.read_if_present(spark, f"{root}/current", HISTORY_COLUMNS)
