"""Cleaning payments that arrive as a stream of rows, in any order.

A batch can only be capped once all of its rows are known. Each
micro-batch therefore lands its rows in a staging table partitioned by
batch date and micro-batch id (dynamic overwrite, so a replayed
micro-batch rewrites its own partition and nothing is counted twice).
The dates each micro-batch carried go to a small arrivals table, so
finding the dates to emit never reads the staged rows. Rows arrive in any
order, so they never show that a date is complete; only the sender knows. A
batch date is emitted - cleaned, capped over all its staged rows (read by
partition) and written with dynamic partition overwrite - once the caller
names it as closed, or declares the whole input finished. Each date is cleaned
once, unless rows for it arrive after it was closed: then it is emitted again,
replacing its partition. So the final output equals the batch job on the whole
table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from payprep.plans import cleaning
from payprep.schema import CLEAN_COLUMNS
from payprep.sources import sinks
from payprep.sources.tables import with_batch_date

EPOCH = "_epoch"


def _paths(state_root: str) -> dict:
    return {
        "rows": os.path.join(state_root, "rows"),
        "arrivals": os.path.join(state_root, "arrivals"),
        "emitted": os.path.join(state_root, "emitted"),
        "checkpoint": os.path.join(state_root, "checkpoint"),
    }


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stage_rows(batch: DataFrame, epoch_id: int, rows_root: str, arrivals_root: str | None = None) -> None:
    """Land one micro-batch's rows under (batch_date, micro-batch id), replacing a replay.

    The batch dates the micro-batch carried are recorded in a small
    arrivals table, so deciding which dates are complete never reads the
    staged rows. They are observed while the rows are written, so these are
    read once and never held in memory.
    """
    seen = Observation()
    rows = with_batch_date(batch).withColumn(EPOCH, F.lit(int(epoch_id)))
    (
        rows.observe(seen, F.collect_set("batch_date").alias("dates"), F.max(F.isnull("batch_date")).alias("undated"))
        .hint("rebalance", "batch_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date", EPOCH)
        .parquet(rows_root)
    )
    arrivals_root = arrivals_root or os.path.join(os.path.dirname(rows_root.rstrip("/")), "arrivals")
    dates = [*seen.get["dates"], *([None] if seen.get["undated"] else [])]
    (
        batch.sparkSession.createDataFrame([(date, int(epoch_id)) for date in dates], f"batch_date date, {EPOCH} int")
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(arrivals_root)
    )


def emit_complete(spark: SparkSession, state_root: str, out_root: str, closed: Iterable[dt.date] = (), finished: bool = False) -> list:
    """Clean and write the ``closed`` batch dates, or all if ``finished``, whose staged rows changed since they were emitted."""
    paths = _paths(state_root)
    arrivals = _read_if_present(spark, paths["arrivals"])
    if arrivals is None:
        return []
    latest = arrivals.groupBy("batch_date").agg(F.max(EPOCH).alias("through"))
    emitted = _read_if_present(spark, paths["emitted"])
    if emitted is not None:
        done = emitted.groupBy("batch_date").agg(F.max("through").alias("done"))
        latest = latest.join(done, "batch_date", "left")
    else:
        latest = latest.withColumn("done", F.lit(None).cast("long"))
    pending = latest.where(F.col("done").isNull() | (F.col("through") > F.col("done")))
    if not finished:
        pending = pending.where(F.col("batch_date").isin(list(closed)))
    todo = pending.select("batch_date", "through").collect()
    if not todo:
        return []
    dates = [r["batch_date"] for r in todo]
    rows = spark.read.parquet(paths["rows"]).where(F.col("batch_date").isin(dates)).drop(EPOCH)
    clean = cleaning.clean_capped(rows).select(*CLEAN_COLUMNS)
    sinks.write_batches(clean, out_root, batches=dates)
    marks = spark.createDataFrame([(r["batch_date"], int(r["through"])) for r in todo], "batch_date date, through long")
    (
        marks.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date")
        .parquet(paths["emitted"])
    )
    return dates


def run_stream_clean(
    spark: SparkSession,
    rows: DataFrame,
    state_root: str,
    out_root: str,
    closed: Iterable[dt.date] = (),
    finished: bool = False,
) -> list:
    """Consume what is available of a payments row stream, then emit the complete batches.

    ``rows`` is a streaming DataFrame with the nine schema columns and
    ``source_file``. ``closed`` names the batch dates whose rows have all been
    sent; with ``finished=True`` that is every date. Returns the dates emitted.
    """
    paths = _paths(state_root)

    def process(batch: DataFrame, epoch_id: int) -> None:
        stage_rows(batch, epoch_id, paths["rows"], paths["arrivals"])

    query = (
        rows.writeStream.foreachBatch(process)
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return emit_complete(spark, state_root, out_root, closed, finished)
