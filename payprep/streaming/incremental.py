"""Incremental cleaning of daily files as they arrive in a bucket.

Structured Streaming's file source lists the watched folder, takes files
it has not seen in arrival (modification-time) order and records each
processed file in its checkpoint, so a stopped job resumes where it left
off and never reads a file twice. Each micro-batch holds whole files; the
file is the batch for every threshold, so a file's result never depends
on which micro-batch carried it.

Every file's clean rows are written to their own partition
``batch_date=<date>/source_file=<key>`` with dynamic overwrite: a
replayed micro-batch rewrites exactly the partitions it wrote before, and
files of other runs are never touched. A run that finds no new file
writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payprep.plans import cleaning
from payprep.schema import CLEAN_COLUMNS
from payprep.sources.files import DAILY_GLOB, daily_rows, file_lines


#: Bytes of files that a micro-batch takes in, if their number isn't limited.
BATCH_BYTES = 1 << 30


def daily_file_stream(spark: SparkSession, watch_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of new daily files under ``watch_root``.

    Every micro-batch has fixed costs, so by default its size is limited, not its number of files.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return file_lines(spark.readStream.option(*limit).option("maxFileAge", "36500d"), watch_root, DAILY_GLOB)


def write_file_partitions(clean: DataFrame, out_root: str) -> None:
    """Write clean rows partitioned by batch date and file, replacing only those files' partitions."""
    (
        clean.repartition("batch_date", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_date", "source_file")
        .parquet(out_root)
    )


def clean_files_batch(batch: DataFrame, out_root: str) -> int:
    """Clean one micro-batch of whole files and write each file's partition; returns the rows read."""
    rows = daily_rows(batch)
    write_file_partitions(cleaning.clean_capped(rows, by=["source_file"]).select(*CLEAN_COLUMNS), out_root)
    return rows.count()


def run_incremental(
    spark: SparkSession,
    watch_root: str,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> int:
    """Clean every daily file not processed before, then stop; returns the rows read.

    Runs with an ``availableNow`` trigger, so each call processes what has
    arrived since the previous call and ends.
    """
    rows_read = []
    stream = daily_file_stream(spark, watch_root, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: rows_read.append(clean_files_batch(df, out_root)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(rows_read)


def read_incremental_output(spark: SparkSession, out_root: str) -> DataFrame:
    """The rows the incremental job has written so far."""
    return spark.read.parquet(out_root).select(*CLEAN_COLUMNS)
