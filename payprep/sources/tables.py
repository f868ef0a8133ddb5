"""Loading the stored tables of a data folder.

A data folder holds one Parquet dataset per table: ``payments`` (typed rows
of the daily files with their ``source_file``), ``payment_lines`` (raw text
lines of delivered gateway files), ``batch_files`` (the object listing of
the gateway folders) and ``batch_manifest`` (the file names a cleaning run
is asked to process).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.functions.columns import batch_date_from_name
from payprep.schema import TRANSACTION_COLUMNS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than there are cores over all of them.

    A small table stored as one or two row groups is read by as many
    tasks; the row rules and parsing that follow are CPU work, so a
    round-robin repartition lets every core share it. A large table
    already scans in many partitions and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def with_batch_date(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add ``batch_date``: the first ten characters of the file name as a DATE."""
    return df.withColumn("batch_date", batch_date_from_name(F.col(name_col)))


def read_payments(spark: SparkSession, root: str, batch_date: bool = True) -> DataFrame:
    """The typed transaction rows with ``source_file`` and, by default, ``batch_date``."""
    df = read_table(spark, root, "payments").select(*TRANSACTION_COLUMNS, "source_file")
    return with_batch_date(df) if batch_date else df


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of delivered files: ``file_key``, ``line_no``, ``line``."""
    return spread(read_table(spark, root, "payment_lines"))


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    """The stored object listing: ``file_key``, ``byte_size``, ``last_modified``, ``etag``."""
    return read_table(spark, root, "batch_files")


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning manifest: ``entry_no``, ``file_name``."""
    return read_table(spark, root, "batch_manifest")
