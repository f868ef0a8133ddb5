"""The object listing of a bucket: which objects are daily batch files.

A listing has one row per object: ``path`` (the object key), ``length``
(bytes) and ``modificationTime`` (arrival). It comes either from the file
system itself (``list_objects``, Spark's ``binaryFile`` source without the
``content`` column, so only metadata is read) or from a stored listing
table (``listing_from_table``). Everything after that is ordinary
DataFrame work, so a bucket with millions of objects is classified in
parallel.

Daily batch files are named ``yyyy-MM-dd.txt`` after a real date and are
not empty. Other objects are skipped with a reason: ``empty``,
``excluded`` (the training extract), ``bad_name`` or ``bad_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.functions.columns import (
    DAILY_FILE_PATTERN,
    batch_date_from_name,
    is_daily_file_name,
    object_name,
)
from payprep.operators.ranking import global_rank
from payprep.schema import TRAINING_EXTRACT


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size and modification time, contents unread."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )


def listing_from_table(listing: DataFrame) -> DataFrame:
    """A stored listing (``file_key``, ``byte_size``, ``last_modified``) in listing form."""
    return listing.select(
        F.col("file_key").alias("path"),
        F.col("byte_size").alias("length"),
        F.col("last_modified").alias("modificationTime"),
    )


def skip_reason(path_col: str = "path", length_col: str = "length") -> F.Column:
    """The first reason an object is not read as a daily file, or NULL for daily files."""
    name = object_name(F.col(path_col))
    return (
        F.when(F.col(length_col) == 0, F.lit("empty"))
        .when(name == F.lit(TRAINING_EXTRACT), F.lit("excluded"))
        .when(~name.rlike(DAILY_FILE_PATTERN), F.lit("bad_name"))
        .when(~is_daily_file_name(name), F.lit("bad_date"))
    )


def daily_files(listing: DataFrame) -> DataFrame:
    """Daily batch files of a listing, with ``name`` and ``batch_date``."""
    return (
        listing.where((F.col("length") > 0) & is_daily_file_name(object_name(F.col("path"))))
        .withColumn("name", object_name(F.col("path")))
        .withColumn("batch_date", batch_date_from_name(F.col("name")))
    )


def list_batches(listing: DataFrame, exclude: tuple[str, ...] = (TRAINING_EXTRACT,)) -> DataFrame:
    """Delivered objects without the excluded names (the training extract) and empty objects, by path.

    ``batch_date`` is NULL when the name's first ten characters are not a
    real ``yyyy-MM-dd`` date.
    """
    name = object_name(F.col("path"))
    return (
        listing.where((F.col("length") > 0) & ~name.isin(list(exclude)))
        .select(
            name.alias("source_file"),
            batch_date_from_name(name).alias("batch_date"),
            F.col("path"),
            F.col("length").cast("long").alias("length"),
        )
        .orderBy("path")
    )


def rejected_files(listing: DataFrame) -> DataFrame:
    """Objects the batch reader skips, each with the first reason that applies."""
    return listing.select("path", skip_reason().alias("reason")).where(F.col("reason").isNotNull())


def new_files(listing: DataFrame, since) -> DataFrame:
    """Daily files modified after ``since``, ranked by arrival (ties broken by path)."""
    fresh = daily_files(listing).where(F.col("modificationTime") > F.lit(since))
    ranked = global_rank(
        fresh.select("path", "batch_date", F.col("modificationTime").alias("last_modified")),
        [F.col("last_modified").asc(), F.col("path").asc()],
        "arrival_rank",
    )
    return ranked.select("path", "batch_date", "last_modified", "arrival_rank")


def arrival_delay(listing: DataFrame) -> DataFrame:
    """Hours between the end of each daily file's day (midnight UTC) and its arrival.

    Both ends are absolute instants in microseconds, so the session's time
    zone does not move the result.
    """
    day_end_micros = (F.unix_date(F.col("batch_date")).cast("long") + 1) * F.lit(86_400_000_000)
    delay = (F.unix_micros(F.col("modificationTime")) - day_end_micros) / F.lit(3.6e9)
    return daily_files(listing).select(
        "path",
        "batch_date",
        F.col("modificationTime").alias("last_modified"),
        delay.alias("delay_hours"),
    )
