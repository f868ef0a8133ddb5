"""Reading delivered transaction files from storage.

Files are read as lines. The first line of each file is its header and is
skipped whatever it holds, even nothing; blank lines are dropped, fields bind
by position and extra fields are ignored. A line is split on every comma; the
strict typed parse of ``payprep.sources.parsing`` then unwraps quotes and
turns bad tokens into NULL. Any Hadoop URI works as a root.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from payprep.functions.columns import batch_date_from_name, is_blank, is_daily_file_name, object_name
from payprep.operators.smalljoin import small_table
from payprep.sources.catalog import daily_files, list_objects
from payprep.sources.inference import infer_columns
from payprep.sources.parsing import field_columns, split_fields, typed_rows
from payprep.sources.sinks import stored

DAILY_GLOB = "????-??-??.txt"


def relative_key(path_col: F.Column, root: str) -> F.Column:
    """The part of a file's URI after ``root`` (its object key), whatever scheme prefixes it."""
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(path_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(base) + r"/(.*)$", 1)


def file_lines(reader: DataFrameReader | DataStreamReader, root: str, glob: str) -> DataFrame:
    """Every line under ``root`` with its file's key, and the place in the file where its part begins.

    Spark gives paths as URIs; a key is decoded, and a plus sign in it stays one.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
    return lines.select(F.col("value").alias("line"), relative_key(path, root).alias("file_key"), F.col("_metadata.file_block_start").alias("part_start"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``file_lines`` with a ``number`` that grows along each part of a file."""
    return lines.withColumn("number", F.monotonically_increasing_id())


def first_lines(numbered: DataFrame) -> DataFrame:
    """One row per file of ``numbered_lines``: its key and the number of its ``first`` line, the lowest in its first part."""
    return numbered.where("part_start = 0").groupBy("file_key").agg(F.min("number").alias("first"))


def data_rows(numbered: DataFrame, files: DataFrame, keep: list[str] = ["file_key"]) -> DataFrame:
    """Typed rows of ``numbered_lines``: every line but the first of each file in ``files``, without blank ones.

    ``files`` are ``first_lines``. They go to every task, as they take less room
    than the listing that Spark holds anyway, so the lines are not shuffled.
    """
    body = numbered.join(F.broadcast(files), "file_key").where((F.col("number") != F.col("first")) & ~is_blank("line"))
    return typed_rows(body, keep=keep)


def read_csv_typed(spark: SparkSession, root: str, glob: str = "*.txt") -> DataFrame:
    """Typed rows of every file under ``root`` matching ``glob``, tagged with ``file_key``.

    Line 1 of each file is skipped whatever it holds; no row is rejected
    for a bad field.
    """
    lines = numbered_lines(file_lines(spark.read, root, glob))
    return data_rows(lines, first_lines(lines))


def read_csv_inferred(spark: SparkSession, root: str, glob: str = DAILY_GLOB) -> DataFrame:
    """Column names and types that each file under ``root`` gives by its own header and values."""
    lines = numbered_lines(file_lines(spark.read, root, glob))
    numbered = lines.join(first_lines(lines), "file_key").withColumn("line_no", F.when(F.col("number") == F.col("first"), 1).otherwise(2))
    return infer_columns(numbered)


def read_text_split(spark: SparkSession, root: str, glob: str = "*.txt") -> DataFrame:
    """Every line holding a comma, split into nine text fields, headers included."""
    lines = file_lines(spark.read, root, glob).where(F.col("line").contains(","))
    return lines.select(*field_columns(split_fields(F.col("line"))), "file_key")


def daily_rows(lines: DataFrame) -> DataFrame:
    """Typed rows of the daily files among ``file_lines``, with ``source_file`` and ``batch_date``.

    The files are opened once, and their lines parsed once: cleaning and audits
    read the rows several times, and opening many small files takes longer than reading them.
    A name is checked and its date read once per file, not for every line.
    """
    lines = stored(numbered_lines(lines), "lines")
    name = object_name(F.col("file_key"))
    dated = first_lines(lines).withColumn("batch_date", F.when(is_daily_file_name(name), batch_date_from_name(name)))
    rows = data_rows(lines, small_table(dated)[0].where("batch_date IS NOT NULL"), keep=["file_key", "batch_date"])
    return stored(rows.withColumnRenamed("file_key", "source_file"), "rows")


def read_batches(
    spark: SparkSession, root: str, names: list[str] | None = None, first: int | None = None
) -> DataFrame:
    """Typed rows of every daily batch file under ``root``, read once.

    Only names of the form ``yyyy-MM-dd.txt`` are listed, and of these only
    real dates (and those in ``names``, if given) give rows, so the training
    extract, unfinished uploads and impossible dates never do. ``first=n``
    keeps only the ``n`` files with the smallest names. ``source_file`` is the
    object key relative to ``root`` and ``batch_date`` the date in its name.
    """
    lines = file_lines(spark.read, root, DAILY_GLOB)
    if names is not None:
        lines = lines.where(object_name(F.col("file_key")).isin(names))
    if first is not None:
        listing = daily_files(list_objects(spark, root))
        if names is not None:
            listing = listing.where(F.col("name").isin(names))
        chosen = listing.orderBy("name", "path").limit(first).select(relative_key(F.col("path"), root))
        lines = lines.where(F.col("file_key").isin([r[0] for r in chosen.collect()]))
    return daily_rows(lines)
