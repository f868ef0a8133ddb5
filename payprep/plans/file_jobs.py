"""Queries over the gateway delivery: the object listing and the lines of delivered files.

``batch_files`` is the bucket's object listing and ``payment_lines`` the
lines of every delivered object. These queries classify the listing,
check file headers and malformed lines, and read, audit and clean the
daily files. Functions taking a ``files_root`` read real files from
storage; the others read the stored tables of a data folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.operators import audit
from payprep.plans import cleaning
from payprep.schema import CLEAN_COLUMNS, TRANSACTION_COLUMNS
from payprep.sources import catalog, files, inference, lines
from payprep.sources.tables import read_lines, read_listing

FILE_KEY = ["source_file", "batch_date"]


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return catalog.listing_from_table(read_listing(spark, root))


def list_batches(spark: SparkSession, root: str) -> DataFrame:
    """Delivered objects other than the training extract and empty ones, with batch dates."""
    return catalog.list_batches(_listing(spark, root))


def rejected_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed objects the batch reader skips, with the reason."""
    return catalog.rejected_files(_listing(spark, root))


def new_batch_files(spark: SparkSession, root: str, since: dt.datetime) -> DataFrame:
    """Daily files that arrived after ``since`` (a UTC time), in arrival order."""
    return catalog.new_files(_listing(spark, root), since)


def audit_file_headers(spark: SparkSession, root: str) -> DataFrame:
    """Kind of first line of every daily file, and whether it starts with a byte-order mark."""
    return lines.file_headers(read_lines(spark, root), _listing(spark, root))


def csv_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of daily files that do not parse cleanly, with the reason."""
    return lines.malformed_lines(read_lines(spark, root), _listing(spark, root))


def read_batches_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the daily files, parsed from the stored lines table."""
    return lines.read_batches_from_lines(read_lines(spark, root), _listing(spark, root))


def read_batch_files(spark: SparkSession, files_root: str) -> DataFrame:
    """Typed rows of the daily files under ``files_root``, read from storage."""
    return files.read_batches(spark, files_root).select(*CLEAN_COLUMNS)


def clean_capped_files(spark: SparkSession, files_root: str) -> DataFrame:
    """Every daily file read as delivered, cleaned and capped with the file as the batch."""
    rows = files.read_batches(spark, files_root)
    return cleaning.clean_capped(rows, by=["source_file"]).select(*CLEAN_COLUMNS)


def audit_files_report(spark: SparkSession, files_root: str) -> DataFrame:
    """The failing checks of each delivered daily file, before any cleaning."""
    rows = files.read_batches(spark, files_root)
    return audit.audit_report(rows, by=FILE_KEY)


def read_csv_typed(spark: SparkSession, files_root: str) -> DataFrame:
    """Typed rows of every ``.txt`` file under ``files_root``, header lines skipped."""
    return files.read_csv_typed(spark, files_root).select(*TRANSACTION_COLUMNS, "file_key")


def infer_file_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types that each daily file gives by its own header and values."""
    daily = lines.restrict_to(read_lines(spark, root), lines.daily_file_keys(_listing(spark, root)))
    return inference.infer_columns(daily)


def read_text_split(spark: SparkSession, files_root: str) -> DataFrame:
    """Lines holding a comma in every ``.txt`` file, as nine text fields."""
    return files.read_text_split(spark, files_root)


def lines_of_txt_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every ``.txt`` object, parsed from the stored lines table."""
    table = read_lines(spark, root).where(F.col("file_key").endswith(".txt"))
    return lines.parse_lines(table)


def read_text_split_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding a comma of every ``.txt`` object, as nine text fields, from the lines table."""
    return lines.split_text_lines(read_lines(spark, root))


def gateway_arrival_delay(spark: SparkSession, root: str) -> DataFrame:
    """Hours each daily file arrived after the end of its day."""
    return catalog.arrival_delay(_listing(spark, root))


def clean_trimmed_files(spark: SparkSession, files_root: str) -> DataFrame:
    """Every daily file read as delivered, cleaned and trimmed with the file as the batch."""
    rows = files.read_batches(spark, files_root)
    return cleaning.clean_trimmed(rows, by=["source_file"]).select(*CLEAN_COLUMNS)
