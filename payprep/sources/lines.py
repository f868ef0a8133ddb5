"""Gateway files held as a table of lines.

Delivered files can be landed as rows ``(file_key, line_no, line)``, one
per physical line. These functions read such a table the way the batch
reader reads the files themselves: line 1 of each file is its header and
is skipped whatever it holds, blank lines are dropped, and every other
line is split on commas into the nine schema fields. Lines of one file
need not be in one partition; nothing here groups by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.functions.columns import batch_date_from_name, is_blank, object_name
from payprep.operators.smalljoin import bounded
from payprep.schema import STANDARD_HEADER, TRANSACTION_SCHEMA
from payprep.sources.catalog import daily_files
from payprep.sources.parsing import any_bad_field, field_columns, split_fields, typed_rows

BOM = "\ufeff"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that are not blank."""
    return lines.where((F.col("line_no") > 1) & ~is_blank("line"))


def restrict_to(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Lines of the files in ``keys`` (a one-column ``file_key`` table of bounded size)."""
    return lines.join(bounded(keys), "file_key", "left_semi")


def daily_file_keys(listing: DataFrame) -> DataFrame:
    """Keys of the daily batch files of a listing."""
    return daily_files(listing).select(F.col("path").alias("file_key"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of every file's data lines, tagged with ``file_key``."""
    return typed_rows(data_lines(lines), keep=["file_key"])


def read_batches_from_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Typed rows of the daily files only, with ``source_file`` (the key) and ``batch_date``."""
    rows = parse_lines(restrict_to(lines, daily_file_keys(listing)))
    return rows.withColumnRenamed("file_key", "source_file").withColumn(
        "batch_date", batch_date_from_name(object_name(F.col("source_file")))
    )


def file_headers(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Line 1 of every daily file: the expected header, another separator, or other text."""
    first = restrict_to(lines.where(F.col("line_no") == 1), daily_file_keys(listing))
    text = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    kind = (
        F.when(text == F.lit(STANDARD_HEADER), F.lit("standard"))
        .when(~text.contains(","), F.lit("no_comma"))
        .otherwise(F.lit("other"))
    )
    return first.select("file_key", kind.alias("header_kind"), F.col("line").startswith(BOM).alias("has_bom"))


def malformed_lines(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Data lines of daily files that do not parse cleanly into the nine typed fields.

    ``field_count`` when a line does not have exactly nine fields, else
    ``bad_value`` when a non-empty field does not parse as its type.
    """
    body = data_lines(restrict_to(lines, daily_file_keys(listing)))
    fields = split_fields(F.col("line"))
    reason = (
        F.when(F.size(fields) != len(TRANSACTION_SCHEMA.fields), F.lit("field_count"))
        .when(any_bad_field(fields), F.lit("bad_value"))
    )
    return body.select("file_key", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def split_text_lines(lines: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Every line holding a comma of the files whose key ends in ``suffix``, as nine text fields.

    Headers are included; empty fields stay ``''``, quotes and spaces are
    kept, fields beyond the last are NULL and extra ones are ignored. A
    byte-order mark that starts a file is not part of its text.
    """
    chosen = lines.where(F.col("file_key").endswith(suffix) & F.col("line").contains(","))
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BOM}", "")).otherwise(F.col("line"))
    return chosen.select(*field_columns(split_fields(text)), "file_key")
