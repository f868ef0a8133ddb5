"""Columns and types that delivered files declare by their own header and values.

Each value rules out the types that it doesn't fit. What the values of a column
rule out together is a bitwise "or", so tasks combine partial results in any
order, and no file passes through one task or the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payprep.functions.columns import DECIMAL_PATTERN, is_blank, is_real_date_text, parse_digits, unwrap_quotes
from payprep.sources.lines import BOM
from payprep.sources.parsing import clean_field, split_fields

TIME_PATTERN = r"^.{10} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _is_timestamp(value: Column) -> Column:
    text = F.ltrim(value)
    return text.rlike(TIME_PATTERN) & is_real_date_text(F.substring(text, 1, 10))


#: What a value must satisfy to be of a type, the narrowest type first.
TYPE_TESTS = {
    "int": lambda v: parse_digits(v, "int").isNotNull(),
    "bigint": lambda v: parse_digits(v, "bigint").isNotNull(),
    "double": lambda v: (v == "NaN") | v.rlike(DECIMAL_PATTERN),
    "timestamp": _is_timestamp,
}


def ruled_out(value: Column) -> Column:
    """One bit for each type that ``value`` doesn't fit."""
    bits = [F.when(fits(value), 0).otherwise(1 << n) for n, fits in enumerate(TYPE_TESTS.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def narrowest_type(bits: Column) -> Column:
    """The first type that no value has ruled out; text fits everything, and a column without values is text."""
    open_ = [F.when(bits.bitwiseAND(1 << n) == 0, F.lit(name)) for n, name in enumerate(TYPE_TESTS)]
    return F.coalesce(*open_, F.lit("string"))


def infer_columns(lines: DataFrame) -> DataFrame:
    """One row per field of each file's header: ``position`` from 1, ``column_name`` and ``column_type``.

    ``lines`` has ``file_key``, ``line_no`` and ``line``. Line 1 is the header,
    whatever it holds. All others are data, in any order; blank ones are left
    out. Quotes that wrap a field are removed, empty fields have no say, and
    fields beyond the header's are ignored.
    """
    header = F.transform(split_fields(F.regexp_replace("line", f"^{BOM}", "")), unwrap_quotes)
    named = lines.where("line_no = 1").select("file_key", F.posexplode(header).alias("position", "column_name"))
    data = lines.where((F.col("line_no") > 1) & ~is_blank("line"))
    values = data.select("file_key", F.posexplode(F.transform(split_fields(F.col("line")), clean_field)).alias("position", "value"))
    typed = values.where(F.col("value").isNotNull()).groupBy("file_key", "position").agg(F.bit_or(ruled_out(F.col("value"))).alias("bits"))
    return named.join(typed, ["file_key", "position"], "left").select(
        "file_key", (F.col("position") + 1).alias("position"), "column_name", narrowest_type(F.col("bits")).alias("column_type")
    )
