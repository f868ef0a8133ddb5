"""Typed transaction columns from text fields.

A field wrapped in double quotes is unwrapped; an empty field is missing;
ids must be optionally signed digits within BIGINT, the other integers
within INT, the amount a plain decimal or ``NaN``; the datetime is kept as
text. Anything else becomes NULL, so no row is rejected for a bad field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payprep.functions.columns import parse_decimal, parse_digits, unwrap_quotes
from payprep.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA


def clean_field(field: Column) -> Column:
    """The field's text without wrapping quotes; NULL when empty."""
    return F.nullif(unwrap_quotes(field), F.lit(""))


def typed_value(value: Column, data_type: T.DataType) -> Column:
    """A text field without wrapping quotes, parsed strictly into ``data_type``; NULL when empty."""
    if isinstance(data_type, T.LongType):
        return parse_digits(value, "bigint")
    if isinstance(data_type, T.IntegerType):
        return parse_digits(value, "int")
    if isinstance(data_type, T.DoubleType):
        return parse_decimal(value)
    return F.nullif(value, F.lit(""))


def typed_field(field: Column, data_type: T.DataType) -> Column:
    """A text field parsed strictly into ``data_type``."""
    return typed_value(unwrap_quotes(field), data_type)


def bad_field(field: Column, data_type: T.DataType) -> Column:
    """True when a non-empty field does not parse as ``data_type``; text never fails."""
    if isinstance(data_type, T.StringType):
        return F.lit(False)
    present = clean_field(field).isNotNull()
    return F.coalesce(present & typed_field(field, data_type).isNull(), F.lit(False))


def any_bad_field(fields: Column) -> Column:
    """True when one of the first nine fields is non-empty and does not parse as its type.

    Written as one higher-order expression over the split fields, so each
    field is unwrapped and tested once per row, wherever the optimizer
    places the expression.
    """
    types = [f.dataType for f in TRANSACTION_SCHEMA.fields]

    def bad(x: Column, i: Column) -> Column:
        check = F.lit(False)
        for pos, data_type in enumerate(types):
            check = F.when(i == pos, bad_field(x, data_type)).otherwise(check)
        return check

    flags = F.transform(F.slice(fields, 1, len(types)), bad)
    return F.exists(flags, lambda b: b)


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, keeping empty ones."""
    return F.split(line, ",", -1)


def field_columns(fields: Column) -> list[Column]:
    """The nine schema columns as text from an array of fields; NULL beyond the last field."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(TRANSACTION_COLUMNS)]


def typed_rows(lines: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Parse each ``line`` into the typed transaction schema.

    Quotes are removed from all fields at once, and only where a line has any:
    with that repeated for each column, the generated code grows too large for
    the JVM to compile, and parsing takes twice as long.
    """
    line = F.col("line")
    fields = F.when(line.contains('"'), F.transform(split_fields(line), unwrap_quotes)).otherwise(split_fields(line))
    return lines.select(fields.alias("fields"), *keep).select(
        *[typed_value(F.get("fields", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(TRANSACTION_SCHEMA.fields)],
        *keep,
    )
