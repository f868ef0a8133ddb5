"""Column expressions shared by the readers, rules and audits."""

from payprep.functions.columns import (
    batch_date_from_name,
    date_text,
    datetime_date_part,
    is_daily_file_name,
    is_real_date_text,
    midnight_text,
    object_name,
    parse_decimal,
    parse_digits,
    real_date,
    unwrap_quotes,
)

__all__ = [
    "batch_date_from_name",
    "date_text",
    "datetime_date_part",
    "is_daily_file_name",
    "is_real_date_text",
    "midnight_text",
    "object_name",
    "parse_decimal",
    "parse_digits",
    "real_date",
    "unwrap_quotes",
]
