"""Built-in Spark expressions for batch names, date text and strict parsing.

Everything here returns a ``Column`` so it stays inside whole-stage codegen;
nothing calls back into Python per row. The expressions behave the same
with ANSI mode on or off: parsing goes through ``try_cast`` behind a
pattern check, so a bad token becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` is the very end of the text; ``$`` would also accept a line end after the match.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAILY_FILE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.txt\z"
SIGNED_DIGITS_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
BLANK_PATTERN = r"^\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def real_date(text: str | Column) -> Column:
    """``text`` as a DATE when it is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def is_real_date_text(text: str | Column) -> Column:
    """True when ``text`` is exactly ``yyyy-MM-dd`` and names a real day."""
    return F.coalesce(real_date(text).isNotNull(), F.lit(False))


def batch_date_from_name(name: str | Column) -> Column:
    """Batch date of a file: the first ten characters of its name as a DATE."""
    return real_date(F.substring(_col(name), 1, 10))


def object_name(key: str | Column) -> Column:
    """The part of an object key or path after its last '/'."""
    return F.substring_index(_col(key), "/", -1)


def is_daily_file_name(name: str | Column) -> Column:
    """True for names ``yyyy-MM-dd.txt`` whose digits name a real date."""
    n = _col(name)
    return F.coalesce(
        n.rlike(DAILY_FILE_PATTERN) & is_real_date_text(F.substring(n, 1, 10)),
        F.lit(False),
    )


def date_text(batch_date: str | Column) -> Column:
    """A DATE written as zero-padded ``yyyy-MM-dd`` text (a plain cast, cheaper than a formatter)."""
    return _col(batch_date).cast("string")


def midnight_text(batch_date: str | Column, zero_pad: bool = True) -> Column:
    """Midnight of a batch date as datetime text.

    ``zero_pad=False`` writes month and day without leading zeros, which is
    how a naive string build of the date looks (``2019-8-2 00:00:00``).
    """
    pattern = "yyyy-MM-dd" if zero_pad else "y-M-d"
    return F.concat(F.date_format(_col(batch_date), pattern), F.lit(" 00:00:00"))


def datetime_date_part(datetime_text: str | Column) -> Column:
    """Text before the first space of a datetime string, or all of it if none."""
    return F.substring_index(_col(datetime_text), " ", 1)


def is_blank(line: str | Column) -> Column:
    """True for a line of white space only."""
    return _col(line).rlike(BLANK_PATTERN)


def unwrap_quotes(field: str | Column) -> Column:
    """Remove one pair of double quotes that wraps a whole field."""
    f = _col(field)
    wrapped = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    return F.when(wrapped, F.substr(f, F.lit(2), F.length(f) - 2)).otherwise(f)


def parse_digits(field: str | Column, type_name: str) -> Column:
    """Optionally signed digits as an integral type; NULL if not digits or out of range."""
    f = _col(field)
    return F.when(f.rlike(SIGNED_DIGITS_PATTERN), f.try_cast(type_name))


def parse_decimal(field: str | Column) -> Column:
    """A plain decimal number or ``NaN`` as DOUBLE; NULL for anything else."""
    f = _col(field)
    return (
        F.when(f == F.lit("NaN"), F.lit(float("nan")))
        .when(f.rlike(DECIMAL_PATTERN), f.try_cast("double"))
    )
