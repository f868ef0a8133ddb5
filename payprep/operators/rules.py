"""Row rules of the cleaning jobs: drop, require and fill.

Each rule exists twice: as a predicate or expression (so rules can be
counted, explained and fused into one aggregate) and as a
``DataFrame -> DataFrame`` operator that chains with ``DataFrame.transform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payprep.functions.columns import datetime_date_part, date_text, midnight_text
from payprep.schema import REQUIRED_COLUMNS, SECONDS_PER_DAY, TIME_COLUMNS


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds)


# Predicates: True when a row breaks the rule. They are never NULL.

def missing_any(cols: list[str] = REQUIRED_COLUMNS) -> Column:
    """Some of ``cols`` is NULL (or NaN, for floating-point columns)."""
    return _any([F.col(c).isNull() for c in cols])


def negative(col: str = "customer_id") -> Column:
    """``col`` is below zero; NULL is not negative."""
    return F.coalesce(F.col(col) < 0, F.lit(False))


def missing_all(cols: list[str] = TIME_COLUMNS) -> Column:
    """Every one of ``cols`` is NULL."""
    return _all([F.col(c).isNull() for c in cols])


def filled_datetime(col: str = "tx_datetime", batch_col: str = "batch_date", zero_pad: bool = True) -> Column:
    """The datetime text with a NULL replaced by midnight of the batch date."""
    return F.coalesce(F.col(col), midnight_text(F.col(batch_col), zero_pad))


def date_mismatch(col: str = "tx_datetime", batch_col: str = "batch_date", zero_pad: bool = True) -> Column:
    """The date text of the (filled) datetime differs from the batch date."""
    filled = filled_datetime(col, batch_col, zero_pad)
    return F.coalesce(datetime_date_part(filled) != date_text(F.col(batch_col)), F.lit(True))


def days_from_seconds(seconds: str = "tx_time_seconds") -> Column:
    """Whole days in a seconds counter, truncated toward zero."""
    return F.expr(f"CAST({seconds} div {SECONDS_PER_DAY} AS INT)")


def seconds_from_days(days: str = "tx_time_days") -> Column:
    """Seconds in a day counter; NULL when the product does not fit in INT."""
    return F.try_multiply(F.col(days), F.lit(SECONDS_PER_DAY))


# Operators.

def drop_missing(df: DataFrame, cols: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any of ``cols`` is missing (NULL, or NaN in a floating-point column).

    Written as one ``IS NOT NULL`` predicate per column so the Parquet
    reader receives them as pushed filters.
    """
    keep = []
    for c in cols:
        present = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            present = present & ~F.isnan(F.col(c))
        keep.append(present)
    return df.where(_all(keep))


def require_not_null(df: DataFrame, col: str = "customer_id") -> DataFrame:
    """Keep rows whose ``col`` is present."""
    return df.where(F.col(col).isNotNull())


def require_non_negative(df: DataFrame, cols: list[str] | str = "customer_id") -> DataFrame:
    """Keep rows whose ``cols`` are zero or positive; NULL comparisons drop the row."""
    names = [cols] if isinstance(cols, str) else list(cols)
    return df.where(_all([F.col(c) >= 0 for c in names]))


def require_any(df: DataFrame, cols: list[str] = TIME_COLUMNS) -> DataFrame:
    """Keep rows that carry at least one of ``cols``."""
    return df.dropna(how="all", subset=cols)


def require_batch_date(df: DataFrame, col: str = "tx_datetime", batch_col: str = "batch_date") -> DataFrame:
    """Keep rows whose datetime text before the first space equals the batch date.

    The time part is not checked and the text is compared as is, so a
    leading space, slashes or an unpadded month fail. NULL fails.
    """
    return df.where(datetime_date_part(F.col(col)) == date_text(F.col(batch_col)))


def fill_days_from_seconds(df: DataFrame) -> DataFrame:
    """Fill a missing day counter from the seconds counter; existing days stay."""
    return df.withColumn("tx_time_days", F.coalesce(F.col("tx_time_days"), days_from_seconds()))


def fill_seconds_from_days(df: DataFrame) -> DataFrame:
    """Fill a missing seconds counter from the day counter, NULL on INT overflow."""
    return df.withColumn("tx_time_seconds", F.coalesce(F.col("tx_time_seconds"), seconds_from_days()))


def fill_datetime(df: DataFrame, col: str = "tx_datetime", batch_col: str = "batch_date", zero_pad: bool = True) -> DataFrame:
    """Fill a missing datetime with midnight of the batch date."""
    return df.withColumn(col, filled_datetime(col, batch_col, zero_pad))


def apply_row_rules(df: DataFrame, zero_pad: bool = True) -> DataFrame:
    """All row rules of the cleaning jobs, in their order.

    Drop rows missing a required column, drop negative customers, drop rows
    with neither time counter, fill days then seconds, fill the datetime,
    and keep rows dated on their batch's day.
    """
    return (
        df.transform(drop_missing)
        .transform(require_not_null)
        .transform(require_non_negative)
        .transform(require_any)
        .transform(fill_days_from_seconds)
        .transform(fill_seconds_from_days)
        .transform(lambda d: fill_datetime(d, zero_pad=zero_pad))
        .transform(require_batch_date)
    )


# Names of the rejecting rules, in the order the cleaning applies them.
REJECT_RULES = ["missing_required", "negative_customer", "no_time", "date_mismatch"]


def reject_reason(zero_pad: bool = True) -> Column:
    """The first cleaning rule a raw row fails, or NULL when it passes all."""
    return (
        F.when(missing_any(), F.lit("missing_required"))
        .when(negative("customer_id"), F.lit("negative_customer"))
        .when(missing_all(), F.lit("no_time"))
        .when(date_mismatch(zero_pad=zero_pad), F.lit("date_mismatch"))
    )
