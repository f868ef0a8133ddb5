"""Outlier treatment against per-batch percentiles, and mean imputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payprep.operators.quantiles import (
    DEFAULT_ACCURACY,
    DEFAULT_P,
    batch_quantiles,
    thresholds_wide,
    valid_value,
)
from payprep.operators.smalljoin import join_stats
from payprep.schema import OUTLIER_COLUMNS, TRIM_COLUMNS


def _is_float(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def cap_outliers(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    p: float = DEFAULT_P,
    by: list[str] = ["batch_date"],
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Cap each of ``cols`` at its per-batch percentile, independently.

    Values above the threshold, and NaN (which orders above every number),
    become the threshold in the column's own type; NULL stays NULL; a
    batch without a threshold is unchanged. The thresholds of all columns
    come from one aggregate that is joined back by batch, so the rows are
    not shuffled.
    """
    stats = thresholds_wide(batch_quantiles(df, cols, p, by, exact, accuracy), cols, by)
    joined = join_stats(df, stats, by)
    capped = {}
    for c in cols:
        q = F.col(f"q__{c}")
        typed_q = q.cast(df.schema[c].dataType)
        above = F.col(c) > typed_q
        if _is_float(df, c):
            above = F.isnan(F.col(c)) | above
        capped[c] = F.when(q.isNotNull() & above, typed_q).otherwise(F.col(c))
    return joined.withColumns(capped).select(*df.columns)


def cap_flags(df: DataFrame, cols: list[str], thresholds_prefix: str = "q__") -> dict:
    """Boolean expressions saying whether each of ``cols`` would be capped."""
    flags = {}
    for c in cols:
        q = F.col(f"{thresholds_prefix}{c}")
        typed_q = q.cast(df.schema[c].dataType)
        above = F.col(c) > typed_q
        if _is_float(df, c):
            above = F.isnan(F.col(c)) | above
        flags[c] = F.coalesce(q.isNotNull() & above, F.lit(False))
    return flags


def below_threshold(df: DataFrame, col: str) -> Column:
    """Whether trimming keeps a row's ``col``: strictly below the threshold joined as ``q__<col>``."""
    keep = F.col(col) < F.col(f"q__{col}").cast(df.schema[col].dataType)
    if _is_float(df, col):
        keep = keep & ~F.isnan(F.col(col))
    return F.coalesce(keep, F.lit(False))


def trim_outliers(
    df: DataFrame,
    cols: list[str] = TRIM_COLUMNS,
    p: float = DEFAULT_P,
    by: list[str] = ["batch_date"],
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Drop rows at or above the per-batch percentile of each column in turn.

    For each column, the threshold is taken over the rows that survived the
    previous columns; rows strictly below it are kept, and NULL, NaN and
    ties are dropped. A batch without a threshold keeps nothing. Each
    step's thresholds are materialised before the next, so the plan grows
    by one scan per column rather than doubling.
    """
    out = df
    for c in cols:
        stats = thresholds_wide(batch_quantiles(out, [c], p, by, exact, accuracy), [c], by)
        out = join_stats(out, stats, by).where(below_threshold(df, c)).select(*df.columns)
    return out


def fill_mean(
    df: DataFrame,
    cols: list[str] = ["tx_amount"],
    by: list[str] = ["batch_date"],
) -> DataFrame:
    """Fill NULL and NaN in ``cols`` with the per-batch mean of their valid values.

    A batch with no valid value keeps its missing values as they are.
    """
    means = df.groupBy(*by).agg(*[F.avg(valid_value(c)).alias(f"m__{c}") for c in cols])
    joined = join_stats(df, means, by)
    filled = {}
    for c in cols:
        missing = F.col(c).isNull()
        if _is_float(df, c):
            missing = missing | F.isnan(F.col(c))
        filled[c] = F.when(missing & F.col(f"m__{c}").isNotNull(), F.col(f"m__{c}").cast(df.schema[c].dataType)).otherwise(F.col(c))
    return joined.withColumns(filled).select(*df.columns)
