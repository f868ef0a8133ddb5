"""The cleaning jobs: row rules followed by per-batch outlier treatment.

* ``clean_capped``: the main job. Row rules, then amount, seconds and days
  are each capped at the batch's percentile over the kept rows.
* ``clean_trimmed``: the scheduled job. Row rules, then rows at or above
  the percentile of amount, then of seconds, are dropped.
* ``clean_mean_filled``: row rules, missing amounts filled with the batch
  mean, then capping.

A batch is given by ``by`` (the batch date by default, the file when files
of one date must stay apart). All batches are cleaned in one plan;
cleaning them together equals cleaning each alone because every statistic
is grouped by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.operators.outliers import below_threshold, cap_flags, cap_outliers, fill_mean, trim_outliers
from payprep.operators.quantiles import DEFAULT_ACCURACY, DEFAULT_P, batch_quantiles, thresholds_wide
from payprep.operators.rules import (
    apply_row_rules,
    fill_datetime,
    fill_days_from_seconds,
    fill_seconds_from_days,
    missing_all,
    missing_any,
    negative,
    reject_reason,
)
from payprep.operators.sampling import sample_batches
from payprep.operators.smalljoin import join_stats
from payprep.schema import OUTLIER_COLUMNS, TRIM_COLUMNS


def clean_capped(
    df: DataFrame,
    p: float = DEFAULT_P,
    exact: bool = True,
    by: list[str] = ["batch_date"],
    accuracy: int = DEFAULT_ACCURACY,
    zero_pad: bool = True,
) -> DataFrame:
    """Clean rows and cap amount, seconds and days at the per-batch percentile."""
    kept = apply_row_rules(df, zero_pad=zero_pad)
    return cap_outliers(kept, OUTLIER_COLUMNS, p, by, exact, accuracy)


def clean_trimmed(
    df: DataFrame,
    p: float = DEFAULT_P,
    exact: bool = True,
    by: list[str] = ["batch_date"],
    cols: list[str] = TRIM_COLUMNS,
    accuracy: int = DEFAULT_ACCURACY,
    limit: int | None = None,
) -> DataFrame:
    """Clean rows and drop per-batch outliers of amount, then seconds.

    ``limit=n`` first keeps each batch's first ``n`` raw rows under the
    total order (before any rule), as the scheduled job does.
    """
    if limit is not None:
        df = sample_batches(df, limit, by=by)
    kept = apply_row_rules(df)
    return trim_outliers(kept, cols, p, by, exact, accuracy)


def clean_mean_filled(
    df: DataFrame,
    p: float = DEFAULT_P,
    exact: bool = True,
    by: list[str] = ["batch_date"],
) -> DataFrame:
    """Clean rows, fill missing amounts with the batch mean, then cap outliers."""
    kept = apply_row_rules(df)
    filled = fill_mean(kept, ["tx_amount"], by)
    return cap_outliers(filled, OUTLIER_COLUMNS, p, by, exact)


def clean_step_counts(df: DataFrame, by: list[str] = ["batch_date"]) -> DataFrame:
    """Rows per batch that survive each rejecting rule, in one aggregate."""
    after_missing = ~missing_any()
    after_negative = after_missing & ~negative("customer_id")
    after_time = after_negative & ~missing_all()
    reason = reject_reason()
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(after_missing).alias("after_missing"),
        F.count_if(after_negative).alias("after_negative"),
        F.count_if(after_time).alias("after_time"),
        F.count_if(reason.isNull()).alias("rows_out"),
    )


def quarantine_rejected(df: DataFrame) -> DataFrame:
    """Every row the cleaning drops, with the first rule that drops it as ``reason``.

    Together with the rows the rules keep (before filling or capping) the
    quarantined rows make up the input exactly.
    """
    return df.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def clean_repair_counts(
    df: DataFrame,
    p: float = DEFAULT_P,
    exact: bool = True,
    by: list[str] = ["batch_date"],
) -> DataFrame:
    """Per batch, how many values the main job filled or capped, zeros included.

    Every raw row is marked with the first rule that rejects it and with
    what is missing, the fills run on all rows, and thresholds come from
    the kept rows only. One aggregate then counts fills and caps of the
    kept rows, so every batch appears even if none of its rows survive.
    """
    marked = df.withColumns(
        {
            "__reason": reject_reason(),
            "__days_missing": F.col("tx_time_days").isNull(),
            "__secs_missing": F.col("tx_time_seconds").isNull(),
            "__dt_missing": F.col("tx_datetime").isNull(),
        }
    )
    filled = (
        marked.transform(fill_days_from_seconds)
        .transform(fill_seconds_from_days)
        .transform(fill_datetime)
    )
    kept = filled.where(F.col("__reason").isNull())
    stats = thresholds_wide(batch_quantiles(kept, OUTLIER_COLUMNS, p, by, exact), OUTLIER_COLUMNS, by)
    joined = join_stats(filled, stats, by)
    flags = cap_flags(filled, OUTLIER_COLUMNS)
    is_kept = F.col("__reason").isNull()
    return joined.groupBy(*by).agg(
        F.count_if(is_kept & F.col("__days_missing")).alias("days_filled"),
        F.count_if(is_kept & F.col("__secs_missing") & F.col("tx_time_seconds").isNotNull()).alias("seconds_filled"),
        F.count_if(is_kept & F.col("__secs_missing") & F.col("tx_time_seconds").isNull()).alias("seconds_overflow"),
        F.count_if(is_kept & F.col("__dt_missing")).alias("datetime_filled"),
        F.count_if(is_kept & flags["tx_amount"]).alias("amount_capped"),
        F.count_if(is_kept & flags["tx_time_seconds"]).alias("seconds_capped"),
        F.count_if(is_kept & flags["tx_time_days"]).alias("days_capped"),
    )


def fraud_kept(df: DataFrame, p: float = DEFAULT_P, by: list[str] = ["batch_date"]) -> DataFrame:
    """Rows of each fraud scenario before cleaning, after the capping job, with a capped amount, and after the trimming job.

    Both jobs take the amount's threshold from the same rows, so it is found
    once. With that and the trimming job's threshold of seconds joined to every
    raw row, one aggregate gives all counts.
    """
    first, second = TRIM_COLUMNS
    kept = apply_row_rules(df)
    amounts = thresholds_wide(batch_quantiles(kept, [first], p, by), [first], by)
    low = join_stats(kept, amounts, by).where(below_threshold(kept, first)).select(*kept.columns)
    seconds = thresholds_wide(batch_quantiles(low, [second], p, by), [second], by)

    passed = df.withColumn("__kept", reject_reason().isNull()).transform(fill_days_from_seconds).transform(fill_seconds_from_days)
    joined = join_stats(join_stats(passed, amounts, by), seconds, by)
    capped = cap_flags(df, [first])[first]
    return joined.groupBy("tx_fraud_scenario").agg(
        F.count(F.lit(1)).alias("n_raw"),
        F.count_if("__kept").alias("n_cleaned"),
        F.count_if(F.col("__kept") & capped).alias("n_amount_capped"),
        F.count_if(F.col("__kept") & below_threshold(df, first) & below_threshold(df, second)).alias("n_trimmed"),
    )


__all__ = [
    "clean_capped",
    "clean_mean_filled",
    "clean_repair_counts",
    "clean_step_counts",
    "clean_trimmed",
    "fraud_kept",
    "quarantine_rejected",
]
