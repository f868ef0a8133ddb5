"""Data-quality checks over raw batches.

A check is ``(check_name, column_name, predicate)``: the predicate is a
boolean column that is true for a bad value. All requested checks are
counted in a single grouped aggregate with map-side partial aggregation,
then the one wide row per batch is unpivoted into findings
``(batch..., check_name, column_name, n_bad)``. Outlier checks need the
batch's percentile of the column; those thresholds come from one
aggregate that is joined back by batch, so the whole audit costs two
scans however many checks it runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payprep.operators.quantiles import (
    DEFAULT_ACCURACY,
    DEFAULT_P,
    _keys_join,
    _long_values,
    batch_quantiles,
    target_rank,
    thresholds_wide,
    valid_value,
)
from payprep.operators.rules import date_mismatch, missing_any
from payprep.operators.smalljoin import bounded, join_stats, small_table
from payprep.schema import (
    FRAUD_LABELS,
    NUMERIC_COLUMNS,
    OUTLIER_COLUMNS,
    SECONDS_PER_DAY,
    TRANSACTION_COLUMNS,
)

# Outliers are values above this multiple of the batch percentile.
OUTLIER_FACTOR = 100

FINDING_COLUMNS = ["check_name", "column_name", "n_bad"]


@dataclass(frozen=True)
class Check:
    check_name: str
    column_name: str
    predicate: Column
    needs_threshold: bool = False
    factor: float | None = None


def nan_check(col: str = "tx_amount") -> Check:
    """NaN in a floating-point column; NULL is not NaN."""
    return Check("nan", col, F.isnan(F.col(col)))


def null_check(col: str) -> Check:
    """NULL in a column; NaN is not NULL."""
    return Check("null", col, F.col(col).isNull())


def negative_check(col: str) -> Check:
    """A value below zero; NULL, NaN and zero are not."""
    return Check("negative", col, F.col(col) < 0)


def date_mismatch_check(col: str = "tx_datetime", batch_col: str = "batch_date", zero_pad: bool = True) -> Check:
    """The datetime (NULL read as the batch's midnight) is dated on another day."""
    return Check("date_mismatch", col, date_mismatch(col, batch_col, zero_pad))


def time_mismatch_check() -> Check:
    """Both counters present and whole days in seconds differ from days."""
    s, d = F.col("tx_time_seconds"), F.col("tx_time_days")
    pred = s.isNotNull() & d.isNotNull() & (F.expr(f"tx_time_seconds div {SECONDS_PER_DAY}") != d)
    return Check("time_mismatch", "tx_time_days", pred)


def label_domain_check(col: str = "tx_fraud", allowed: list[int] = FRAUD_LABELS) -> Check:
    """A non-NULL label outside the allowed values."""
    return Check("label_domain", col, F.col(col).isNotNull() & ~F.col(col).isin(allowed))


def outlier_check(col: str, factor: float = OUTLIER_FACTOR) -> Check:
    """A value above ``factor`` times the batch percentile, compared as DOUBLE.

    NaN and NULL never count; a batch without a percentile has no outliers.
    """
    v = F.col(col).cast("double")
    pred = ~F.isnan(v) & (v > F.lit(float(factor)) * F.col(f"q__{col}"))
    return Check("outlier", col, pred, needs_threshold=True, factor=float(factor))


def all_checks(factor: float = OUTLIER_FACTOR, zero_pad: bool = True) -> list[Check]:
    """Every check of the audit, in report order (24 per batch)."""
    return (
        [nan_check("tx_amount")]
        + [null_check(c) for c in TRANSACTION_COLUMNS]
        + [negative_check(c) for c in NUMERIC_COLUMNS]
        + [date_mismatch_check(zero_pad=zero_pad)]
        + [outlier_check(c, factor) for c in OUTLIER_COLUMNS]
        + [time_mismatch_check(), label_domain_check()]
    )


def _long_findings(counts: DataFrame, checks: list[Check], by: list[str]) -> DataFrame:
    findings = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c.check_name).alias("check_name"),
                    F.lit(c.column_name).alias("column_name"),
                    F.col(f"c{i}").cast("long").alias("n_bad"),
                )
                for i, c in enumerate(checks)
            ]
        )
    )
    return counts.select(*by, findings)


def _counted_with_thresholds(
    df: DataFrame, checks: list[Check], by: list[str], p: float, exact: bool, accuracy: int
) -> DataFrame:
    """Thresholds from their own aggregate, joined back, then every check counted in one pass."""
    threshold_cols = [c.column_name for c in checks if c.needs_threshold]
    rows = df
    if threshold_cols:
        stats = thresholds_wide(
            batch_quantiles(df, threshold_cols, p, by, exact, accuracy), threshold_cols, by
        )
        rows = join_stats(df, stats, by)
    counts = rows.groupBy(*by).agg(
        *[F.count_if(F.coalesce(c.predicate, F.lit(False))).alias(f"c{i}") for i, c in enumerate(checks)]
    )
    return _long_findings(counts, checks, by)


def _two_pass_counts(df: DataFrame, checks: list[Check], by: list[str], p: float, accuracy: int) -> DataFrame | None:
    """Every check with exact outlier thresholds in two scans, or None if a bracket missed.

    Pass 1 counts the plain checks and builds, per batch and outlier
    column, a sketch bracket ``[lo, hi]`` around the percentile. Pass 2
    counts, per batch and column, the rows below / inside / above the
    bracket (inside: per distinct value) and, for the outlier bound
    ``factor * p99`` that must lie in ``[factor*lo, factor*hi]``, the rows
    certainly above it and the distinct values in between. The exact
    percentile then settles the in-between values. Only sketches and
    per-value counts near the two bounds cross the shuffle.
    """
    plain = [c for c in checks if not c.needs_threshold]
    outliers = [c for c in checks if c.needs_threshold]
    cols = [c.column_name for c in outliers]
    factors = {c.column_name: c.factor for c in outliers}
    delta = 3.0 / accuracy
    lo_p, hi_p = (min(1.0, max(0.0, x)) for x in (p - delta, p + delta))
    aggs = [F.count_if(F.coalesce(c.predicate, F.lit(False))).alias(f"p{i}") for i, c in enumerate(plain)]
    for c in cols:
        v = valid_value(c)
        aggs += [F.percentile_approx(v, [lo_p, hi_p], accuracy).alias(f"b__{c}"), F.count(v).alias(f"n__{c}")]
    first, _ = small_table(df.groupBy(*by).agg(*aggs))

    keys = [*by, "column_name"]
    brackets = first.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"b__{c}")[0].cast("double").alias("lo"),
                        F.col(f"b__{c}")[1].cast("double").alias("hi"),
                        F.col(f"n__{c}").cast("long").alias("n_values"),
                        F.lit(factors[c]).alias("factor"),
                    )
                    for c in cols
                ]
            )
        ),
    )
    side = bounded(brackets)
    values = _long_values(df, cols, by).where(F.col("value").isNotNull())
    placed = _keys_join(values, side.select(*keys, "lo", "hi", "factor"), keys, "inner")
    v, lo, hi, fac = F.col("value"), F.col("lo"), F.col("hi"), F.col("factor")
    rank_side = F.when(v < lo, 0).when(v > hi, 2).otherwise(1)
    out_side = F.when(v > fac * hi, 2).when(v > fac * lo, 1).otherwise(0)
    records = F.inline(
        F.array(
            F.struct(F.lit("rank").alias("family"), rank_side.alias("side"), F.when(rank_side == 1, v).alias("v")),
            F.struct(F.lit("bound").alias("family"), out_side.alias("side"), F.when(out_side == 1, v).alias("v")),
        )
    )
    counted = placed.select(*keys, records).groupBy(*keys, "family", "side", "v").agg(F.count(F.lit(1)).alias("cnt"))
    counted, _ = small_table(counted)

    running = Window.partitionBy(*keys).orderBy("side", "v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = _keys_join(counted.where(F.col("family") == "rank"), side.select(*keys, "n_values"), keys, "inner")
    ranks = ranks.withColumn("cum", F.sum("cnt").over(running)).withColumn("k", target_rank(F.col("n_values"), p))
    q = ranks.where(
        (F.col("side") == 1) & (F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("cnt") < F.col("k"))
    ).select(*keys, F.col("v").alias("q"))
    resolved = _keys_join(side.select(*keys, "n_values", "factor"), q, keys, "left")
    if resolved.where((F.col("n_values") > 0) & F.col("q").isNull()).count() > 0:
        return None
    bound = _keys_join(counted.where(F.col("family") == "bound"), resolved, keys, "inner")
    above = (F.col("side") == 2) | ((F.col("side") == 1) & (F.col("v") > F.col("factor") * F.col("q")))
    outlier_counts = bound.groupBy(*keys).agg(F.sum(F.when(above, F.col("cnt")).otherwise(0)).cast("long").alias("n"))
    per_group = _keys_join(brackets.select(*keys), outlier_counts, keys, "left").select(
        *by,
        F.lit("outlier").alias("check_name"),
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_bad"),
    )
    if not plain:
        return per_group
    plain_long = _long_findings(first.select(*by, *[F.col(f"p{i}").alias(f"c{i}") for i in range(len(plain))]), plain, by)
    return plain_long.unionByName(per_group)


def run_checks(
    df: DataFrame,
    checks: list[Check],
    by: list[str] = ["batch_date"],
    p: float = DEFAULT_P,
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Count bad values per batch for every check, zeros included, in long form.

    Plain checks cost one grouped aggregate. With exact outlier checks the
    whole audit takes two scans (``_two_pass_counts``); approximate
    thresholds, or a sketch bracket that misses, use thresholds joined back
    before one counting pass.
    """
    if exact and any(c.needs_threshold for c in checks):
        fused = _two_pass_counts(df, checks, by, p, accuracy)
        if fused is not None:
            return fused
    return _counted_with_thresholds(df, checks, by, p, exact, accuracy)


def audit_findings(
    df: DataFrame,
    by: list[str] = ["batch_date"],
    p: float = DEFAULT_P,
    exact: bool = True,
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """All checks per batch, zeros included."""
    return run_checks(df, all_checks(factor), by, p, exact)


def audit_report(
    df: DataFrame,
    by: list[str] = ["batch_date"],
    p: float = DEFAULT_P,
    exact: bool = True,
    factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Only the failing batches, checks and columns: findings with ``n_bad > 0``."""
    return audit_findings(df, by, p, exact, factor).where(F.col("n_bad") > 0)


def audit_nan(df: DataFrame, cols: list[str] | None = None, by: list[str] = ["batch_date"]) -> DataFrame:
    """NaN counts per batch for floating-point columns (by default all of them)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name in TRANSACTION_COLUMNS]
    return run_checks(df, [nan_check(c) for c in cols], by)


def audit_null(df: DataFrame, cols: list[str] = TRANSACTION_COLUMNS, by: list[str] = ["batch_date"]) -> DataFrame:
    """NULL counts per batch and column."""
    return run_checks(df, [null_check(c) for c in cols], by)


def audit_negative(df: DataFrame, cols: list[str] | None = None, by: list[str] = ["batch_date"]) -> DataFrame:
    """Negative counts per batch for numeric columns (by default all of them)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name in TRANSACTION_COLUMNS]
    return run_checks(df, [negative_check(c) for c in cols], by)


def audit_batch_date(df: DataFrame, col: str = "tx_datetime", by: list[str] = ["batch_date"], zero_pad: bool = True) -> DataFrame:
    """Rows per batch dated on another day than the batch."""
    return run_checks(df, [date_mismatch_check(col, "batch_date", zero_pad)], by)


def audit_time_consistency(df: DataFrame, by: list[str] = ["batch_date"]) -> DataFrame:
    """Rows per batch whose seconds and days counters disagree."""
    return run_checks(df, [time_mismatch_check()], by)


def audit_domain(df: DataFrame, col: str = "tx_fraud", allowed: list[int] = FRAUD_LABELS, by: list[str] = ["batch_date"]) -> DataFrame:
    """Rows per batch whose label lies outside ``allowed``; NULL is not a violation."""
    return run_checks(df, [label_domain_check(col, allowed)], by)


def audit_outliers(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    p: float = DEFAULT_P,
    factor: float = OUTLIER_FACTOR,
    by: list[str] = ["batch_date"],
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Values per batch above ``factor`` times the batch percentile.

    A count is positive exactly when the batch maximum exceeds the bound.
    """
    return run_checks(df, [outlier_check(c, factor) for c in cols], by, p, exact, accuracy)


def distinct_values(df: DataFrame, col: str = "tx_fraud_scenario") -> DataFrame:
    """Every value of ``col`` across all batches, NULL included once."""
    return df.select(col).distinct()


def row_defect_flags(
    df: DataFrame,
    by: list[str] = ["batch_date"],
    p: float = DEFAULT_P,
    factor: float = OUTLIER_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Each raw row with one boolean per defect the audit counts.

    NULL comparisons give false, so per batch the true flags add up to the
    audit's counts.
    """
    stats = thresholds_wide(batch_quantiles(df, ["tx_amount"], p, by, exact), ["tx_amount"], by)
    joined = join_stats(df, stats, by)

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    flags = {
        "amount_nan": flag(nan_check().predicate),
        "missing_required": flag(missing_any()),
        "negative_customer": flag(negative_check("customer_id").predicate),
        "no_time": flag(F.col("tx_time_seconds").isNull() & F.col("tx_time_days").isNull()),
        "date_mismatch": flag(date_mismatch_check().predicate),
        "time_mismatch": flag(time_mismatch_check().predicate),
        "label_domain": flag(label_domain_check().predicate),
        "amount_outlier": flag(outlier_check("tx_amount", factor).predicate),
    }
    return joined.select(*df.columns, *[v.alias(k) for k, v in flags.items()])


def outlier_rows(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    by: list[str] = ["batch_date"],
    p: float = DEFAULT_P,
    factor: float = OUTLIER_FACTOR,
    exact: bool = True,
) -> DataFrame:
    """Raw rows with at least one value above ``factor`` times its batch percentile."""
    stats = thresholds_wide(batch_quantiles(df, cols, p, by, exact), cols, by)
    joined = join_stats(df, stats, by)
    names = {"tx_amount": "amount_outlier", "tx_time_seconds": "seconds_outlier", "tx_time_days": "days_outlier"}
    flags = {names.get(c, f"{c}_outlier"): F.coalesce(outlier_check(c, factor).predicate, F.lit(False)) for c in cols}
    flagged = joined.select(*df.columns, *[v.alias(k) for k, v in flags.items()])
    any_flag = F.lit(False)
    for k in flags:
        any_flag = any_flag | F.col(k)
    return flagged.where(any_flag)
