"""Per-batch percentiles and maxima.

The p-th percentile of a column in a batch is the value at rank
``ceil(p * n)`` among the batch's ``n`` non-NULL, non-NaN values in
ascending order, and is absent when ``n`` is 0.

Two strategies compute it for every batch in one plan:

* ``exact``: rows are turned into (batch, column, value) triples by a
  narrow unpivot, counted per distinct value with a partial (map-side)
  aggregate, and a window over each batch's *distinct values* finds the
  first value whose running count reaches the rank. Work sent through the
  shuffle and sorted per batch grows with the number of distinct values,
  not with the number of rows, so a batch holding a third of all rows
  costs no more than its value domain.
* ``approx``: ``percentile_approx``, a mergeable Greenwald-Khanna sketch
  with relative rank error ``1 / accuracy``, aggregated partially on the
  map side like any sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.schema import OUTLIER_COLUMNS

DEFAULT_P = 0.99
# Sketch accuracy of the approximate percentile: rank error at most n / accuracy.
DEFAULT_ACCURACY = 10000

QUANTILE_COLUMNS = ["column_name", "quantile_value", "max_value"]


def valid_value(col: str) -> Column:
    """The column as DOUBLE, with NaN read as NULL."""
    c = F.col(col).cast("double")
    return F.when(~F.isnan(c), c)


def target_rank(n: Column, p: float) -> Column:
    """``ceil(p * n)`` computed in exact decimal arithmetic, at least 1."""
    p_dec = F.lit(repr(float(p))).cast("decimal(20,10)")
    return F.greatest(F.ceil(n.cast("decimal(20,0)") * p_dec).cast("long"), F.lit(1).cast("long"))


def _long_values(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    wide = df.select(*by, *[valid_value(c).alias(c) for c in cols])
    return wide.unpivot(by, cols, "column_name", "value")


def value_histogram(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    by: list[str] = ["batch_date"],
) -> DataFrame:
    """Rows per group, column and distinct value; NULL and NaN are counted under a NULL value.

    Histograms of disjoint parts of the data add up: summing ``cnt`` over
    partial histograms gives the histogram of the whole.
    """
    return (
        _long_values(df, cols, by)
        .groupBy(*by, "column_name", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def quantiles_from_histogram(hist: DataFrame, p: float = DEFAULT_P, by: list[str] = ["batch_date"]) -> DataFrame:
    """Exact percentile and maximum per group and column from a value histogram.

    A window over each group's distinct values keeps a running count; the
    percentile is the first value whose running count reaches
    ``ceil(p * n)``. A group with no value yields NULLs.
    """
    ordered = Window.partitionBy(*by, "column_name").orderBy(F.col("value").asc_nulls_last())
    # Both frames share one ordering, so a single sort serves them.
    group = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        hist.withColumn("n_values", F.sum(F.when(F.col("value").isNotNull(), F.col("cnt")).otherwise(0)).over(group))
        .withColumn("max_value", F.max("value").over(group))
        .withColumn("cum", F.sum("cnt").over(running))
        .withColumn("k", target_rank(F.col("n_values"), p))
    )
    picked = ranked.where(
        (F.col("value").isNull() & (F.col("n_values") == 0))
        | (F.col("value").isNotNull() & (F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("cnt") < F.col("k")))
    )
    return picked.select(
        *by,
        "column_name",
        F.col("value").alias("quantile_value"),
        "max_value",
        F.col("n_values").cast("long").alias("n_values"),
    )


def _keys_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping ``left``'s key columns."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def bracketed_quantiles(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    p: float = DEFAULT_P,
    by: list[str] = ["batch_date"],
    accuracy: int = DEFAULT_ACCURACY,
    margin: float | None = None,
) -> DataFrame:
    """Exact percentiles found inside a bracket given by a mergeable sketch.

    1. One aggregate per batch computes, for every column, the sketch's
       values at ``p - 3/accuracy`` and ``p + 3/accuracy`` (the bracket),
       the maximum and the count ``n``. Only sketches cross the shuffle.
    2. A second aggregate puts each value below, inside or above its
       bracket and counts rows per (batch, column, side) - and per
       distinct value only inside the bracket, where few values lie.
    3. A window over those few rows per batch and column finds the first
       value whose running count reaches ``ceil(p * n)``.

    A group whose bracket misses that rank (the sketch is never wrong by
    more than its error bound, so this is a safeguard) is recomputed from
    its full value histogram. The result equals ``quantiles_from_histogram``.
    ``margin`` is the bracket's half-width as a fraction of ``n``
    (``3 / accuracy`` by default, three times the sketch's error bound).
    """
    from payprep.operators.smalljoin import bounded, small_table

    delta = 3.0 / accuracy if margin is None else margin
    lo_p, hi_p = (min(1.0, max(0.0, x)) for x in (p - delta, p + delta))
    aggs = []
    for c in cols:
        v = valid_value(c)
        aggs += [
            F.percentile_approx(v, [lo_p, hi_p], accuracy).alias(f"b__{c}"),
            F.max(v).alias(f"m__{c}"),
            F.count(v).alias(f"n__{c}"),
        ]
    per_column = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"b__{c}")[0].cast("double").alias("lo"),
                    F.col(f"b__{c}")[1].cast("double").alias("hi"),
                    F.col(f"m__{c}").alias("max_value"),
                    F.col(f"n__{c}").cast("long").alias("n_values"),
                )
                for c in cols
            ]
        )
    )
    sketch = bounded(df.groupBy(*by).agg(*aggs).select(*by, per_column))
    keys = [*by, "column_name"]
    values = _long_values(df, cols, by).where(F.col("value").isNotNull())
    placed = _keys_join(values, sketch.select(*keys, "lo", "hi"), keys, "inner")
    side = F.when(F.col("value") < F.col("lo"), 0).when(F.col("value") > F.col("hi"), 2).otherwise(1)
    counted = placed.groupBy(*keys, side.alias("side"), F.when(side == 1, F.col("value")).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    running = Window.partitionBy(*keys).orderBy("side", "value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _keys_join(counted, sketch.select(*keys, "n_values"), keys, "inner")
    ranked = ranked.withColumn("cum", F.sum("cnt").over(running)).withColumn("k", target_rank(F.col("n_values"), p))
    picked = ranked.where(
        (F.col("side") == 1) & (F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("cnt") < F.col("k"))
    ).select(*keys, F.col("value").alias("quantile_value"))
    result, _ = small_table(_keys_join(sketch.select(*keys, "max_value", "n_values"), picked, keys, "left"))
    missed = result.where((F.col("n_values") > 0) & F.col("quantile_value").isNull())
    shaped = result.select(*by, "column_name", "quantile_value", "max_value", "n_values")
    if missed.count() == 0:
        return shaped
    redo_keys = missed.select(*keys)
    redo = quantiles_from_histogram(
        _keys_join(value_histogram(df, cols, by), redo_keys, keys, "left_semi"), p, by
    )
    kept = _keys_join(shaped, redo_keys, keys, "left_anti")
    return small_table(kept.unionByName(redo))[0]


def exact_quantiles(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    p: float = DEFAULT_P,
    by: list[str] = ["batch_date"],
    strategy: str = "bracketed",
) -> DataFrame:
    """Exact percentile and maximum per group and column.

    Returns one row per group of ``by`` and column in ``cols`` with
    ``quantile_value`` and ``max_value`` as DOUBLE (NULL when the group
    has no value) and ``n_values``. ``strategy="bracketed"`` (default)
    shuffles only sketches and the few values near the percentile;
    ``"histogram"`` shuffles every distinct value and ranks them in one
    window per group, which suits small value domains.
    """
    if strategy == "histogram":
        from payprep.operators.smalljoin import small_table

        return small_table(quantiles_from_histogram(value_histogram(df, cols, by), p, by))[0]
    return bracketed_quantiles(df, cols, p, by)


def approx_quantiles(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    p: float = DEFAULT_P,
    by: list[str] = ["batch_date"],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Approximate percentile (rank error at most ``n / accuracy``) and exact maximum.

    Aggregates all columns in one pass per group, then unpivots the small
    result to one row per group and column.
    """
    aggs = []
    for c in cols:
        v = valid_value(c)
        aggs += [
            F.percentile_approx(v, float(p), accuracy).cast("double").alias(f"q__{c}"),
            F.max(v).alias(f"m__{c}"),
            F.count(v).alias(f"n__{c}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"q__{c}").alias("quantile_value"),
                    F.col(f"m__{c}").alias("max_value"),
                    F.col(f"n__{c}").cast("long").alias("n_values"),
                )
                for c in cols
            ]
        )
    )
    return wide.select(*by, rows)


def batch_quantiles(
    df: DataFrame,
    cols: list[str] = OUTLIER_COLUMNS,
    p: float = DEFAULT_P,
    by: list[str] = ["batch_date"],
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Percentile and maximum of ``cols`` per batch, exact or approximate, computed once.

    The result is small (one row per batch and column), so joining it back
    or reshaping it never repeats the scan.
    """
    from payprep.operators.smalljoin import small_table

    if exact:
        return exact_quantiles(df, cols, p, by)
    return small_table(approx_quantiles(df, cols, p, by, accuracy))[0]


def thresholds_wide(stats: DataFrame, cols: list[str], by: list[str], prefix: str = "q__") -> DataFrame:
    """One row per batch with a ``<prefix><column>`` threshold column per measure."""
    return stats.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("column_name") == c, F.col("quantile_value"))).alias(f"{prefix}{c}")
            for c in cols
        ]
    )
