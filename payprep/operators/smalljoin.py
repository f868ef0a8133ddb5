"""Joining per-batch statistics back onto transaction rows.

Statistics have one row per batch (and column), so they are tiny next to
the rows. They are materialised once - checkpointed into the session's
checkpoint folder when one is set, cached otherwise - and counted. Only a
side whose counted size is under the bound is broadcast; a larger one is
joined with an ordinary shuffle join, so the plan stays correct whatever
the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payprep.session import checkpoint_root

# Largest statistics table that is broadcast to every task.
MAX_BROADCAST_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage where possible.

    The frame is cached first so that writing the checkpoint reads the
    cached rows instead of computing them a second time.
    """
    cached = df.cache()
    cached.count()
    if not checkpoint_root(df.sparkSession):
        return cached
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def small_table(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Compute a statistics table once; returns it and whether it is within ``max_rows``.

    At most ``max_rows + 1`` rows are fetched in one job. A table within
    the bound is rebuilt from those rows, so it has no lineage back to the
    scan and its size is known; a larger one is materialised in place.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return df.sparkSession.createDataFrame(rows, df.schema), True
    return materialize(df), False


def bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, marked for broadcast only if it has at most ``max_rows`` rows."""
    table, small = small_table(df, max_rows)
    return F.broadcast(table) if small else table


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on ``keys`` that treats NULL as equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_stats(
    rows: DataFrame,
    stats: DataFrame,
    keys: list[str],
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join per-batch ``stats`` onto ``rows`` by ``keys``, NULL keys matching NULL.

    The statistics' own key columns are dropped from the result.
    """
    side = bounded(stats, max_rows)
    renamed = side.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        *[c for c in side.columns if c not in keys],
    )
    cond = reduce(
        lambda a, b: a & b,
        [rows[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys],
    )
    joined = rows.join(renamed, cond, "left")
    return joined.drop(*[f"__key_{k}" for k in keys])
