"""Running totals over a whole table in a given order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.llm.tables import saved
from payprep.operators.smalljoin import join_stats


def with_running_totals(df: DataFrame, order: list[Column], amounts: dict[str, Column], within: str | None = None) -> DataFrame:
    """Add the totals of ``amounts`` over each row and all rows before it.

    With ``within``, totals start anew for each value of that column, which
    must come first in ``order``. The table is dealt in ranges of the order and
    saved. Each range adds up its own rows, then takes over the totals of the
    ranges before it from a table with one row per range and group. Amounts
    may not be null. Rows that are equal in the whole order follow each other
    in any order.
    """
    groups = [within] if within else []
    placed = saved(df.repartitionByRange(*order).withColumns({**amounts, "part": F.spark_partition_id()}), "ranges")
    ranges = placed.groupBy("part", *groups).agg(*(F.sum(name).alias(name) for name in amounts))
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.select("part", *groups, *(F.sum(name).over(earlier).alias(f"{name}_before") for name in amounts))
    own = Window.partitionBy("part", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = placed.withColumns({name: F.sum(name).over(own) for name in amounts})
    totals = {name: F.col(name) + F.coalesce(f"{name}_before", F.lit(0)) for name in amounts}
    return join_stats(own, earlier, ["part", *groups]).withColumns(totals).drop("part", *(f"{name}_before" for name in amounts))
