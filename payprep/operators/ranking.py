"""A global, gap-free rank computed without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.operators.smalljoin import bounded, materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    Rows are range-partitioned on the order and numbered inside their
    partition; each partition's offset is the row count of the partitions
    before it, taken from a table with one row per partition. ``order``
    must be a total order (ties broken by a unique column) for the rank to
    be deterministic.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    placed = materialize(
        df.repartitionByRange(n, *order).withColumn("__part", F.spark_partition_id())
    )
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    local = placed.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order)))
    ranked = local.join(bounded(offsets), "__part")
    return ranked.withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("int")).drop(
        "__part", "__local", "__offset"
    )
