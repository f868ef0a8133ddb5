"""Intermediate tables in the session's shared folder, and connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.session import scratch_path


#: Whether Spark deletes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Compute a table once, into a new folder of the shared checkpoint folder, and read it from there.

    Later steps then depend on files that all machines see, not on the
    executors that computed them. So the shuffle files of the computation are of
    no more use; they go at once, since those of all steps together can fill
    the executors' disks.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, label), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``a``-``b``: each linked ``id`` with the smallest id of its component.

    Every node that has smaller neighbours points to the smallest of them.
    These pointers form trees, whose depth halves each time that nodes take
    over their target's pointer. Links that still join two trees are solved
    in the same way, between the roots. Pointers come from partial aggregates
    and are joined, so a node that holds a large part of all links is never
    gathered in one task.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    trees, deep = links.groupBy("a").agg(F.min("b").alias("b")), True
    while deep:
        trees = saved(trees.select("a", "b"), "trees")
        target = trees.toDF("b", "next")
        trees = saved(trees.join(target, "b", "left").select("a", F.coalesce("next", "b").alias("b"), F.isnotnull("next").alias("moved")), "trees")
        deep = not trees.where("moved").isEmpty()
    trees = trees.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("id")).distinct().join(trees, "id", "left_anti")
    trees = trees.union(roots.select("id", F.col("id").alias("component")))
    open_ = saved(joined_components(links, trees), "links")
    if not open_.isEmpty():
        trees = follow(trees, components(open_))
    return trees


def joined_components(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The links that lead from one component to another, as links between these."""
    for end in ("a", "b"):
        links = links.join(groups.toDF(end, "group"), end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
    return links.where("a <> b").select("a", "b").distinct()


def follow(groups: DataFrame, more: DataFrame) -> DataFrame:
    """Components of components: where ``more`` has joined some, the result of both."""
    merged = more.toDF("component", "joined")
    return groups.join(merged, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))
