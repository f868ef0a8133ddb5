"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.sources.sinks import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Each end of the links ``a``-``b`` as ``id``, with the smallest id it is connected to as ``group_id``.

    Every id keeps the smallest id known to be in its group. In each turn it
    takes over the smallest that a neighbour knows, then what that one knows
    itself, so knowledge travels ever further and even long chains settle in
    few turns. Only partial minima are gathered by id, so an id may have
    any part of all links. A link from an id to itself is allowed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("group_id")), "groups")
    while True:
        told = both.join(groups, F.col("b") == F.col("id")).select(F.col("a").alias("id"), "group_id")
        least = told.union(groups).groupBy("id").agg(F.min("group_id").alias("near"))
        further = groups.select(F.col("id").alias("near"), F.col("group_id").alias("far"))
        known = least.join(further, "near").join(groups, "id")
        turned = stored(known.select("id", F.least("near", "far").alias("group_id"), (F.least("near", "far") < F.col("group_id")).alias("moved")), "groups")
        groups = turned.select("id", "group_id")
        if turned.where("moved").isEmpty():
            return groups
