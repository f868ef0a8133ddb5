"""The distributed global rank equals a plain ranking of the rows."""

import random

from pyspark.sql import functions as F

from payprep.operators.ranking import global_rank


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(7)
    # Made-up arrival times with many ties, broken by a unique path.
    rows = [(f"gw-{i % 13:04d}/f{i:05d}.txt", rng.randint(0, 300)) for i in range(5000)]
    df = spark.createDataFrame(rows, "path string, arrival int")
    ranked = global_rank(df, [F.col("arrival").asc(), F.col("path").asc()], "rank", partitions=7)
    got = {r["path"]: r["rank"] for r in ranked.collect()}
    expected = {path: i + 1 for i, (path, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected
