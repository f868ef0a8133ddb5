"""Writing cleaned batches as date-partitioned Parquet, and reading them back.

Re-running a batch replaces exactly that batch: the writer uses dynamic
partition overwrite, so only the partitions present in the written rows
are replaced and every other date keeps its data. A processed date that
is left without rows is emptied explicitly, because dynamic overwrite
alone would keep its old files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from payprep.session import scratch_path

#: Whether Spark deletes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

def _partition_path(root: str, by: str, value) -> str:
    text = value.isoformat() if isinstance(value, (dt.date, dt.datetime)) else str(value)
    if value is None:
        text = "__HIVE_DEFAULT_PARTITION__"  # where Spark puts rows without a value
    return os.path.join(root, f"{by}={text}")


def write_batches(
    df: DataFrame,
    root: str,
    batches: list | None = None,
    by: str = "batch_date",
    files_per_batch: int | None = None,
) -> list:
    """Write ``df`` under ``root`` partitioned by ``by``, replacing only the batches written.

    ``batches`` lists the processed batch values; any of them without rows
    in ``df`` is overwritten with an empty partition. Each batch is one file,
    written by one task, unless it is too large for that: adaptive execution
    then spreads it. ``files_per_batch=k`` instead salts every batch over
    ``k`` keys, so each is written by up to ``k`` tasks. ``df`` is computed once; the batches it holds are observed while
    it is written. Returns the emptied batch values.
    """
    written = Observation()
    df = df.observe(written, F.collect_set(by).alias("batches"), F.max(F.isnull(by)).alias("unnamed"))
    if files_per_batch:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_batch))
        # An explicit partition count keeps adaptive execution from merging the salted parts.
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        placed = df.repartition(max(n, files_per_batch), F.col(by), spread)
    else:
        placed = df.hint("rebalance", by)
    (
        placed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(root)
    )
    emptied = []
    if batches:
        present = {*written.get["batches"], *([None] if written.get["unnamed"] else [])}
        empty = df.drop(by).limit(0)
        for value in batches:
            if value not in present:
                empty.write.mode("overwrite").parquet(_partition_path(root, by, value))
                emptied.append(value)
    return emptied


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into a new folder that all machines share, and read from there.

    Nothing needs the shuffle files of the computation any more, so they go at
    once; those of all steps together can fill the executors' disks.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, label), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The written table, with its partition column typed by discovery."""
    df = spark.read.parquet(root)
    return df.select(*columns) if columns else df


def read_if_present(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame | None:
    """The written table, or None when nothing has been written there yet."""
    try:
        return read_written(spark, root, columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def compare_batches(expected: DataFrame, actual: DataFrame, by: str = "batch_date") -> DataFrame:
    """Per batch: expected rows, rows read, and whether both are equal as multisets.

    Each side is read once and collapsed to distinct rows with their
    multiplicity (grouping treats NULL as equal to NULL and NaN as equal to
    NaN); the two are joined on every column with NULL-safe equality, and
    a batch matches when every distinct row has the same multiplicity on
    both sides.
    """
    cols = expected.columns
    left = expected.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n_expected"))
    right = actual.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n_read"))
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], "__n_read")
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "full_outer")
    n_e = F.coalesce(F.col("__n_expected"), F.lit(0))
    n_r = F.coalesce(F.col("__n_read"), F.lit(0))
    return joined.groupBy(F.coalesce(F.col(by), F.col(f"__r_{by}")).alias(by)).agg(
        F.sum(n_e).cast("long").alias("rows_expected"),
        F.sum(n_r).cast("long").alias("rows_read"),
        F.bool_and(n_e == n_r).alias("matches"),
    )
