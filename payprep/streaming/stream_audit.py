"""Data-quality counts maintained while payments arrive as a stream.

Counts and value histograms of disjoint inputs add up, so each
micro-batch contributes partial aggregates: the counted checks per batch,
and per batch, measure and distinct value the number of rows. They are
written under the micro-batch id with dynamic partition overwrite, so a
replayed micro-batch replaces its own contribution and a restart neither
loses nor double-counts rows (the stream's checkpoint commits a
micro-batch only after its partials are written).

The current findings are the sums of the partials; the outlier check
needs each batch's percentile over *all* its rows, which the summed
histogram gives exactly. ``compact`` folds the partials into a snapshot
so that reading the findings of a long-running stream stays cheap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from payprep.operators import audit
from payprep.operators.quantiles import DEFAULT_P, quantiles_from_histogram, value_histogram
from payprep.schema import OUTLIER_COLUMNS
from payprep.sources.tables import with_batch_date

EPOCH = "_epoch"


THROUGH = "through"


def _paths(state_root: str) -> dict:
    return {
        "counts": os.path.join(state_root, "counts"),
        "histogram": os.path.join(state_root, "histogram"),
        "snapshot_counts": os.path.join(state_root, "compacted", "counts"),
        "snapshot_histogram": os.path.join(state_root, "compacted", "histogram"),
        "checkpoint": os.path.join(state_root, "checkpoint"),
    }


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest_snapshot(spark: SparkSession, paths: dict) -> int | None:
    """The micro-batch id the newest complete snapshot covers, if any.

    A snapshot's histogram is written before its counts, so a snapshot is
    complete once its counts exist.
    """
    counts = _read_if_present(spark, paths["snapshot_counts"])
    if counts is None:
        return None
    return counts.agg(F.max(THROUGH)).first()[0]


def _summed(spark: SparkSession, paths: dict) -> tuple[DataFrame, DataFrame, int | None]:
    """Counts and histogram of everything consumed: the newest snapshot plus later partials."""
    through = _latest_snapshot(spark, paths)
    counts = spark.read.parquet(paths["counts"])
    hist = spark.read.parquet(paths["histogram"])
    if through is not None:
        counts = counts.where(F.col(EPOCH) > through).drop(EPOCH).unionByName(
            spark.read.parquet(paths["snapshot_counts"]).where(F.col(THROUGH) == through).drop(THROUGH)
        )
        hist = hist.where(F.col(EPOCH) > through).drop(EPOCH).unionByName(
            spark.read.parquet(paths["snapshot_histogram"]).where(F.col(THROUGH) == through).drop(THROUGH)
        )
    else:
        counts, hist = counts.drop(EPOCH), hist.drop(EPOCH)
    counts = counts.groupBy("batch_date", "check_name", "column_name").agg(F.sum("n_bad").cast("long").alias("n_bad"))
    hist = hist.groupBy("batch_date", "column_name", "value").agg(F.sum("cnt").cast("long").alias("cnt"))
    latest = spark.read.parquet(paths["counts"]).agg(F.max(EPOCH)).first()[0]
    return counts, hist, latest


def compact(spark: SparkSession, state_root: str) -> int | None:
    """Fold the newest snapshot and all later partials into a new snapshot; returns its micro-batch id.

    Nothing is removed: older snapshots and partials stay where they are
    and are simply no longer read, since readers take the newest snapshot
    and only the partials after it.
    """
    paths = _paths(state_root)
    counts, hist, latest = _summed(spark, paths)
    if latest is None or latest == _latest_snapshot(spark, paths):
        return None
    for df, key in ((hist, "snapshot_histogram"), (counts, "snapshot_counts")):
        (
            df.withColumn(THROUGH, F.lit(int(latest)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(THROUGH)
            .parquet(paths[key])
        )
    return int(latest)


def _write_partial(df: DataFrame, epoch_id: int, root: str) -> None:
    (
        df.withColumn(EPOCH, F.lit(int(epoch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(root)
    )


def counted_checks() -> list:
    """The audit's checks that are plain counts (all but the outlier checks)."""
    return [c for c in audit.all_checks() if not c.needs_threshold]


def audit_partials(batch: DataFrame, epoch_id: int, state_root: str) -> None:
    """Write one micro-batch's check counts and value histogram.

    Few tasks read the rows of a micro-batch of few files, however many are planned, so these are spread over all cores first.
    """
    paths = _paths(state_root)
    rows = with_batch_date(batch.repartition(batch.sparkSession.sparkContext.defaultParallelism))
    rows.persist()
    try:
        _write_partial(audit.run_checks(rows, counted_checks()), epoch_id, paths["counts"])
        _write_partial(value_histogram(rows, OUTLIER_COLUMNS), epoch_id, paths["histogram"])
    finally:
        rows.unpersist()


def run_stream_audit(spark: SparkSession, rows: DataFrame, state_root: str) -> None:
    """Consume what is available of a payments row stream into the audit's partials."""
    query = (
        rows.writeStream.foreachBatch(lambda df, epoch: audit_partials(df, epoch, state_root))
        .option("checkpointLocation", _paths(state_root)["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_audit_findings(
    spark: SparkSession,
    state_root: str,
    p: float = DEFAULT_P,
    factor: float = audit.OUTLIER_FACTOR,
) -> DataFrame:
    """The findings of all rows consumed so far, per batch, check and column, zeros included."""
    counts, hist, _ = _summed(spark, _paths(state_root))
    q = quantiles_from_histogram(hist, p).select("batch_date", "column_name", "quantile_value")
    bound = F.lit(float(factor)) * F.col("quantile_value")
    outliers = (
        hist.join(q, ["batch_date", "column_name"], "left")
        .groupBy("batch_date", "column_name")
        .agg(F.sum(F.when(F.col("value") > bound, F.col("cnt")).otherwise(0)).cast("long").alias("n_bad"))
        .select("batch_date", F.lit("outlier").alias("check_name"), "column_name", "n_bad")
    )
    return counts.unionByName(outliers)
