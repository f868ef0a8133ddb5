"""End-to-end batch jobs: read delivered files, clean, write Parquet.

These are the runnable forms of the cleaning plans. Each reads daily files
(or the stored payments table), cleans them in one plan, and writes the
result partitioned by batch date, replacing only the processed dates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.operators import sampling
from payprep.plans import cleaning
from payprep.plans.batch_jobs import first_batch, select_listed
from payprep.operators.smalljoin import small_table
from payprep.schema import CLEAN_COLUMNS
from payprep.session import scratch_path
from payprep.sources import files, sinks
from payprep.sources.catalog import daily_files, list_objects
from payprep.sources.tables import read_payments, with_batch_date


@dataclass
class JobResult:
    """What a job wrote: the processed batch dates and the ones left empty."""

    batches: list
    emptied: list


def _processed_dates(rows: DataFrame) -> list:
    """The distinct batch dates of ``rows``, one value per day; only the date's source column is read."""
    return [r[0] for r in rows.select("batch_date").distinct().collect() if r[0] is not None]


def _delivered(spark: SparkSession, files_root: str) -> DataFrame:
    """The daily files under ``files_root``, from the listing alone."""
    return daily_files(list_objects(spark, files_root))


def run_clean_capped(spark: SparkSession, files_root: str, out_root: str, exact: bool = True) -> JobResult:
    """Clean every daily file under ``files_root``, cap each file's outliers, write Parquet by date.

    Each file is a batch of its own. Several files may share a date: they are
    written in one job into that date's partition, so none replaces another.
    """
    dates = _processed_dates(_delivered(spark, files_root))
    clean = cleaning.clean_capped(files.read_batches(spark, files_root), by=["source_file"], exact=exact)
    return JobResult(dates, sinks.write_batches(clean.select(*CLEAN_COLUMNS), out_root, batches=dates))


def run_clean_trimmed(spark: SparkSession, root: str, out_root: str) -> JobResult:
    """Clean every batch of the payments table, drop its outliers and write Parquet by date."""
    raw = read_payments(spark, root)
    dates = _processed_dates(raw)
    return JobResult(dates, sinks.write_batches(cleaning.clean_trimmed(raw).select(*CLEAN_COLUMNS), out_root, batches=dates))


def run_clean_manifest_files(spark: SparkSession, files_root: str, names: DataFrame, out_root: str) -> list[str]:
    """Clean and cap exactly the delivered files whose name the manifest lists, and write them by date.

    Returns the listed names that match no daily file. Dates without a listed
    file keep their earlier output.
    """
    listed = [r[0] for r in names.select("file_name").distinct().collect()]
    found = _delivered(spark, files_root).where(F.col("name").isin(listed)).select("name", "batch_date").distinct().collect()
    clean = cleaning.clean_capped(files.read_batches(spark, files_root, names=listed), by=["source_file"]).select(*CLEAN_COLUMNS)
    sinks.write_batches(clean, out_root, batches=[r["batch_date"] for r in found])
    return sorted(set(listed) - {r["name"] for r in found})


def run_clean_manifest(spark: SparkSession, root: str, names: DataFrame, out_root: str) -> DataFrame:
    """Clean and cap exactly the listed batches of the payments table and write them.

    Returns the listed names that match no delivered file; they are
    reported, not treated as errors.
    """
    payments = read_payments(spark, root, batch_date=False)
    listed = names.select("file_name").distinct()
    raw = with_batch_date(select_listed(payments, listed))
    dates = _processed_dates(raw)
    clean = cleaning.clean_capped(raw).select(*CLEAN_COLUMNS)
    sinks.write_batches(clean, out_root, batches=dates)
    delivered = payments.select(F.col("source_file").alias("file_name")).distinct()
    return listed.join(delivered, "file_name", "left_anti")


def run_clean_with_quarantine(spark: SparkSession, root: str, out_root: str) -> JobResult:
    """Clean and cap the payments table, writing clean rows and rejected rows side by side.

    Clean rows go to ``<out_root>/clean`` and quarantined rows, with the
    rule that dropped them, to ``<out_root>/quarantine``; both are
    partitioned by batch date.
    """
    raw = read_payments(spark, root)
    dates = _processed_dates(raw)
    clean = cleaning.clean_capped(raw).select(*CLEAN_COLUMNS)
    emptied = sinks.write_batches(clean, f"{out_root}/clean", batches=dates)
    rejected = cleaning.quarantine_rejected(raw).select(*CLEAN_COLUMNS, "reason")
    sinks.write_batches(rejected, f"{out_root}/quarantine", batches=dates)
    return JobResult(dates, emptied)


def run_trimmed_first_batch(spark: SparkSession, root: str, out_root: str, n: int = 1000) -> JobResult:
    """The scheduled job: the earliest batch's first ``n`` rows, cleaned, trimmed, written.

    It overwrites only that batch's partition, so a failed run can simply
    be retried.
    """
    head, _ = small_table(sampling.first_rows(first_batch(read_payments(spark, root)), n), max_rows=n)
    dates = _processed_dates(head)
    out = cleaning.clean_trimmed(head).select(*CLEAN_COLUMNS)
    emptied = sinks.write_batches(out, out_root, batches=dates)
    return JobResult(dates, emptied)


def verify_written_batches(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the main job's output, read it back, and compare per batch date."""
    target = out_root or scratch_path(spark, "verify-written")
    clean = cleaning.clean_capped(read_payments(spark, root)).select(*CLEAN_COLUMNS)
    sinks.write_batches(clean, target)
    back = sinks.read_written(spark, target, CLEAN_COLUMNS)
    return sinks.compare_batches(clean, back)


def run_audit_report(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the failing checks of the raw payments batches as a findings table."""
    from payprep.operators import audit

    findings = audit.audit_report(read_payments(spark, root))
    findings.repartition(1).write.mode("overwrite").parquet(out_root)


def run_audit_files(spark: SparkSession, files_root: str, out_root: str) -> None:
    """Write the failing checks of every delivered daily file as a findings table."""
    from payprep.operators import audit

    findings = audit.audit_report(files.read_batches(spark, files_root), by=["source_file", "batch_date"])
    findings.repartition(1).write.mode("overwrite").parquet(out_root)
