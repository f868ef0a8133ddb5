"""Queries over the stored ``payments`` table of a data folder.

Each function takes a session and the folder holding the tables and
returns a lazy DataFrame. A batch is the rows sharing ``source_file``, and
its ``batch_date`` is the date in the file's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.operators import audit, outliers, profile, rules, sampling
from payprep.operators.quantiles import batch_quantiles as _batch_quantiles
from payprep.operators.smalljoin import MAX_BROADCAST_ROWS, small_table
from payprep.plans import cleaning
from payprep.schema import CLEAN_COLUMNS
from payprep.sources.tables import read_manifest, read_payments, with_batch_date


def _payments(spark: SparkSession, root: str, batch_date: bool = True) -> DataFrame:
    return read_payments(spark, root, batch_date)


# Audits of raw batches.

def audit_nan(spark: SparkSession, root: str) -> DataFrame:
    """NaN amounts per batch."""
    return audit.audit_nan(_payments(spark, root), ["tx_amount"])


def audit_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL values per batch and schema column."""
    return audit.audit_null(_payments(spark, root))


def audit_negative(spark: SparkSession, root: str) -> DataFrame:
    """Negative values per batch in each numeric column."""
    return audit.audit_negative(_payments(spark, root))


def audit_batch_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch dated on another day than their file."""
    return audit.audit_batch_date(_payments(spark, root))


def audit_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch whose seconds and days counters disagree."""
    return audit.audit_time_consistency(_payments(spark, root))


def audit_fraud_domain(spark: SparkSession, root: str) -> DataFrame:
    """Fraud labels outside {0, 1} per batch."""
    return audit.audit_domain(_payments(spark, root))


def batch_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 99th percentile and maximum of amount, seconds and days per raw batch."""
    return _batch_quantiles(_payments(spark, root), exact=True).drop("n_values")


def batch_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 99th percentile and exact maximum per raw batch."""
    return _batch_quantiles(_payments(spark, root), exact=False).drop("n_values")


def audit_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Values above 100 times the batch's exact 99th percentile."""
    return audit.audit_outliers(_payments(spark, root), exact=True)


def audit_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Values above 100 times the batch's approximate 99th percentile."""
    return audit.audit_outliers(_payments(spark, root), exact=False)


def distinct_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Every fraud scenario value across all batches."""
    return audit.distinct_values(_payments(spark, root), "tx_fraud_scenario")


def audit_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every check per batch and column, zeros included."""
    return audit.audit_findings(_payments(spark, root))


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """The failing batches, checks and columns only."""
    return audit.audit_report(_payments(spark, root))


def row_defect_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each raw row with the defects the audit counts."""
    return audit.row_defect_flags(_payments(spark, root))


def outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows holding a value above 100 times its batch percentile."""
    return audit.outlier_rows(_payments(spark, root))


# Profiles.

def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in another day's file, with how many days late."""
    return profile.late_rows(_payments(spark, root))


def audit_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Repeated transaction ids: rows, distinct rows and files per id."""
    return profile.duplicate_ids(_payments(spark, root))


def fraud_rate_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Fraud volume and share per batch."""
    return profile.fraud_rate_by_batch(_payments(spark, root))


def fraud_scenario_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows per fraud label and scenario pair."""
    return profile.fraud_scenario_crosstab(_payments(spark, root, batch_date=False))


def audit_label_scenario_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch whose fraud label and scenario contradict."""
    return profile.label_scenario_mismatch(_payments(spark, root))


def batch_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average and peak transactions per second per batch."""
    return profile.batch_load_profile(_payments(spark, root))


# Single rules, as stand-alone operators.

def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Rows that carry every required column."""
    return rules.drop_missing(_payments(spark, root, batch_date=False))


def require_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows that name a customer."""
    return rules.require_not_null(_payments(spark, root, batch_date=False))


def require_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose customer id is zero or positive."""
    return rules.require_non_negative(_payments(spark, root, batch_date=False))


def require_any_time(spark: SparkSession, root: str) -> DataFrame:
    """Rows with at least one time counter."""
    return rules.require_any(_payments(spark, root, batch_date=False))


def require_batch_date(spark: SparkSession, root: str) -> DataFrame:
    """Rows dated on the day their file is named after."""
    return rules.require_batch_date(_payments(spark, root))


def fill_days_from_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Every row, a missing day counter filled from seconds."""
    return rules.fill_days_from_seconds(_payments(spark, root, batch_date=False))


def fill_seconds_from_days(spark: SparkSession, root: str) -> DataFrame:
    """Every row, a missing seconds counter filled from days."""
    return rules.fill_seconds_from_days(_payments(spark, root, batch_date=False))


def fill_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Every row, a missing datetime filled with the batch's midnight."""
    return rules.fill_datetime(_payments(spark, root))


def cap_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with amount, seconds and days capped at the batch's exact 99th percentile."""
    return outliers.cap_outliers(_payments(spark, root))


def fill_mean_amount(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with a missing or NaN amount filled with the batch mean."""
    return outliers.fill_mean(_payments(spark, root), ["tx_amount"])


def trim_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows below the batch's exact 99th percentile of amount, then of seconds."""
    return outliers.trim_outliers(_payments(spark, root), exact=True)


def trim_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows below approximate per-batch 99th percentiles of amount, then seconds."""
    return outliers.trim_outliers(_payments(spark, root), exact=False)


def sample_batches(spark: SparkSession, root: str) -> DataFrame:
    """The first 10,000 rows of every batch under a total order."""
    return sampling.sample_batches(_payments(spark, root), 10000)


# Cleaning jobs.

def clean_capped_batches(spark: SparkSession, root: str) -> DataFrame:
    """The main cleaning job: clean every batch and cap at its exact 99th percentile."""
    return cleaning.clean_capped(_payments(spark, root), exact=True).select(*CLEAN_COLUMNS)


def clean_capped_batches_approx(spark: SparkSession, root: str) -> DataFrame:
    """The main cleaning job with approximate per-batch caps."""
    return cleaning.clean_capped(_payments(spark, root), exact=False).select(*CLEAN_COLUMNS)


def clean_capped_mean_filled(spark: SparkSession, root: str) -> DataFrame:
    """Clean, fill missing amounts with the batch mean, then cap."""
    return cleaning.clean_mean_filled(_payments(spark, root)).select(*CLEAN_COLUMNS)


def clean_trimmed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Clean every batch and drop outliers of amount, then seconds."""
    return cleaning.clean_trimmed(_payments(spark, root)).select(*CLEAN_COLUMNS)


def first_batch_name(df: DataFrame) -> str | None:
    """The smallest ``source_file``: a single value computed by an aggregate."""
    row = df.agg(F.min("source_file").alias("name")).first()
    return row["name"] if row else None


def first_batch(payments: DataFrame) -> DataFrame:
    """Rows of the batch with the smallest file name, selected by a literal (pushed-down) filter."""
    return payments.where(F.col("source_file") == F.lit(first_batch_name(payments)))


def clean_trimmed_first_batch(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The scheduled job: the earliest batch's first ``n`` rows, cleaned and trimmed.

    The batch is picked by name with one aggregate, and its name is then a
    literal filter that the Parquet scan pushes down. The ``n`` rows are
    taken once (a top-n, not a sort of the batch) and the cleaning passes
    run over them, not over the batch again.
    """
    head, _ = small_table(sampling.first_rows(first_batch(_payments(spark, root)), n), max_rows=n)
    return cleaning.clean_trimmed(head).select(*CLEAN_COLUMNS)


def clean_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch surviving each cleaning rule."""
    return cleaning.clean_step_counts(_payments(spark, root))


def clean_repair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Values per batch that the main job filled or capped."""
    return cleaning.clean_repair_counts(_payments(spark, root))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every row the cleaning drops, with the first rule that drops it."""
    return cleaning.quarantine_rejected(_payments(spark, root)).select(*CLEAN_COLUMNS, "reason")


def audit_clean_output(spark: SparkSession, root: str) -> DataFrame:
    """The audit's failing checks, re-run on the cleaned batches."""
    clean = cleaning.clean_capped(_payments(spark, root), exact=True)
    return audit.audit_report(clean)


# Manifest.

def manifest_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct file names of the manifest, as listed (case and spaces kept)."""
    return read_manifest(spark, root).select("file_name").distinct()


def select_listed(payments: DataFrame, names: DataFrame, max_names: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows whose ``source_file`` is one of ``names``.

    A manifest of bounded size becomes a literal ``IN`` filter, which the
    scan pushes down so unlisted batches are skipped while reading; a
    larger one is applied as a semi join.
    """
    if names.count() <= max_names:
        listed = [r["file_name"] for r in names.collect()]
        return payments.where(F.col("source_file").isin(listed))
    return payments.join(names.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi")


def read_manifest_batches(spark: SparkSession, root: str) -> DataFrame:
    """Payments rows of the batches the manifest names exactly."""
    payments = read_payments(spark, root, batch_date=False)
    return with_batch_date(select_listed(payments, manifest_names(spark, root)))


def clean_manifest_batches(spark: SparkSession, root: str) -> DataFrame:
    """The original run: clean and cap exactly the batches the manifest names."""
    return cleaning.clean_capped(read_manifest_batches(spark, root)).select(*CLEAN_COLUMNS)


def manifest_check(spark: SparkSession, root: str) -> DataFrame:
    """Manifest names not delivered, listed twice or fine, and delivered files never listed."""
    listed = read_manifest(spark, root).groupBy("file_name").agg(F.count(F.lit(1)).alias("n_listed"))
    delivered = (
        read_payments(spark, root, batch_date=False)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumnRenamed("source_file", "file_name")
    )
    joined = listed.join(delivered, "file_name", "full_outer")
    status = (
        F.when(F.col("n_listed").isNull(), F.lit("not_listed"))
        .when(F.col("n_rows").isNull(), F.lit("not_delivered"))
        .when(F.col("n_listed") > 1, F.lit("repeated"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name",
        status.alias("status"),
        F.coalesce(F.col("n_listed"), F.lit(0)).cast("long").alias("n_listed"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, how concentrated payments are on the busiest account."""
    return profile.customer_concentration(_payments(spark, root))


def audit_amount_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch and amount band, to compare the shape of amounts across days."""
    return profile.amount_distribution(_payments(spark, root))


def terminal_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct customers and fraud rows per batch and terminal."""
    return profile.terminal_activity(_payments(spark, root))


def fraud_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Fraud share per hour of day across all batches."""
    return profile.fraud_by_hour(_payments(spark, root, batch_date=False))


def scenario_amount_profile(spark: SparkSession, root: str) -> DataFrame:
    """How each labelled fraud scenario differs in amount and time of day."""
    return profile.scenario_amount_profile(_payments(spark, root, batch_date=False))


def customer_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's busiest hour per batch, to spot taken-over accounts by bursts of payments."""
    return profile.customer_velocity(_payments(spark, root))


def fraud_kept_by_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """How much of each fraud scenario the capping and the trimming job keep."""
    return cleaning.fraud_kept(_payments(spark, root))
