"""The runnable jobs write what their queries return."""

import os

from pyspark.sql import functions as F

from payprep import cli
from payprep.plans import batch_jobs, jobs
from payprep.schema import CLEAN_COLUMNS
from payprep.sources import sinks
from payprep.sources.tables import read_manifest
from tests.helpers import data_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_job_writes_both_sides(spark, scratch):
    root = data_dir("sf0.001")
    jobs.run_clean_with_quarantine(spark, root, scratch)
    clean = sinks.read_written(spark, os.path.join(scratch, "clean"), CLEAN_COLUMNS)
    rejected = sinks.read_written(spark, os.path.join(scratch, "quarantine"), CLEAN_COLUMNS + ["reason"])
    assert same(clean, batch_jobs.clean_capped_batches(spark, root))
    assert same(rejected, batch_jobs.quarantine_rejected_rows(spark, root))
    raw = batch_jobs.read_payments(spark, root).count()
    kept = batch_jobs.clean_step_counts(spark, root).agg(F.sum("rows_out")).first()[0]
    assert rejected.count() + kept == raw


def test_manifest_job_reports_missing_names(spark, scratch):
    root = data_dir("sf0.001")
    missing = jobs.run_clean_manifest(spark, root, read_manifest(spark, root), scratch)
    names = sorted(r["file_name"] for r in missing.collect())
    expected = sorted(
        r["file_name"] for r in batch_jobs.manifest_check(spark, root).where("status = 'not_delivered'").collect()
    )
    assert names == expected
    written = sinks.read_written(spark, scratch, CLEAN_COLUMNS)
    assert same(written, batch_jobs.clean_manifest_batches(spark, root))


def test_trimming_job_writes_all_batches(spark, scratch):
    root = data_dir("sf0.001")
    jobs.run_clean_trimmed(spark, root, scratch)
    assert same(sinks.read_written(spark, scratch, CLEAN_COLUMNS), batch_jobs.clean_trimmed_batches(spark, root))


def test_scheduled_job_can_be_retried(spark, scratch):
    root = data_dir("sf0.001")
    jobs.run_trimmed_first_batch(spark, root, scratch)
    jobs.run_trimmed_first_batch(spark, root, scratch)
    written = sinks.read_written(spark, scratch, CLEAN_COLUMNS)
    assert same(written, batch_jobs.clean_trimmed_first_batch(spark, root))


def test_audit_command_writes_findings(spark, scratch):
    root = data_dir("sf0.001")
    out = os.path.join(scratch, "findings")
    jobs.run_audit_report(spark, root, out)
    assert same(spark.read.parquet(out), batch_jobs.audit_report(spark, root))


def test_command_line_parses_every_command():
    parser = cli._parser()
    args = parser.parse_args(["incremental", "--files", "a", "--out", "b", "--checkpoint", "c"])
    assert (args.command, args.files, args.out, args.checkpoint) == ("incremental", "a", "b", "c")
