"""Plan shape: no Python in the hot path, few scans, filters pushed to the Parquet reader."""

import pytest

from payprep.plans import batch_jobs, file_jobs
from tests.helpers import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]

QUERIES = [
    batch_jobs.clean_capped_batches,
    batch_jobs.audit_findings,
    batch_jobs.clean_trimmed_batches,
    batch_jobs.sample_batches,
    batch_jobs.batch_load_profile,
    batch_jobs.audit_duplicate_ids,
    file_jobs.csv_malformed_lines,
    file_jobs.read_batches_from_lines,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_main_pass_is_one_scan_after_statistics(spark):
    text = plan_text(batch_jobs.clean_capped_batches(spark, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1


def test_audit_needs_no_scan_after_its_two_passes(spark):
    text = plan_text(batch_jobs.audit_findings(spark, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 0


def test_manifest_filter_reaches_the_scan(spark):
    text = plan_text(batch_jobs.read_manifest_batches(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(source_file" in text or "PushedFilters: [IsNotNull(source_file), In(source_file" in text


def test_first_batch_filter_reaches_the_scan(spark):
    payments = batch_jobs.read_payments(spark, data_dir("sf0.001"))
    text = plan_text(batch_jobs.first_batch(payments))
    assert "EqualTo(source_file" in text


def test_sampling_limits_each_task_before_the_shuffle(spark):
    text = plan_text(batch_jobs.sample_batches(spark, data_dir("sf0.001")))
    assert text.count("WindowGroupLimit") >= 2
