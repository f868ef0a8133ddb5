"""Queries over the stored payments table agree with their reference SQL (DuckDB) at sf0.01."""

import pytest

from payprep.plans import batch_jobs as q
from payprep.plans import sql
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

CASES = {
    "audit_nan": (q.audit_nan, sql.NAN_COUNTS_SQL),
    "audit_null": (q.audit_null, sql.NULL_COUNTS_SQL),
    "audit_negative": (q.audit_negative, sql.NEGATIVE_COUNTS_SQL),
    "audit_batch_date": (q.audit_batch_date, sql.DATE_MISMATCH_COUNTS_SQL),
    "audit_outliers": (q.audit_outliers, sql.OUTLIER_COUNTS_SQL),
    "audit_time_consistency": (q.audit_time_consistency, sql.TIME_MISMATCH_COUNTS_SQL),
    "audit_fraud_domain": (q.audit_fraud_domain, sql.LABEL_DOMAIN_COUNTS_SQL),
    "audit_findings": (q.audit_findings, sql.ALL_FINDINGS_SQL),
    "audit_report": (q.audit_report, sql.FAILING_FINDINGS_SQL),
    "audit_clean_output": (q.audit_clean_output, sql.CLEAN_OUTPUT_FINDINGS_SQL),
    "batch_quantiles": (q.batch_quantiles, sql.BATCH_PERCENTILES_SQL),
    "distinct_scenarios": (q.distinct_scenarios, sql.DISTINCT_SCENARIOS_SQL),
    "drop_missing": (q.drop_missing, sql.DROP_MISSING_SQL),
    "require_not_null": (q.require_not_null, sql.REQUIRE_CUSTOMER_SQL),
    "require_non_negative": (q.require_non_negative, sql.REQUIRE_NON_NEGATIVE_SQL),
    "require_any_time": (q.require_any_time, sql.REQUIRE_ANY_TIME_SQL),
    "require_batch_date": (q.require_batch_date, sql.REQUIRE_BATCH_DATE_SQL),
    "fill_days_from_seconds": (q.fill_days_from_seconds, sql.FILL_DAYS_SQL),
    "fill_seconds_from_days": (q.fill_seconds_from_days, sql.FILL_SECONDS_SQL),
    "fill_datetime": (q.fill_datetime, sql.FILL_DATETIME_SQL),
    "cap_outliers": (q.cap_outliers, sql.CAP_OUTLIERS_RAW_SQL),
    "fill_mean_amount": (q.fill_mean_amount, sql.FILL_MEAN_AMOUNT_SQL),
    "trim_outliers": (q.trim_outliers, sql.TRIM_OUTLIERS_RAW_SQL),
    "sample_batches": (q.sample_batches, sql.SAMPLE_BATCHES_SQL),
    "clean_capped_batches": (q.clean_capped_batches, sql.CLEAN_CAPPED_ROWS_SQL),
    "clean_capped_mean_filled": (q.clean_capped_mean_filled, sql.CLEAN_MEAN_FILLED_ROWS_SQL),
    "clean_trimmed_batches": (q.clean_trimmed_batches, sql.CLEAN_TRIMMED_ROWS_SQL),
    "clean_trimmed_first_batch": (q.clean_trimmed_first_batch, sql.CLEAN_TRIMMED_FIRST_BATCH_SQL),
    "clean_step_counts": (q.clean_step_counts, sql.STEP_COUNTS_SQL),
    "clean_repair_counts": (q.clean_repair_counts, sql.REPAIR_COUNTS_SQL),
    "quarantine_rejected_rows": (q.quarantine_rejected_rows, sql.QUARANTINED_ROWS_SQL),
    "row_defect_flags": (q.row_defect_flags, sql.ROW_DEFECT_FLAGS_SQL),
    "outlier_rows": (q.outlier_rows, sql.OUTLIER_ROWS_SQL),
    "late_rows": (q.late_rows, sql.LATE_ROWS_SQL),
    "audit_duplicate_ids": (q.audit_duplicate_ids, sql.DUPLICATE_IDS_SQL),
    "fraud_rate_by_batch": (q.fraud_rate_by_batch, sql.FRAUD_RATE_SQL),
    "fraud_scenario_crosstab": (q.fraud_scenario_crosstab, sql.SCENARIO_CROSSTAB_SQL),
    "audit_label_scenario_mismatch": (q.audit_label_scenario_mismatch, sql.LABEL_SCENARIO_MISMATCH_SQL),
    "batch_load_profile": (q.batch_load_profile, sql.LOAD_PROFILE_SQL),
    "manifest_check": (q.manifest_check, sql.MANIFEST_CHECK_SQL),
    "read_manifest_batches": (q.read_manifest_batches, sql.MANIFEST_ROWS_SQL),
    "clean_manifest_batches": (q.clean_manifest_batches, sql.CLEAN_MANIFEST_ROWS_SQL),
    "customer_concentration": (q.customer_concentration, sql.CUSTOMER_CONCENTRATION_SQL),
    "audit_amount_distribution": (q.audit_amount_distribution, sql.AMOUNT_DISTRIBUTION_SQL),
    "terminal_activity": (q.terminal_activity, sql.TERMINAL_ACTIVITY_SQL),
    "fraud_by_hour": (q.fraud_by_hour, sql.FRAUD_BY_HOUR_SQL),
    "scenario_amount_profile": (q.scenario_amount_profile, sql.SCENARIO_AMOUNT_PROFILE_SQL),
    "customer_velocity": (q.customer_velocity, sql.CUSTOMER_VELOCITY_SQL),
    "fraud_kept_by_cleaning": (q.fraud_kept_by_cleaning, sql.FRAUD_KEPT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, statement = CASES[name]
    root = data_dir(scale)
    cols, rows = duckdb_rows(root, statement)
    assert_same_rows(query(spark, root), cols, rows)
