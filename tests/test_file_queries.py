"""Listing and lines queries agree with their reference SQL (DuckDB)."""

import datetime as dt

import pytest

from payprep.plans import file_jobs as q
from payprep.sources import sql
from tests.helpers import assert_same_rows, data_dir, duckdb_rows

SINCE = dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc)

CASES = {
    "list_batches": (q.list_batches, sql.LIST_BATCHES_SQL),
    "rejected_batch_files": (q.rejected_batch_files, sql.REJECTED_FILES_SQL),
    "new_batch_files": (lambda s, r: q.new_batch_files(s, r, SINCE), sql.NEW_FILES_SINCE_SQL),
    "audit_file_headers": (q.audit_file_headers, sql.FILE_HEADERS_SQL),
    "csv_malformed_lines": (q.csv_malformed_lines, sql.MALFORMED_LINES_SQL),
    "read_batches_from_lines": (q.read_batches_from_lines, sql.DAILY_BATCH_ROWS_SQL),
    "lines_of_txt_files": (q.lines_of_txt_files, sql.TXT_FILE_ROWS_SQL),
    "read_text_split_lines": (q.read_text_split_lines, sql.TEXT_SPLIT_ROWS_SQL),
    "infer_file_columns": (q.infer_file_columns, sql.INFERRED_COLUMNS_SQL),
    "gateway_arrival_delay": (q.gateway_arrival_delay, sql.ARRIVAL_DELAY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, statement = CASES[name]
    root = data_dir(scale)
    cols, rows = duckdb_rows(root, statement)
    assert_same_rows(query(spark, root), cols, rows)


def test_list_batches_is_ordered_by_path(spark):
    paths = [r["path"] for r in q.list_batches(spark, data_dir("sf0.01")).collect()]
    assert paths == sorted(paths)
