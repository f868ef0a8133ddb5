"""Reference SQL (DuckDB dialect) for the gateway listing and lines queries.

The statements restate, over views ``payment_lines`` and ``batch_files``,
what the file readers and listing classifiers return; the tests compare
the Spark queries with them.
"""

from __future__ import annotations

NAME = "regexp_extract(file_key, '[^/]*$')"
DAILY = (
    f"byte_size > 0 AND regexp_full_match({NAME}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.txt')"
    f" AND try_cast(substr({NAME}, 1, 10) AS DATE) IS NOT NULL"
)
COLS = [
    ("transaction_id", "BIGINT"),
    ("tx_datetime", "VARCHAR"),
    ("customer_id", "BIGINT"),
    ("terminal_id", "BIGINT"),
    ("tx_amount", "DOUBLE"),
    ("tx_time_seconds", "INTEGER"),
    ("tx_time_days", "INTEGER"),
    ("tx_fraud", "INTEGER"),
    ("tx_fraud_scenario", "INTEGER"),
]


def _clean(i: int) -> str:
    return f"nullif(regexp_replace(f[{i + 1}], '^\"(.*)\"$', '\\1'), '')"


def _typed(i: int, kind: str) -> str:
    v = _clean(i)
    if kind in ("BIGINT", "INTEGER"):
        return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN try_cast({v} AS {kind}) END"
    if kind == "DOUBLE":
        return (
            f"CASE WHEN {v} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({v} AS DOUBLE) END"
        )
    return v


TYPED = ", ".join(f"{_typed(i, k)} AS {n}" for i, (n, k) in enumerate(COLS))
BAD = " OR ".join(
    f"({_clean(i)} IS NOT NULL AND {_typed(i, k)} IS NULL)" for i, (n, k) in enumerate(COLS) if k != "VARCHAR"
)

DAILY_BATCH_ROWS_SQL = f"""
SELECT {TYPED}, file_key AS source_file, CAST(substr({NAME}, 1, 10) AS DATE) AS batch_date
FROM (SELECT file_key, string_split(line, ',') AS f, {NAME} AS nm FROM payment_lines
      WHERE line_no > 1 AND trim(line) <> ''
        AND file_key IN (SELECT file_key FROM batch_files WHERE {DAILY})) x"""

TXT_FILE_ROWS_SQL = f"""
SELECT {TYPED}, file_key
FROM (SELECT file_key, string_split(line, ',') AS f FROM payment_lines
      WHERE line_no > 1 AND trim(line) <> '' AND file_key LIKE '%.txt') x"""

TEXT_SPLIT_ROWS_SQL = """
SELECT f[1] AS transaction_id, f[2] AS tx_datetime, f[3] AS customer_id, f[4] AS terminal_id, f[5] AS tx_amount,
       f[6] AS tx_time_seconds, f[7] AS tx_time_days, f[8] AS tx_fraud, f[9] AS tx_fraud_scenario, file_key
FROM (SELECT file_key, string_split(CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END, ',') AS f
      FROM payment_lines WHERE file_key LIKE '%.txt' AND contains(line, ',')) x"""

_DIGITS = "regexp_full_match(v, '[+-]?[0-9]+')"
INFERRED_COLUMNS_SQL = f"""
WITH daily AS (SELECT * FROM payment_lines WHERE file_key IN (SELECT file_key FROM batch_files WHERE {DAILY})),
header AS (SELECT file_key, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') AS f FROM daily WHERE line_no = 1),
named AS (SELECT file_key, unnest(range(1, len(f) + 1)) AS pos, unnest(f) AS name FROM header),
fields AS (SELECT file_key, string_split(line, ',') AS f FROM daily WHERE line_no > 1 AND trim(line) <> ''),
cells AS (SELECT file_key, unnest(range(1, len(f) + 1)) AS pos, unnest(f) AS v FROM fields),
vals AS (SELECT file_key, pos, regexp_replace(v, '^"(.*)"$', '\\1') AS v FROM cells),
types AS (SELECT file_key, pos,
   bool_and({_DIGITS} AND try_cast(v AS INTEGER) IS NOT NULL) AS is_int,
   bool_and({_DIGITS} AND try_cast(v AS BIGINT) IS NOT NULL) AS is_bigint,
   bool_and(v = 'NaN' OR regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS is_double,
   bool_and(regexp_full_match(v, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            AND NOT contains(v, ' 24:') AND try_cast(ltrim(v) AS TIMESTAMP) IS NOT NULL) AS is_timestamp
   FROM vals WHERE v <> '' GROUP BY file_key, pos)
SELECT file_key, CAST(pos AS INTEGER) AS position, regexp_replace(name, '^"(.*)"$', '\\1') AS column_name,
       CASE WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint' WHEN is_double THEN 'double'
            WHEN is_timestamp THEN 'timestamp' ELSE 'string' END AS column_type
FROM named LEFT JOIN types USING (file_key, pos)"""

FILE_HEADERS_SQL = f"""
SELECT file_key,
       CASE WHEN t = 'transaction_id,tx_datetime,customer_id,terminal_id,tx_amount,tx_time_seconds,tx_time_days,tx_fraud,tx_fraud_scenario'
            THEN 'standard' WHEN NOT contains(t, ',') THEN 'no_comma' ELSE 'other' END AS header_kind,
       starts_with(line, chr(65279)) AS has_bom
FROM (SELECT file_key, line, regexp_replace(line, '^' || chr(65279), '') AS t FROM payment_lines
      WHERE line_no = 1 AND file_key IN (SELECT file_key FROM batch_files WHERE {DAILY})) x"""

MALFORMED_LINES_SQL = f"""
SELECT file_key, line_no, reason FROM (
  SELECT file_key, line_no,
         CASE WHEN len(f) <> 9 THEN 'field_count' WHEN {BAD} THEN 'bad_value' END AS reason
  FROM (SELECT file_key, line_no, string_split(line, ',') AS f FROM payment_lines
        WHERE line_no > 1 AND trim(line) <> ''
          AND file_key IN (SELECT file_key FROM batch_files WHERE {DAILY})) x) y
WHERE reason IS NOT NULL"""

LIST_BATCHES_SQL = f"""
SELECT {NAME} AS source_file,
       CASE WHEN regexp_full_match(substr({NAME}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(substr({NAME}, 1, 10) AS DATE) END AS batch_date,
       file_key AS path, byte_size AS length
FROM batch_files WHERE byte_size > 0 AND {NAME} <> 'train.csv'"""

REJECTED_FILES_SQL = f"""
SELECT path, reason FROM (
  SELECT file_key AS path,
         CASE WHEN byte_size = 0 THEN 'empty' WHEN {NAME} = 'train.csv' THEN 'excluded'
              WHEN NOT regexp_full_match({NAME}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.txt') THEN 'bad_name'
              WHEN try_cast(substr({NAME}, 1, 10) AS DATE) IS NULL THEN 'bad_date' END AS reason
  FROM batch_files) x WHERE reason IS NOT NULL"""

NEW_FILES_SINCE_SQL = f"""
SELECT file_key AS path, CAST(substr({NAME}, 1, 10) AS DATE) AS batch_date, last_modified,
       CAST(row_number() OVER (ORDER BY last_modified, file_key) AS INTEGER) AS arrival_rank
FROM batch_files WHERE {DAILY} AND last_modified > TIMESTAMPTZ '2021-07-01 00:00:00+00'"""

ARRIVAL_DELAY_SQL = f"""
SELECT file_key AS path, CAST(substr({NAME}, 1, 10) AS DATE) AS batch_date, last_modified,
       (epoch_us(last_modified) - epoch_us(CAST(CAST(substr({NAME}, 1, 10) AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')) / 3.6e9
         AS delay_hours
FROM batch_files WHERE {DAILY}"""
