"""Reference SQL (DuckDB dialect) for the queries over the stored tables.

Each constant states, in plain SQL over views named after the tables, what
a query of ``batch_jobs`` returns. The test suite runs them with DuckDB and
compares the results with the Spark queries. The statements are built from
shared fragments so the cleaning rules and the percentile definition are
written once.
"""

from __future__ import annotations

# Raw rows with their batch date.
RAW = "SELECT *, CAST(substr(source_file, 1, 10) AS DATE) AS batch_date FROM payments"
DATE_TXT = "strftime(batch_date, '%Y-%m-%d')"
MIDNIGHT = f"({DATE_TXT} || ' 00:00:00')"
COLS9 = (
    "transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, "
    "tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario"
)
CLEAN_OUT = COLS9 + ", source_file, batch_date"
INT_MIN, INT_MAX = -2147483648, 2147483647


def kept_rows(source: str = "raw") -> str:
    """Rows the cleaning rules keep, filled, from a relation with ``batch_date``."""
    return f"""
    (SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount,
            coalesce(tx_time_seconds,
                     CASE WHEN CAST(tx_time_days AS BIGINT) * 86400 BETWEEN {INT_MIN} AND {INT_MAX}
                          THEN CAST(CAST(tx_time_days AS BIGINT) * 86400 AS INTEGER) END) AS tx_time_seconds,
            tx_time_days, tx_fraud, tx_fraud_scenario, source_file, batch_date
     FROM (SELECT transaction_id, coalesce(tx_datetime, {MIDNIGHT}) AS tx_datetime, customer_id, terminal_id,
                  tx_amount, tx_time_seconds,
                  coalesce(tx_time_days, CAST(trunc(tx_time_seconds / 86400) AS INTEGER)) AS tx_time_days,
                  tx_fraud, tx_fraud_scenario, source_file, batch_date
           FROM {source}
           WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND terminal_id IS NOT NULL
             AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL
             AND customer_id >= 0
             AND (tx_time_seconds IS NOT NULL OR tx_time_days IS NOT NULL)) f
     WHERE split_part(tx_datetime, ' ', 1) = {DATE_TXT})"""


def percentiles(source: str, cols: list[str], by: str = "batch_date", p: str = "0.99") -> str:
    """One row per group with ``q_<col>`` (rank ceil(p*n)) and ``m_<col>`` (maximum)."""
    vals = " UNION ALL ".join(
        f"SELECT {by}, '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM {source} "
        f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
        for c in cols
    )
    pick = ", ".join(
        f"max(v) FILTER (WHERE col = '{c}' AND rn = greatest(CAST(ceil(n * {p}) AS BIGINT), 1)) AS q_{c}, "
        f"max(v) FILTER (WHERE col = '{c}') AS m_{c}"
        for c in cols
    )
    return f"""
    (SELECT {by}, {pick}
     FROM (SELECT {by}, col, v,
                  row_number() OVER (PARTITION BY {by}, col ORDER BY v) AS rn,
                  count(*) OVER (PARTITION BY {by}, col) AS n
           FROM ({vals}) u) r
     GROUP BY {by})"""


def capped(source: str, by: str = "batch_date") -> str:
    """Rows of ``source`` with amount, seconds and days capped at their group's p99."""
    return f"""
    SELECT transaction_id, tx_datetime, customer_id, terminal_id,
           CASE WHEN q_tx_amount IS NOT NULL AND (isnan(tx_amount) OR tx_amount > q_tx_amount)
                THEN q_tx_amount ELSE tx_amount END AS tx_amount,
           CASE WHEN q_tx_time_seconds IS NOT NULL AND tx_time_seconds > q_tx_time_seconds
                THEN CAST(q_tx_time_seconds AS INTEGER) ELSE tx_time_seconds END AS tx_time_seconds,
           CASE WHEN q_tx_time_days IS NOT NULL AND tx_time_days > q_tx_time_days
                THEN CAST(q_tx_time_days AS INTEGER) ELSE tx_time_days END AS tx_time_days,
           tx_fraud, tx_fraud_scenario, source_file, batch_date
    FROM {source} s
    LEFT JOIN {percentiles(source, ['tx_amount', 'tx_time_seconds', 'tx_time_days'], by)} q USING ({by})"""


def trimmed(source: str, by: str = "batch_date") -> str:
    """Rows of ``source`` strictly below the group p99 of amount, then of seconds."""
    step1 = f"""(SELECT s.* FROM {source} s JOIN {percentiles(source, ['tx_amount'], by)} q USING ({by})
                 WHERE NOT isnan(tx_amount) AND tx_amount < q_tx_amount)"""
    return f"""
    WITH t1 AS {step1}
    SELECT {CLEAN_OUT} FROM t1 JOIN {percentiles('t1', ['tx_time_seconds'], by)} q USING ({by})
    WHERE tx_time_seconds < q_tx_time_seconds"""


CLEAN_CAPPED_ROWS_SQL = f"""
WITH raw AS ({RAW}), kept AS {kept_rows('raw')}
{capped('kept')}"""

CLEAN_TRIMMED_ROWS_SQL = f"""
WITH raw AS ({RAW}), kept AS {kept_rows('raw')}
{trimmed('kept').replace('WITH t1 AS', ', t1 AS', 1)}"""

MANIFEST_SELECTED_RAW = f"SELECT * FROM ({RAW}) r WHERE source_file IN (SELECT file_name FROM batch_manifest)"

CLEAN_MANIFEST_ROWS_SQL = f"""
WITH raw AS ({MANIFEST_SELECTED_RAW}), kept AS {kept_rows('raw')}
{capped('kept')}"""

MANIFEST_ROWS_SQL = f"SELECT {CLEAN_OUT} FROM ({MANIFEST_SELECTED_RAW}) r"

MEAN_FILLED = """
    (SELECT transaction_id, tx_datetime, customer_id, terminal_id,
            CASE WHEN (tx_amount IS NULL OR isnan(tx_amount)) AND m IS NOT NULL THEN m ELSE tx_amount END AS tx_amount,
            tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario, source_file, batch_date
     FROM {src} LEFT JOIN (SELECT batch_date, avg(tx_amount) FILTER (WHERE NOT isnan(tx_amount)) AS m
                           FROM {src} GROUP BY batch_date) a USING (batch_date))"""

CLEAN_MEAN_FILLED_ROWS_SQL = f"""
WITH raw AS ({RAW}), kept AS {kept_rows('raw')}, filled AS {MEAN_FILLED.format(src='kept')}
{capped('filled')}"""

FILL_MEAN_AMOUNT_SQL = f"""
WITH raw AS ({RAW})
SELECT {CLEAN_OUT} FROM {MEAN_FILLED.format(src='raw')} f"""

CAP_OUTLIERS_RAW_SQL = f"""
WITH raw AS ({RAW})
{capped('raw')}"""

TRIM_OUTLIERS_RAW_SQL = f"""
WITH raw AS ({RAW})
, t1 AS (SELECT s.* FROM raw s JOIN {percentiles('raw', ['tx_amount'])} q USING (batch_date)
         WHERE NOT isnan(tx_amount) AND tx_amount < q_tx_amount)
SELECT {CLEAN_OUT} FROM t1 JOIN {percentiles('t1', ['tx_time_seconds'])} q USING (batch_date)
WHERE tx_time_seconds < q_tx_time_seconds"""

# Total order of a batch's rows: every schema column ascending, NULLs last.
TOTAL_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in COLS9.split(", "))

SAMPLE_BATCHES_SQL = f"""
SELECT {CLEAN_OUT} FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY {TOTAL_ORDER}) AS rn FROM ({RAW}) r
) s WHERE rn <= 10000"""

CLEAN_TRIMMED_FIRST_BATCH_SQL = f"""
WITH raw AS (SELECT * FROM ({RAW}) r WHERE source_file = (SELECT min(source_file) FROM payments)
             ORDER BY {TOTAL_ORDER} LIMIT 1000),
kept AS {kept_rows('raw')}
{trimmed('kept').replace('WITH t1 AS', ', t1 AS', 1)}"""


def _check_exprs() -> list[tuple[str, str, str]]:
    cols9 = COLS9.split(", ")
    numeric = [c for c in cols9 if c != "tx_datetime"]
    out = [("nan", "tx_amount", "isnan(tx_amount)")]
    out += [("null", c, f"{c} IS NULL") for c in cols9]
    out += [("negative", c, f"{c} < 0") for c in numeric]
    out += [("date_mismatch", "tx_datetime", f"split_part(coalesce(tx_datetime, {MIDNIGHT}), ' ', 1) <> {DATE_TXT}")]
    out += [
        ("outlier", c, f"NOT isnan(CAST({c} AS DOUBLE)) AND CAST({c} AS DOUBLE) > 100 * q_{c}")
        for c in ["tx_amount", "tx_time_seconds", "tx_time_days"]
    ]
    out += [
        ("time_mismatch", "tx_time_days",
         "tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL AND trunc(tx_time_seconds / 86400) <> tx_time_days"),
        ("label_domain", "tx_fraud", "tx_fraud IS NOT NULL AND tx_fraud NOT IN (0, 1)"),
    ]
    return out


CHECKS = _check_exprs()


def findings(source: str, checks: list[tuple[str, str, str]], by: str = "batch_date", only_bad: bool = False) -> str:
    """Counts per group for ``checks`` over ``source`` (with thresholds joined when needed)."""
    needs_q = any(name == "outlier" for name, _, _ in checks)
    rel = (
        f"(SELECT * FROM {source} LEFT JOIN "
        f"{percentiles(source, ['tx_amount', 'tx_time_seconds', 'tx_time_days'], by)} q USING ({by}))"
        if needs_q
        else f"(SELECT * FROM {source})"
    )
    parts = " UNION ALL ".join(
        f"SELECT {by}, '{name}' AS check_name, '{col}' AS column_name, "
        f"count(*) FILTER (WHERE {pred}) AS n_bad FROM j GROUP BY {by}"
        for name, col, pred in checks
    )
    where = " WHERE n_bad > 0" if only_bad else ""
    return f"WITH j AS {rel} SELECT * FROM ({parts}) x{where}"


def _raw_findings(checks, only_bad=False):
    return f"WITH raw AS ({RAW}) " + findings("raw", checks, only_bad=only_bad).replace("WITH j AS", ", j AS", 1)


def _pick(name):
    return [c for c in CHECKS if c[0] == name]


NAN_COUNTS_SQL = _raw_findings(_pick("nan"))
NULL_COUNTS_SQL = _raw_findings(_pick("null"))
NEGATIVE_COUNTS_SQL = _raw_findings(_pick("negative"))
DATE_MISMATCH_COUNTS_SQL = _raw_findings(_pick("date_mismatch"))
OUTLIER_COUNTS_SQL = _raw_findings(_pick("outlier"))
TIME_MISMATCH_COUNTS_SQL = _raw_findings(_pick("time_mismatch"))
LABEL_DOMAIN_COUNTS_SQL = _raw_findings(_pick("label_domain"))
ALL_FINDINGS_SQL = _raw_findings(CHECKS)
FAILING_FINDINGS_SQL = _raw_findings(CHECKS, only_bad=True)

CLEAN_OUTPUT_FINDINGS_SQL = (
    f"WITH raw AS ({RAW}), kept AS {kept_rows('raw')}, clean AS ({capped('kept')}) "
    + findings("clean", CHECKS, only_bad=True).replace("WITH j AS", ", j AS", 1)
)

BATCH_PERCENTILES_SQL = f"""
WITH raw AS ({RAW}), q AS {percentiles('raw', ['tx_amount', 'tx_time_seconds', 'tx_time_days'])}
SELECT batch_date, 'tx_amount' AS column_name, q_tx_amount AS quantile_value, m_tx_amount AS max_value FROM q
UNION ALL SELECT batch_date, 'tx_time_seconds', q_tx_time_seconds, m_tx_time_seconds FROM q
UNION ALL SELECT batch_date, 'tx_time_days', q_tx_time_days, m_tx_time_days FROM q"""

DISTINCT_SCENARIOS_SQL = "SELECT DISTINCT tx_fraud_scenario FROM payments"

RAW_ONLY = f"SELECT {COLS9}, source_file FROM payments"
DROP_MISSING_SQL = RAW_ONLY + (
    " WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND terminal_id IS NOT NULL"
    " AND tx_fraud IS NOT NULL AND tx_fraud_scenario IS NOT NULL"
)
REQUIRE_CUSTOMER_SQL = RAW_ONLY + " WHERE customer_id IS NOT NULL"
REQUIRE_NON_NEGATIVE_SQL = RAW_ONLY + " WHERE customer_id >= 0"
REQUIRE_ANY_TIME_SQL = RAW_ONLY + " WHERE tx_time_seconds IS NOT NULL OR tx_time_days IS NOT NULL"
REQUIRE_BATCH_DATE_SQL = f"SELECT {CLEAN_OUT} FROM ({RAW}) r WHERE split_part(tx_datetime, ' ', 1) = {DATE_TXT}"
FILL_DAYS_SQL = (
    "SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, "
    "coalesce(tx_time_days, CAST(trunc(tx_time_seconds / 86400) AS INTEGER)) AS tx_time_days, "
    "tx_fraud, tx_fraud_scenario, source_file FROM payments"
)
FILL_SECONDS_SQL = (
    "SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, "
    f"coalesce(tx_time_seconds, CASE WHEN CAST(tx_time_days AS BIGINT) * 86400 BETWEEN {INT_MIN} AND {INT_MAX} "
    "THEN CAST(CAST(tx_time_days AS BIGINT) * 86400 AS INTEGER) END) AS tx_time_seconds, "
    "tx_time_days, tx_fraud, tx_fraud_scenario, source_file FROM payments"
)
FILL_DATETIME_SQL = (
    f"SELECT transaction_id, coalesce(tx_datetime, {MIDNIGHT}) AS tx_datetime, customer_id, terminal_id, "
    f"tx_amount, tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario, source_file, batch_date FROM ({RAW}) r"
)

REJECT_REASON = f"""CASE
  WHEN transaction_id IS NULL OR customer_id IS NULL OR terminal_id IS NULL OR tx_fraud IS NULL
       OR tx_fraud_scenario IS NULL THEN 'missing_required'
  WHEN customer_id < 0 THEN 'negative_customer'
  WHEN tx_time_seconds IS NULL AND tx_time_days IS NULL THEN 'no_time'
  WHEN split_part(coalesce(tx_datetime, {MIDNIGHT}), ' ', 1) <> {DATE_TXT} THEN 'date_mismatch'
END"""

QUARANTINED_ROWS_SQL = f"""
SELECT * FROM (SELECT {CLEAN_OUT}, {REJECT_REASON} AS reason FROM ({RAW}) r) x WHERE reason IS NOT NULL"""

STEP_COUNTS_SQL = f"""
SELECT batch_date, count(*) AS rows_in,
  count(*) FILTER (WHERE reason IS NULL OR reason NOT IN ('missing_required')) AS after_missing,
  count(*) FILTER (WHERE reason IS NULL OR reason NOT IN ('missing_required', 'negative_customer')) AS after_negative,
  count(*) FILTER (WHERE reason IS NULL OR reason = 'date_mismatch') AS after_time,
  count(*) FILTER (WHERE reason IS NULL) AS rows_out
FROM (SELECT batch_date, {REJECT_REASON} AS reason FROM ({RAW}) r) x GROUP BY batch_date"""

REPAIR_COUNTS_SQL = f"""
WITH raw AS ({RAW}),
k0 AS (SELECT *, tx_time_days IS NULL AS days_missing, tx_time_seconds IS NULL AS secs_missing,
              tx_datetime IS NULL AS dt_missing FROM raw WHERE ({REJECT_REASON}) IS NULL),
k1 AS (SELECT * EXCLUDE (tx_time_days),
              coalesce(tx_time_days, CAST(trunc(tx_time_seconds / 86400) AS INTEGER)) AS tx_time_days FROM k0),
k2 AS (SELECT * EXCLUDE (tx_time_seconds),
              coalesce(tx_time_seconds, CASE WHEN CAST(tx_time_days AS BIGINT) * 86400 BETWEEN {INT_MIN} AND {INT_MAX}
                       THEN CAST(CAST(tx_time_days AS BIGINT) * 86400 AS INTEGER) END) AS tx_time_seconds FROM k1),
j AS (SELECT * FROM k2 LEFT JOIN {percentiles('k2', ['tx_amount', 'tx_time_seconds', 'tx_time_days'])} q
      USING (batch_date)),
c AS (SELECT batch_date,
        count(*) FILTER (WHERE days_missing) AS days_filled,
        count(*) FILTER (WHERE secs_missing AND tx_time_seconds IS NOT NULL) AS seconds_filled,
        count(*) FILTER (WHERE secs_missing AND tx_time_seconds IS NULL) AS seconds_overflow,
        count(*) FILTER (WHERE dt_missing) AS datetime_filled,
        count(*) FILTER (WHERE q_tx_amount IS NOT NULL AND (isnan(tx_amount) OR tx_amount > q_tx_amount))
          AS amount_capped,
        count(*) FILTER (WHERE q_tx_time_seconds IS NOT NULL AND tx_time_seconds > q_tx_time_seconds)
          AS seconds_capped,
        count(*) FILTER (WHERE q_tx_time_days IS NOT NULL AND tx_time_days > q_tx_time_days) AS days_capped
      FROM j GROUP BY batch_date)
SELECT b.batch_date, coalesce(days_filled, 0) AS days_filled, coalesce(seconds_filled, 0) AS seconds_filled,
       coalesce(seconds_overflow, 0) AS seconds_overflow, coalesce(datetime_filled, 0) AS datetime_filled,
       coalesce(amount_capped, 0) AS amount_capped, coalesce(seconds_capped, 0) AS seconds_capped,
       coalesce(days_capped, 0) AS days_capped
FROM (SELECT DISTINCT batch_date FROM raw) b LEFT JOIN c USING (batch_date)"""

LATE_ROWS_SQL = f"""
SELECT *, CAST(datediff('day', event_date, batch_date) AS INTEGER) AS days_late FROM (
  SELECT {CLEAN_OUT},
         CASE WHEN regexp_full_match(split_part(tx_datetime, ' ', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN try_cast(split_part(tx_datetime, ' ', 1) AS DATE) END AS event_date
  FROM ({RAW}) r) x
WHERE event_date IS NOT NULL AND event_date <> batch_date"""

FRAUD_RATE_SQL = f"""
SELECT batch_date, count(*) AS n_rows,
       count(*) FILTER (WHERE tx_fraud IN (0, 1)) AS n_labelled,
       count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud,
       CASE WHEN count(*) FILTER (WHERE tx_fraud IN (0, 1)) > 0
            THEN CAST(count(*) FILTER (WHERE tx_fraud = 1) AS DOUBLE) / count(*) FILTER (WHERE tx_fraud IN (0, 1)) END
         AS fraud_rate
FROM ({RAW}) r GROUP BY batch_date"""

SCENARIO_CROSSTAB_SQL = "SELECT tx_fraud, tx_fraud_scenario, count(*) AS n_rows FROM payments GROUP BY ALL"

LABEL_SCENARIO_MISMATCH_SQL = f"""
SELECT batch_date,
       count(*) FILTER (WHERE tx_fraud = 1 AND tx_fraud_scenario = 0) AS fraud_without_scenario,
       count(*) FILTER (WHERE tx_fraud = 0 AND tx_fraud_scenario IS NOT NULL AND tx_fraud_scenario <> 0)
         AS scenario_without_fraud
FROM ({RAW}) r GROUP BY batch_date"""

LOAD_PROFILE_SQL = f"""
WITH per_sec AS (SELECT batch_date, tx_time_seconds, count(*) AS c FROM ({RAW}) r GROUP BY ALL),
peak AS (SELECT batch_date, max(c) AS peak_tps FROM per_sec WHERE tx_time_seconds IS NOT NULL GROUP BY batch_date),
first_peak AS (SELECT p.batch_date, p.peak_tps, min(s.tx_time_seconds) AS peak_second
               FROM peak p JOIN per_sec s ON s.batch_date = p.batch_date AND s.c = p.peak_tps
               WHERE s.tx_time_seconds IS NOT NULL GROUP BY ALL),
tot AS (SELECT batch_date, sum(c) AS n_rows FROM per_sec GROUP BY batch_date)
SELECT t.batch_date, CAST(t.n_rows AS BIGINT) AS n_rows, t.n_rows / 86400.0 AS avg_tps, f.peak_tps,
       f.peak_second, coalesce(f.peak_tps > 400, false) AS over_limit
FROM tot t LEFT JOIN first_peak f USING (batch_date)"""

DUPLICATE_IDS_SQL = """
WITH d AS (SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds,
                  tx_time_days, tx_fraud, tx_fraud_scenario, source_file, count(*) AS c
           FROM payments WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT transaction_id, sum(c) AS n_rows, count(*) AS n_distinct, count(DISTINCT source_file) AS n_files
FROM d GROUP BY transaction_id HAVING sum(c) > 1"""

MANIFEST_CHECK_SQL = """
WITH l AS (SELECT file_name, count(*) AS n_listed FROM batch_manifest GROUP BY file_name),
d AS (SELECT source_file AS file_name, count(*) AS n_rows FROM payments GROUP BY source_file)
SELECT coalesce(l.file_name, d.file_name) AS file_name,
       CASE WHEN l.n_listed IS NULL THEN 'not_listed' WHEN d.n_rows IS NULL THEN 'not_delivered'
            WHEN l.n_listed > 1 THEN 'repeated' ELSE 'ok' END AS status,
       coalesce(l.n_listed, 0) AS n_listed, coalesce(d.n_rows, 0) AS n_rows
FROM l FULL OUTER JOIN d ON l.file_name = d.file_name"""

ROW_DEFECT_FLAGS_SQL = f"""
WITH raw AS ({RAW}), j AS (SELECT * FROM raw LEFT JOIN {percentiles('raw', ['tx_amount'])} q USING (batch_date))
SELECT {CLEAN_OUT},
  coalesce(isnan(tx_amount), false) AS amount_nan,
  (transaction_id IS NULL OR customer_id IS NULL OR terminal_id IS NULL OR tx_fraud IS NULL
   OR tx_fraud_scenario IS NULL) AS missing_required,
  coalesce(customer_id < 0, false) AS negative_customer,
  (tx_time_seconds IS NULL AND tx_time_days IS NULL) AS no_time,
  coalesce(split_part(coalesce(tx_datetime, {MIDNIGHT}), ' ', 1) <> {DATE_TXT}, true) AS date_mismatch,
  coalesce(tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL
           AND trunc(tx_time_seconds / 86400) <> tx_time_days, false) AS time_mismatch,
  coalesce(tx_fraud IS NOT NULL AND tx_fraud NOT IN (0, 1), false) AS label_domain,
  coalesce(NOT isnan(tx_amount) AND tx_amount > 100 * q_tx_amount, false) AS amount_outlier
FROM j"""

OUTLIER_ROWS_SQL = f"""
WITH raw AS ({RAW}),
j AS (SELECT * FROM raw LEFT JOIN {percentiles('raw', ['tx_amount', 'tx_time_seconds', 'tx_time_days'])} q
      USING (batch_date)),
f AS (SELECT {CLEAN_OUT},
        coalesce(NOT isnan(tx_amount) AND tx_amount > 100 * q_tx_amount, false) AS amount_outlier,
        coalesce(CAST(tx_time_seconds AS DOUBLE) > 100 * q_tx_time_seconds, false) AS seconds_outlier,
        coalesce(CAST(tx_time_days AS DOUBLE) > 100 * q_tx_time_days, false) AS days_outlier FROM j)
SELECT * FROM f WHERE amount_outlier OR seconds_outlier OR days_outlier"""

# Daily gateway files, with the file as the batch.
from payprep.sources.sql import DAILY_BATCH_ROWS_SQL

CLEAN_CAPPED_FILE_ROWS_SQL = f"""
WITH raw AS ({DAILY_BATCH_ROWS_SQL}), kept AS {kept_rows('raw')}
{capped('kept', by='source_file')}"""

FILE_FAILING_FINDINGS_SQL = f"WITH raw AS ({DAILY_BATCH_ROWS_SQL}) " + findings(
    "raw", CHECKS, by="source_file, batch_date", only_bad=True
).replace("WITH j AS", ", j AS", 1)

PAYMENTS_WITH_DATES_SQL = f"SELECT {CLEAN_OUT} FROM ({RAW}) r"

VERIFIED_BATCHES_SQL = f"""
WITH raw AS ({RAW}), kept AS {kept_rows('raw')}, clean AS ({capped('kept')})
SELECT batch_date, count(*) AS rows_expected, count(*) AS rows_read, true AS matches FROM clean GROUP BY batch_date"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH raw AS ({RAW}),
per AS (SELECT batch_date, customer_id, count(*) AS c FROM raw GROUP BY ALL),
tot AS (SELECT batch_date, sum(c) AS n_rows, count(customer_id) AS n_customers FROM per GROUP BY batch_date),
top AS (SELECT batch_date, customer_id, c,
               row_number() OVER (PARTITION BY batch_date ORDER BY c DESC, customer_id) AS rn
        FROM per WHERE customer_id IS NOT NULL)
SELECT t.batch_date, CAST(t.n_rows AS BIGINT) AS n_rows, t.n_customers, p.customer_id AS top_customer_id,
       p.c AS top_customer_rows, p.c / t.n_rows AS top_share
FROM tot t LEFT JOIN (SELECT * FROM top WHERE rn = 1) p USING (batch_date)"""

CLEAN_TRIMMED_FILE_ROWS_SQL = f"""
WITH raw AS ({DAILY_BATCH_ROWS_SQL}), kept AS {kept_rows('raw')}
{trimmed('kept', by='source_file').replace('WITH t1 AS', ', t1 AS', 1)}"""


def _amount_bands() -> str:
    from payprep.operators.profile import AMOUNT_DECADES, amount_band_names

    whens = " ".join(
        f"WHEN tx_amount >= {lo!r} THEN '{name}'"
        for lo, name in reversed(list(zip(AMOUNT_DECADES, amount_band_names())))
    )
    return (
        "CASE WHEN tx_amount IS NULL OR isnan(tx_amount) THEN 'missing' WHEN tx_amount < 0 THEN 'negative' "
        f"WHEN tx_amount = 0 THEN 'zero' WHEN tx_amount < {AMOUNT_DECADES[0]!r} THEN 'below {AMOUNT_DECADES[0]:g}' "
        f"{whens} END"
    )


AMOUNT_DISTRIBUTION_SQL = f"""
SELECT batch_date, band, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY batch_date) AS share
FROM (SELECT batch_date, {_amount_bands()} AS band, count(*) AS n_rows FROM ({RAW}) r GROUP BY ALL) x"""

TERMINAL_ACTIVITY_SQL = f"""
SELECT batch_date, terminal_id, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud
FROM ({RAW}) r GROUP BY batch_date, terminal_id"""

FRAUD_BY_HOUR_SQL = """
SELECT hour, count(*) AS n_rows, count(*) FILTER (WHERE tx_fraud IN (0, 1)) AS n_labelled,
       count(*) FILTER (WHERE tx_fraud = 1) AS n_fraud,
       CASE WHEN count(*) FILTER (WHERE tx_fraud IN (0, 1)) > 0
            THEN CAST(count(*) FILTER (WHERE tx_fraud = 1) AS DOUBLE) / count(*) FILTER (WHERE tx_fraud IN (0, 1)) END
         AS fraud_rate
FROM (SELECT tx_fraud,
             CASE WHEN regexp_full_match(tx_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       AND CAST(substr(tx_datetime, 12, 2) AS INTEGER) BETWEEN 0 AND 23
                  THEN CAST(substr(tx_datetime, 12, 2) AS INTEGER) END AS hour
      FROM payments) x
GROUP BY hour"""

SCENARIO_AMOUNT_PROFILE_SQL = f"""
WITH h AS (SELECT tx_fraud_scenario, tx_amount,
                  CASE WHEN regexp_full_match(tx_datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                       THEN CAST(substr(tx_datetime, 12, 2) AS INTEGER) END AS hour
           FROM payments),
c AS (SELECT tx_fraud_scenario, count(*) AS n_rows,
             count(*) FILTER (WHERE hour BETWEEN 0 AND 23) AS n_timed,
             count(*) FILTER (WHERE hour BETWEEN 0 AND 5) AS n_night
      FROM h GROUP BY tx_fraud_scenario),
m AS {percentiles('h', ['tx_amount'], by='tx_fraud_scenario', p='0.5')},
q AS {percentiles('h', ['tx_amount'], by='tx_fraud_scenario', p='0.99')}
SELECT c.tx_fraud_scenario, c.n_rows, m.q_tx_amount AS median_amount, q.q_tx_amount AS p99_amount,
       CASE WHEN n_timed > 0 THEN n_night / n_timed END AS night_share
FROM c LEFT JOIN m ON c.tx_fraud_scenario IS NOT DISTINCT FROM m.tx_fraud_scenario
       LEFT JOIN q ON c.tx_fraud_scenario IS NOT DISTINCT FROM q.tx_fraud_scenario"""


CUSTOMER_VELOCITY_SQL = f"""
WITH p AS (SELECT batch_date, customer_id, tx_time_seconds AS s,
                  CASE WHEN transaction_id IS NULL THEN count(*) ELSE 1 END AS n,
                  bool_or(coalesce(tx_fraud_scenario = 3, false)) AS taken
           FROM ({RAW}) r WHERE customer_id IS NOT NULL
           GROUP BY batch_date, customer_id, tx_time_seconds, transaction_id),
h AS (SELECT batch_date, customer_id, s,
             sum(n) OVER (PARTITION BY batch_date, customer_id ORDER BY s RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n
      FROM p WHERE s IS NOT NULL),
b AS (SELECT batch_date, customer_id, max(n) AS top FROM h GROUP BY batch_date, customer_id),
f AS (SELECT h.batch_date, h.customer_id, b.top, min(h.s) AS s
      FROM h JOIN b ON h.batch_date = b.batch_date AND h.customer_id = b.customer_id AND h.n = b.top
      GROUP BY h.batch_date, h.customer_id, b.top),
t AS (SELECT batch_date, customer_id, sum(n) AS n, bool_or(taken) AS taken FROM p GROUP BY batch_date, customer_id)
SELECT t.batch_date, t.customer_id, CAST(t.n AS BIGINT) AS n_payments, CAST(coalesce(f.top, 0) AS BIGINT) AS busiest_hour,
       f.s AS busiest_from, t.taken AS taken_over
FROM t LEFT JOIN f ON t.batch_date = f.batch_date AND t.customer_id = f.customer_id"""

FRAUD_KEPT_SQL = f"""
WITH raw AS ({RAW}), kept AS {kept_rows('raw')}, q AS {percentiles('kept', ['tx_amount'])},
trimmed AS ({CLEAN_TRIMMED_ROWS_SQL}),
c AS (SELECT tx_fraud_scenario, 1 AS r, 0 AS k, 0 AS a, 0 AS t FROM raw
      UNION ALL SELECT tx_fraud_scenario, 0, 1, CASE WHEN tx_amount > q_tx_amount THEN 1 ELSE 0 END, 0
                FROM kept LEFT JOIN q ON kept.batch_date = q.batch_date
      UNION ALL SELECT tx_fraud_scenario, 0, 0, 0, 1 FROM trimmed)
SELECT tx_fraud_scenario, CAST(sum(r) AS BIGINT) AS n_raw, CAST(sum(k) AS BIGINT) AS n_cleaned,
       CAST(sum(a) AS BIGINT) AS n_amount_capped, CAST(sum(t) AS BIGINT) AS n_trimmed
FROM c GROUP BY tx_fraud_scenario"""

CLEAN_MANIFEST_FILES_SQL = f"""
SELECT * FROM ({CLEAN_CAPPED_FILE_ROWS_SQL}) c
WHERE split_part(source_file, '/', -1) IN (SELECT file_name FROM batch_manifest)"""

TRANSACTION_HISTORY_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_file DESC, tx_datetime DESC NULLS LAST,
             customer_id DESC NULLS LAST, terminal_id DESC NULLS LAST, tx_amount DESC NULLS LAST, tx_time_seconds DESC NULLS LAST,
             tx_time_days DESC NULLS LAST, tx_fraud DESC NULLS LAST, tx_fraud_scenario DESC NULLS LAST) AS place
           FROM payments WHERE transaction_id IS NOT NULL)
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario,
       source_file,
       coalesce(CASE WHEN regexp_full_match(split_part(tx_datetime, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN TRY_CAST(split_part(tx_datetime, ' ', 1) AS DATE) END,
                TRY_CAST(substr(source_file, 1, 10) AS DATE)) AS event_date
FROM v WHERE place = 1"""
