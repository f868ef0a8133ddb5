"""Reference SQL (DuckDB dialect) for the fraud queries: each constant states what a query of ``fraud_jobs`` returns."""

from __future__ import annotations

from payprep.plans.sql import RAW, kept_rows, percentiles

#: Distinct rows that the cleaning rules keep, before capping.
PAID = f"raw AS ({RAW}), paid AS (SELECT DISTINCT * FROM {kept_rows('raw')} k)"

_WINDOWS = {"_1d": 1, "_7d": 7, "_30d": 30}
_SPAN = "ORDER BY t RANGE BETWEEN {} PRECEDING AND 1 PRECEDING"


def _window_columns() -> str:
    out = []
    for ending, days in _WINDOWS.items():
        span = _SPAN.format(86400 * days)
        out.append(f"""CASE WHEN t IS NULL THEN 0 ELSE count(t) OVER (PARTITION BY customer_id {span}) END AS customer_n{ending},
            CASE WHEN t IS NOT NULL THEN CAST(sum(CAST(valid AS DECIMAL(28, 6))) OVER (PARTITION BY customer_id {span}) AS DOUBLE)
              / nullif(count(valid) OVER (PARTITION BY customer_id {span}), 0) END AS customer_mean{ending},
            CASE WHEN t IS NULL THEN 0 ELSE count(t) OVER (PARTITION BY terminal_id {span}) END AS terminal_n{ending},
            CAST((SELECT count(*) FROM frauds f WHERE f.terminal_id = c.terminal_id AND f.t < c.t AND f.t >= c.t - {86400 * days}
                  AND f.batch_date < c.batch_date) AS BIGINT) AS terminal_fraud{ending}""")
    return ",\n            ".join(out)


PAYMENT_FEATURES_SQL = f"""
WITH {PAID},
c AS (SELECT transaction_id, batch_date, customer_id, terminal_id, tx_fraud, CAST(tx_time_seconds AS BIGINT) AS t,
             CASE WHEN isnan(tx_amount) OR tx_amount > q_tx_amount THEN q_tx_amount ELSE tx_amount END AS tx_amount,
             CASE WHEN NOT isnan(CASE WHEN isnan(tx_amount) OR tx_amount > q_tx_amount THEN q_tx_amount ELSE tx_amount END)
                  THEN CASE WHEN isnan(tx_amount) OR tx_amount > q_tx_amount THEN q_tx_amount ELSE tx_amount END END AS valid
      FROM paid LEFT JOIN {percentiles('paid', ['tx_amount'])} q USING (batch_date)),
frauds AS (SELECT terminal_id, t, batch_date FROM c WHERE tx_fraud = 1)
SELECT transaction_id, batch_date, customer_id, terminal_id, tx_amount, tx_fraud,
            {_window_columns()},
            CASE WHEN t IS NOT NULL THEN t - max(t) OVER (PARTITION BY terminal_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS terminal_idle
FROM c"""

COMPROMISED_TERMINALS_SQL = f"""
WITH {PAID},
d AS (SELECT terminal_id, batch_date AS day, count(*) AS n, count(*) FILTER (WHERE tx_fraud = 1) AS f FROM paid GROUP BY ALL),
spans AS (SELECT a.terminal_id, a.day AS first_day, b.day AS last_day, CAST(sum(m.n) AS BIGINT) AS n_payments, CAST(sum(m.f) AS BIGINT) AS n_fraud
          FROM d a JOIN d b ON a.terminal_id = b.terminal_id AND a.day <= b.day
                   JOIN d m ON m.terminal_id = a.terminal_id AND m.day BETWEEN a.day AND b.day GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY terminal_id ORDER BY 2 * n_fraud - n_payments DESC, last_day - first_day, first_day) AS place FROM spans)
SELECT terminal_id, first_day, last_day, n_payments, n_fraud FROM r WHERE place = 1 AND 2 * n_fraud - n_payments >= 5"""

TAKEOVER_SOURCES_SQL = f"""
WITH {PAID},
taken AS (SELECT customer_id, min(tx_time_seconds) AS since FROM paid WHERE tx_fraud = 1 AND tx_fraud_scenario = 3 GROUP BY customer_id),
pairs AS (SELECT terminal_id, customer_id, bool_or(coalesce(CAST(since AS BIGINT) - tx_time_seconds BETWEEN 1 AND 2592000, false)) AS hit
          FROM paid LEFT JOIN taken USING (customer_id) GROUP BY terminal_id, customer_id),
t AS (SELECT terminal_id, count(*) AS n_accounts, count(*) FILTER (WHERE hit) AS n_taken_over FROM pairs GROUP BY terminal_id)
SELECT terminal_id, n_accounts, n_taken_over,
       n_accounts * CAST((SELECT sum(n_taken_over) FROM t) AS DOUBLE) / CAST((SELECT sum(n_accounts) FROM t) AS DOUBLE) AS expected FROM t"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE {PAID},
f AS (SELECT terminal_id, customer_id, CAST(tx_time_seconds AS BIGINT) AS t FROM paid WHERE tx_fraud = 1 AND tx_time_seconds IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM f a JOIN f b ON a.terminal_id = b.terminal_id AND abs(a.t - b.t) <= 600),
reach AS (SELECT DISTINCT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reach r JOIN links l ON r.other = l.a)
SELECT id AS customer_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id"""

_LATER_COLUMNS = ["tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_time_seconds", "tx_time_days", "tx_fraud", "tx_fraud_scenario"]
STREAMED_ONCE_SQL = f"""
WITH p AS (SELECT *, CAST(substr(source_file, 1, 10) AS DATE) AS day FROM payments),
days AS (SELECT DISTINCT transaction_id, day FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id, day ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _LATER_COLUMNS)}) AS place FROM p)
SELECT transaction_id, {", ".join(_LATER_COLUMNS)}, source_file FROM r
WHERE transaction_id IS NULL OR (place = 1 AND NOT EXISTS (
  SELECT 1 FROM days d WHERE d.transaction_id = r.transaction_id AND r.day - d.day BETWEEN 1 AND 3))"""

SPAN_CUSTOMERS_SQL = f"""
WITH {PAID}, days AS (SELECT DISTINCT batch_date AS day FROM paid)
SELECT a.day AS first_day, b.day AS last_day, CAST(count(DISTINCT customer_id) AS DOUBLE) AS n_customers
FROM days a JOIN days b ON a.day <= b.day JOIN paid p ON p.batch_date BETWEEN a.day AND b.day GROUP BY ALL"""
