"""Preparation of dated payment-transaction batches for fraud analytics.

The package reads daily transaction files, audits them for data-quality
defects, repairs or drops bad rows, caps or trims outliers against
per-batch percentiles, and writes date-partitioned Parquet. Every step is
a DataFrame transformation built from Spark's own functions, so one plan
covers all batches and Catalyst prunes, pushes down and fuses the work.
"""

from payprep.schema import TRANSACTION_SCHEMA, TRANSACTION_COLUMNS

__all__ = ["TRANSACTION_SCHEMA", "TRANSACTION_COLUMNS"]
