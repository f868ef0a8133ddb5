"""Transaction schema and the column lists the cleaning rules refer to."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a daily transaction file, in file order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("tx_datetime", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("terminal_id", T.LongType(), True),
        T.StructField("tx_amount", T.DoubleType(), True),
        T.StructField("tx_time_seconds", T.IntegerType(), True),
        T.StructField("tx_time_days", T.IntegerType(), True),
        T.StructField("tx_fraud", T.IntegerType(), True),
        T.StructField("tx_fraud_scenario", T.IntegerType(), True),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# The same nine fields as text, for reading files before typed parsing.
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TRANSACTION_COLUMNS]
)

# Columns every kept transaction must carry.
REQUIRED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "terminal_id",
    "tx_fraud",
    "tx_fraud_scenario",
]

NUMERIC_COLUMNS = [c for c in TRANSACTION_COLUMNS if c != "tx_datetime"]
FLOAT_COLUMNS = ["tx_amount"]
TIME_COLUMNS = ["tx_time_seconds", "tx_time_days"]

# Measures that are capped or trimmed against per-batch percentiles.
OUTLIER_COLUMNS = ["tx_amount", "tx_time_seconds", "tx_time_days"]
# Measures the trimming job drops outliers on, in order.
TRIM_COLUMNS = ["tx_amount", "tx_time_seconds"]

# Allowed fraud labels.
FRAUD_LABELS = [0, 1]

SECONDS_PER_DAY = 86400

# The header line a daily file is expected to start with.
STANDARD_HEADER = ",".join(TRANSACTION_COLUMNS)

# Name of the training extract that shares the bucket with the daily files.
TRAINING_EXTRACT = "train.csv"

BATCH_COLUMNS = ["source_file", "batch_date"]
CLEAN_COLUMNS = TRANSACTION_COLUMNS + BATCH_COLUMNS


def column_type(name: str) -> T.DataType:
    """Spark type of a transaction column."""
    return TRANSACTION_SCHEMA[name].dataType
