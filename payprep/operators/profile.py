"""Batch profiles: fraud volume, load, duplicates and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payprep.functions.columns import datetime_date_part, real_date
from payprep.schema import SECONDS_PER_DAY, TRANSACTION_COLUMNS

# Stated peak load the system must handle, in transactions per second.
PEAK_LIMIT_TPS = 400


def fraud_rate_by_batch(df: DataFrame, by: list[str] = ["batch_date"]) -> DataFrame:
    """Rows, labelled rows, fraud rows and fraud share per batch."""
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("tx_fraud").isin(0, 1)).alias("n_labelled"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
    )
    return agg.withColumn(
        "fraud_rate",
        F.when(F.col("n_labelled") > 0, F.col("n_fraud").cast("double") / F.col("n_labelled")),
    )


def fraud_scenario_crosstab(df: DataFrame) -> DataFrame:
    """Rows per (label, scenario) pair that occurs, NULL as a value of its own."""
    return df.groupBy("tx_fraud", "tx_fraud_scenario").agg(F.count(F.lit(1)).alias("n_rows"))


def label_scenario_mismatch(df: DataFrame, by: list[str] = ["batch_date"]) -> DataFrame:
    """Rows per batch where the fraud label and scenario contradict each other."""
    fraud, scen = F.col("tx_fraud"), F.col("tx_fraud_scenario")
    return df.groupBy(*by).agg(
        F.count_if((fraud == 1) & (scen == 0)).alias("fraud_without_scenario"),
        F.count_if((fraud == 0) & scen.isNotNull() & (scen != 0)).alias("scenario_without_fraud"),
    )


def batch_load_profile(df: DataFrame, by: list[str] = ["batch_date"], limit_tps: int = PEAK_LIMIT_TPS) -> DataFrame:
    """Average and peak transactions per second of every batch.

    Rows are first counted per (batch, second) with a partial aggregate,
    so the second aggregate sees one row per occupied second; the peak and
    the earliest second reaching it come from one ``max`` over
    ``(count, -second)``.
    """
    per_second = df.groupBy(*by, "tx_time_seconds").agg(F.count(F.lit(1)).alias("cnt"))
    peak = F.max(
        F.when(
            F.col("tx_time_seconds").isNotNull(),
            F.struct(F.col("cnt").alias("n"), (-F.col("tx_time_seconds").cast("long")).alias("neg_second")),
        )
    )
    agg = per_second.groupBy(*by).agg(F.sum("cnt").alias("n_rows"), peak.alias("peak"))
    return agg.select(
        *by,
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows").cast("double") / F.lit(float(SECONDS_PER_DAY))).alias("avg_tps"),
        F.col("peak.n").cast("long").alias("peak_tps"),
        (-F.col("peak.neg_second")).cast("int").alias("peak_second"),
        F.coalesce(F.col("peak.n") > limit_tps, F.lit(False)).alias("over_limit"),
    )


def duplicate_ids(df: DataFrame, cols: list[str] = TRANSACTION_COLUMNS + ["source_file"]) -> DataFrame:
    """Transaction ids in more than one row, split into exact repeats and changed re-sends.

    Rows are first collapsed to distinct rows with their multiplicity (NULL
    equal to NULL and NaN to NaN, as grouping treats them), then grouped
    by id; both steps aggregate partially before their shuffle.
    """
    distinct_rows = (
        df.where(F.col("transaction_id").isNotNull())
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    per_id = distinct_rows.groupBy("transaction_id").agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.count_distinct("source_file").cast("long").alias("n_files"),
    )
    return per_id.where(F.col("n_rows") > 1)


def late_rows(df: DataFrame) -> DataFrame:
    """Rows dated on another day than their file, with ``days_late`` (batch minus event date).

    Only rows whose datetime starts with a real ``yyyy-MM-dd`` date are
    considered; NULL or malformed datetimes are not listed.
    """
    event_date = real_date(datetime_date_part(F.col("tx_datetime")))
    return (
        df.withColumn("event_date", event_date)
        .where(F.col("event_date").isNotNull() & (F.col("event_date") != F.col("batch_date")))
        .withColumn("days_late", F.datediff(F.col("batch_date"), F.col("event_date")).cast("int"))
    )


def customer_concentration(df: DataFrame, by: list[str] = ["batch_date"]) -> DataFrame:
    """Per batch: rows, distinct customers, and the busiest customer with its share of rows.

    Rows are first counted per (batch, customer) with map-side partial
    aggregation, so an account holding a large share of all rows is
    combined inside each task before anything is shuffled. Ties for the
    busiest customer go to the smallest id; rows without a customer count
    toward ``n_rows`` only.
    """
    per_customer = df.groupBy(*by, "customer_id").agg(F.count(F.lit(1)).alias("cnt"))
    top = F.max(
        F.when(
            F.col("customer_id").isNotNull(),
            F.struct(F.col("cnt").alias("n"), (-F.col("customer_id")).alias("neg_id")),
        )
    )
    agg = per_customer.groupBy(*by).agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        F.count("customer_id").cast("long").alias("n_customers"),
        top.alias("top"),
    )
    return agg.select(
        *by,
        "n_rows",
        "n_customers",
        (-F.col("top.neg_id")).alias("top_customer_id"),
        F.col("top.n").cast("long").alias("top_customer_rows"),
        (F.col("top.n").cast("double") / F.col("n_rows")).alias("top_share"),
    )


# Lower edges of the decade bands amounts are counted in: 0.01, 0.1, 1, ..., 1e9.
AMOUNT_DECADES = [10.0**k for k in range(-2, 10)]


def amount_band_names() -> list[str]:
    """Band names in ascending order of amount, after the three special bands."""
    edges = AMOUNT_DECADES + [float("inf")]
    return [f"{lo:g} to {hi:g}" for lo, hi in zip(edges, edges[1:])]


def amount_distribution(df: DataFrame, by: list[str] = ["batch_date"]) -> DataFrame:
    """Rows per batch and amount band, with each band's share of the batch.

    Bands: ``missing`` (NULL or NaN), ``negative``, ``zero``,
    ``below 0.01``, then one band per decade from 0.01 upwards. Counting
    is one grouped aggregate with map-side partial aggregation.
    """
    a = F.col("tx_amount")
    names = amount_band_names()
    band = (
        F.when(a.isNull() | F.isnan(a), F.lit("missing"))
        .when(a < 0, F.lit("negative"))
        .when(a == 0, F.lit("zero"))
        .when(a < AMOUNT_DECADES[0], F.lit(f"below {AMOUNT_DECADES[0]:g}"))
    )
    for lo, name in reversed(list(zip(AMOUNT_DECADES, names))):
        band = band.when(a >= lo, F.lit(name))
    counts = df.groupBy(*by, band.alias("band")).agg(F.count(F.lit(1)).alias("n_rows"))
    totals = F.sum("n_rows").over(Window.partitionBy(*by))
    return counts.select(*by, "band", F.col("n_rows").cast("long"), (F.col("n_rows") / totals).alias("share"))


def terminal_activity(df: DataFrame, by: list[str] = ["batch_date"]) -> DataFrame:
    """Per batch and terminal: rows, distinct customers and fraud-labelled rows.

    Rows are first collapsed to (batch, terminal, customer) with their
    counts by a partial aggregate, so a busy terminal or account is
    combined map-side; the second aggregate counts customers per terminal
    from those few rows instead of a distinct over raw rows.
    """
    per_customer = df.groupBy(*by, "terminal_id", "customer_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("tx_fraud") == 1).alias("fraud"),
    )
    return per_customer.groupBy(*by, "terminal_id").agg(
        F.sum("cnt").cast("long").alias("n_rows"),
        F.count("customer_id").cast("long").alias("n_customers"),
        F.sum("fraud").cast("long").alias("n_fraud"),
    )


def fraud_by_hour(df: DataFrame) -> DataFrame:
    """Rows, labelled rows, fraud rows and fraud share per hour of day, across all batches.

    The hour is read from datetime text of the exact form
    ``yyyy-MM-dd HH:mm:ss`` with an hour from 00 to 23; other rows fall
    under a NULL hour.
    """
    text = F.col("tx_datetime")
    hour = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.substring(text, 12, 2).try_cast("int"),
    )
    hour = F.when((hour >= 0) & (hour <= 23), hour)
    agg = df.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("tx_fraud").isin(0, 1)).alias("n_labelled"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"),
    )
    return agg.withColumn(
        "fraud_rate",
        F.when(F.col("n_labelled") > 0, F.col("n_fraud").cast("double") / F.col("n_labelled")),
    )


def scenario_amount_profile(df: DataFrame) -> DataFrame:
    """Per fraud scenario: rows, exact median and 99th percentile of amounts, and the night share.

    Percentiles follow the package's definition (rank ``ceil(p * n)``
    among non-NULL, non-NaN amounts) with the scenario as the group; night
    is hours 00 to 05 of datetimes of the exact ``yyyy-MM-dd HH:mm:ss``
    form, as a share of the scenario's rows with such a datetime.
    """
    from payprep.operators.quantiles import exact_quantiles
    from payprep.operators.smalljoin import join_stats

    key = ["tx_fraud_scenario"]
    text = F.col("tx_datetime")
    hour = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.substring(text, 12, 2).try_cast("int"),
    )
    counts = df.groupBy(*key).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(hour.between(0, 23)).alias("n_timed"),
        F.count_if(hour.between(0, 5)).alias("n_night"),
    )
    median = exact_quantiles(df, ["tx_amount"], 0.5, key).select(*key, F.col("quantile_value").alias("median_amount"))
    p99 = exact_quantiles(df, ["tx_amount"], 0.99, key).select(*key, F.col("quantile_value").alias("p99_amount"))
    joined = join_stats(join_stats(counts, median, key), p99, key)
    return joined.select(
        *key,
        "n_rows",
        "median_amount",
        "p99_amount",
        F.when(F.col("n_timed") > 0, F.col("n_night") / F.col("n_timed")).alias("night_share"),
    )


#: Payments that one task groups by second at most, about; it holds them in memory.
ROWS_PER_TASK = 500_000


def customer_velocity(df: DataFrame, by: list[str] = ["batch_date"], span_seconds: int = 3600) -> DataFrame:
    """Each customer's busiest hour in each batch, to flag bursts of payments.

    Rows of a batch with the same customer, second and id are one payment; each
    row without an id is one. Payments are counted by second before the window
    runs, so even the busiest account brings it few more rows than a day has
    seconds. Few payments repeat, so rows are brought together before they are
    grouped: grouping each task's input first would hold nearly all of it in memory. The window sums the seconds from
    each payment on; the earliest of the highest sums is ``busiest_from``.
    """
    keys, second = [*by, "customer_id"], F.col("tx_time_seconds").cast("long")
    taken = F.coalesce(F.col("tx_fraud_scenario") == 3, F.lit(False))
    rows = df.where(F.col("customer_id").isNotNull()).select(*keys, "tx_time_seconds", "transaction_id", taken.alias("taken"))
    together = rows.repartition(rows.count() // ROWS_PER_TASK + 1, *keys, "tx_time_seconds")
    payments = together.groupBy(*keys, "tx_time_seconds", "transaction_id").agg(F.count(F.lit(1)).alias("n"), F.max("taken").alias("taken"))
    n = F.when(F.col("transaction_id").isNull(), F.col("n")).otherwise(F.lit(1))
    seconds = payments.groupBy(*keys, "tx_time_seconds").agg(F.sum(n).alias("n"), F.max("taken").alias("taken"))
    hour = Window.partitionBy(*keys).orderBy(second).rangeBetween(0, span_seconds - 1)
    busy = F.when(second.isNotNull(), F.struct(F.sum("n").over(hour).alias("n"), (-second).alias("start")))
    out = seconds.withColumn("busy", busy).groupBy(*keys).agg(F.sum("n").alias("n_payments"), F.max("busy").alias("busy"), F.max("taken").alias("taken_over"))
    return out.select(*keys, "n_payments", F.coalesce("busy.n", F.lit(0)).alias("busiest_hour"), (-F.col("busy.start")).cast("int").alias("busiest_from"), "taken_over")
