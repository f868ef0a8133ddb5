"""Following up on fraud: compromised terminals, places where cards were copied, accounts in the same hands.

All take raw payments and look at the distinct rows that the cleaning rules keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payprep.operators.components import connected_groups
from payprep.operators.smalljoin import join_stats
from payprep.plans.features import distinct_payments
from payprep.sources.sinks import stored

#: Frauds at one terminal no more than so many seconds apart link their accounts.
MEETING_SECONDS = 600
#: Time before a takeover in which the account's data may have been stolen.
STOLEN_WITHIN_SECONDS = 30 * 86400


def compromised_terminals(payments: DataFrame, least_total: int = 5) -> DataFrame:
    """The span of days in which each terminal turned fraudulent: where frauds most outnumber other payments.

    A fraud counts +1, any other payment -1. The span with the greatest total
    is kept if that is ``least_total`` or more; ties go to the shortest,
    then the earliest. Payments are first counted per day, so a busy terminal
    has no more rows than others.
    """
    fraud = F.count_if(F.col("tx_fraud") == 1)
    daily = distinct_payments(payments).groupBy("terminal_id", "batch_date").agg(F.count("*").alias("n"), fraud.alias("f"))
    so_far = Window.partitionBy("terminal_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    sums = daily.select("*", F.sum("n").over(so_far).alias("all_n"), F.sum("f").over(so_far).alias("all_f"))
    before_n, before_f = F.col("all_n") - F.col("n"), F.col("all_f") - F.col("f")
    # The best start for a span is where the total before it is lowest, and of these the latest.
    start = F.struct((2 * before_f - before_n).alias("total"), (-F.unix_date("batch_date")).alias("day"), before_n.alias("n"), before_f.alias("f"))
    spans = sums.select("*", F.min(start).over(so_far).alias("start"))
    total, last = 2 * F.col("all_f") - F.col("all_n") - F.col("start.total"), F.unix_date("batch_date")
    first = -F.col("start.day")
    span = F.struct(total.alias("total"), (first - last).alias("brevity"), (-first).alias("earliness"), (F.col("all_n") - F.col("start.n")).alias("n"), (F.col("all_f") - F.col("start.f")).alias("f"))
    best = spans.groupBy("terminal_id").agg(F.max(span).alias("best")).where(F.col("best.total") >= least_total)
    first = -F.col("best.earliness")
    return best.select(
        "terminal_id",
        F.date_from_unix_date(first).alias("first_day"),
        F.date_from_unix_date(first - F.col("best.brevity")).alias("last_day"),
        F.col("best.n").alias("n_payments"),
        F.col("best.f").alias("n_fraud"),
    )


def takeover_sources(payments: DataFrame) -> DataFrame:
    """For each terminal, how many of its accounts were taken over within 30 days of paying there.

    ``expected`` is what the terminal would have if all terminals had the same
    share; one far above it is a likely place of theft. An account is taken
    over at its first fraud of scenario 3.
    """
    rows = stored(distinct_payments(payments).select("terminal_id", "customer_id", "tx_time_seconds", "tx_fraud", "tx_fraud_scenario"), "payments")
    taken = rows.where("tx_fraud = 1 AND tx_fraud_scenario = 3 AND tx_time_seconds IS NOT NULL").groupBy("customer_id").agg(F.min("tx_time_seconds").alias("taken"))
    ahead = F.col("taken").cast("long") - F.col("tx_time_seconds")
    exposed = F.coalesce(ahead.between(1, STOLEN_WITHIN_SECONDS), F.lit(False))
    accounts = join_stats(rows, taken, ["customer_id"]).groupBy("terminal_id", "customer_id").agg(F.max(exposed).alias("exposed"))
    terminals = stored(accounts.groupBy("terminal_id").agg(F.count("*").alias("n_accounts"), F.count_if("exposed").alias("n_taken_over")), "terminals")
    n, hit = terminals.agg(F.sum("n_accounts"), F.sum("n_taken_over")).first()
    return terminals.withColumn("expected", F.col("n_accounts") * float(hit or 0) / float(n or 1))


def linked_accounts(payments: DataFrame, within: int = MEETING_SECONDS) -> DataFrame:
    """Groups of defrauded accounts whose frauds met at a terminal within ``within`` seconds, directly or through others.

    A terminal's timeline is cut into slots of that length. Accounts in the same
    slot have met, so each is linked to the slot's smallest account only, and
    neighbouring slots are linked if the last fraud of one and the first of
    the next are close enough. So links grow with the rows, not with their pairs.
    """
    slot = F.floor(F.col("tx_time_seconds") / within)
    frauds = distinct_payments(payments).where("tx_fraud = 1 AND tx_time_seconds IS NOT NULL").select("terminal_id", "customer_id", slot.alias("slot"), "tx_time_seconds")
    frauds = stored(frauds, "frauds")
    slots = stored(frauds.groupBy("terminal_id", "slot").agg(F.min("customer_id").alias("a"), F.min("tx_time_seconds").alias("opens"), F.max("tx_time_seconds").alias("closes")), "slots")
    same = frauds.join(slots.select("terminal_id", "slot", "a"), ["terminal_id", "slot"]).select("a", F.col("customer_id").alias("b")).distinct()
    later = slots.select("terminal_id", (F.col("slot") - 1).alias("slot"), F.col("a").alias("b"), F.col("opens").alias("next"))
    near = slots.join(later, ["terminal_id", "slot"]).where(F.col("next") - F.col("closes") <= within).select("a", "b")
    groups = connected_groups(same.union(near))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_stats(groups, sizes, ["group_id"]).select(F.col("id").alias("customer_id"), "group_id", "group_size")
