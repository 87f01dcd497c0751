"""Reference data stored in ``ledger_setup``: exchange rates, branches and journal counters."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.functions.dates import day_literal
from premium_ledger.operators.keyed import broadcast_if_small, distinct_keys
from premium_ledger.schemas import RATE

RATE_ROW = "rate"
BRANCH_ROW = "branch"
COUNTER_ROW = "counter"
SERIES = ["trt_code", "fiscal_year"]


def daily_rates(ledger_setup: DataFrame) -> DataFrame:
    """Return the minimum ``rate`` for each ``currency`` and ``rate_date``."""
    return (
        ledger_setup.filter(F.col("kind") == RATE_ROW)
        .dropna(subset=["currency", "rate_date", "rate"])
        .groupBy("currency", "rate_date")
        .agg(F.min("rate").alias("rate"))
    )


def known_branches(ledger_setup: DataFrame) -> DataFrame:
    return distinct_keys(ledger_setup.filter(F.col("kind") == BRANCH_ROW), "branch_id")


def journal_counters(ledger_setup: DataFrame) -> DataFrame:
    """Return the last ``journal_no`` assigned in each series, or null if the counter is unused."""
    return (
        ledger_setup.filter(F.col("kind") == COUNTER_ROW)
        .dropna(subset=SERIES)
        .groupBy(*SERIES)
        .agg(F.max("journal_no").alias("journal_no"))
    )


def attach_fx_rate(rows: DataFrame, ledger_setup: DataFrame, day: date) -> DataFrame:
    """Add ``exrate``, the exchange rate of the row's currency on exactly ``day``, defaulting to 1."""
    rates = (
        daily_rates(ledger_setup)
        .filter(F.col("rate_date") == day_literal(day))
        .drop("rate_date")
    )
    return (
        rows.join(broadcast_if_small(rates), "currency", "left")
        .withColumn("exrate", F.coalesce("rate", F.lit(1)).cast(RATE))
        .drop("rate")
    )
