"""Statistics and models for premium collection."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from premium_ledger.models import forecast, lateness, unusual
from premium_ledger.queries import NEXT_RUN
from premium_ledger.reports import activity
from premium_ledger.sources.warehouse import open_tables


def collection_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = NEXT_RUN
) -> DataFrame:
    """Return the cumulative collection rate of each monthly policy cohort by months elapsed."""
    return activity.collection_cohorts(open_tables(spark, data_dir), as_of.date())


def collection_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, 95th percentile and maximum duration of each status transition."""
    return activity.collection_step_times(open_tables(spark, data_dir)["collections"])


def approx_agent_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers billed by each agent, per month and overall."""
    return activity.approx_agent_reach(open_tables(spark, data_dir)["gl_lines"])


def approx_days_to_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of days to collection for each branch."""
    return activity.approx_days_to_collect(open_tables(spark, data_dir))


def approx_heavy_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the agents that account for at least 2% of the ledger lines with an agent."""
    return activity.heavy_agents(open_tables(spark, data_dir)["gl_lines"])


def predict_late_collection(
    spark: SparkSession, data_dir: str, split_date: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the probability of payment over 30 days after cover starts, for policies from ``split_date``."""
    return lateness.predict_late_collection(open_tables(spark, data_dir), split_date)


def forecast_daily_collections(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 1, 1)
) -> DataFrame:
    """Return forecast and actual collections per branch for the 31 days from ``start_date``."""
    return forecast.forecast_daily_collections(
        open_tables(spark, data_dir)["collections"], start_date
    )


def score_unusual_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all journals by deviation from their agent's typical amounts, accounts and times."""
    return unusual.score_unusual_journals(open_tables(spark, data_dir))
