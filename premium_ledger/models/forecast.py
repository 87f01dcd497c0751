"""Forecast daily collection counts per branch.

The model uses the full history with time-decay weights. The company-wide level and trend decay quickly
to track lasting changes. Branch and weekday shares decay slowly because they are noisy but stable.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.dates import day_literal, truncate_to_day
from premium_ledger.reports.activity import booking_branch
from premium_ledger.session import pin

DAYS_PER_WEEK = 7
BASELINE_DAYS = 28
LEVEL_HALF_LIFE_WEEKS = 4
SHARE_HALF_LIFE_WEEKS = 20
# Ridge penalty on the trend. Halves the slope for a long history and shrinks it to near zero for a short one.
TREND_PENALTY = 200
# Number of collections at which a branch's weekday pattern gets the same weight as the company-wide prior.
WEEKDAY_PRIOR = 500
# A daily count is an outlier above this multiple of the highest other count within a week on either side.
SPIKE_FACTOR = 2


def _with_weights(history: DataFrame) -> DataFrame:
    """Add the time-decayed counts ``for_level`` and ``for_shares`` for each branch and day.

    For isolated spikes, such as bulk loads, the excess over the outlier threshold is log-scaled.
    """
    branch_window = Window.partitionBy("branch_id").orderBy("offset")
    nearby_maxima = (
        F.max("count").over(branch_window.rangeBetween(*bounds))
        for bounds in ((-DAYS_PER_WEEK, -1), (1, DAYS_PER_WEEK))
    )
    capped_count = F.least("count", SPIKE_FACTOR * F.greatest(*nearby_maxima, F.lit(1)))
    damped_count = capped_count + F.log1p(F.col("count") - capped_count)
    week = F.floor(F.col("offset") / DAYS_PER_WEEK)
    return history.withColumns(
        {
            "week": week,
            "for_level": damped_count * F.pow(2, week / LEVEL_HALF_LIFE_WEEKS),
            "for_shares": damped_count / (1 + (week / SHARE_HALF_LIFE_WEEKS) ** 2),
        }
    )


def _predict_weekly_volume(company_stats: Row, offset: Column) -> Column:
    """Predict company-wide collections for the week around ``offset`` using weighted ridge regression."""
    weeks = np.arange(company_stats.first_offset or -1, 0) // DAYS_PER_WEEK
    weights = 2 ** (weeks / LEVEL_HALF_LIFE_WEEKS) / DAYS_PER_WEEK
    mean_week = np.average(weeks, weights=weights)
    slope = (company_stats.moment - mean_week * company_stats.level) / (
        weights @ (weeks - mean_week) ** 2 + TREND_PENALTY
    )
    weeks_from_mean = (offset - DAYS_PER_WEEK // 2) / DAYS_PER_WEEK - float(mean_week)
    return F.greatest(
        float(company_stats.level / weights.sum()) + float(slope) * weeks_from_mean,
        F.lit(0.0),
    )


def forecast_daily_collections(
    collections: DataFrame,
    start_date: date,
    horizon: int = 31,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Forecast ``horizon`` days from ``start_date``, training on all earlier days.

    Each daily forecast is the product of the company-wide weekly volume, the branch's share of that
    volume and the weekday's share of the branch's week. ``baseline`` is the branch's recent daily
    mean, and ``actual`` is the count recorded for the day so far.
    """
    offset = F.col("offset")
    count = F.col("count")
    weight = F.col("for_shares")
    days_ahead = F.datediff(truncate_to_day("created_at"), day_literal(start_date))
    daily_counts = pin(
        collections.groupBy(booking_branch(config), days_ahead.alias("offset")).count()
    )
    history = _with_weights(daily_counts.filter(offset < 0))

    def sum_or_zero(value: Column) -> Column:
        return F.zeroifnull(F.sum(value))

    share_aggs = alias_columns(
        volume=sum_or_zero(weight),
        weekdays=F.array(
            *(
                sum_or_zero(F.when(F.pmod(offset, DAYS_PER_WEEK) == day, weight))
                for day in range(DAYS_PER_WEEK)
            )
        ),
    )
    company_stats = history.agg(
        *share_aggs,
        *alias_columns(
            first_offset=F.min(offset),
            level=sum_or_zero(F.col("for_level")),
            moment=sum_or_zero(F.col("for_level") * F.col("week")),
        )
    ).first()
    baseline = sum_or_zero(F.when(offset >= -BASELINE_DAYS, count)) / BASELINE_DAYS
    branch_stats = history.groupBy("branch_id").agg(
        *share_aggs, baseline.alias("baseline")
    )

    weekday = offset % DAYS_PER_WEEK
    company_volume = company_stats.volume or 1.0
    prior_share = F.get(F.lit(company_stats.weekdays), weekday) / company_volume
    weekday_share = (F.get("weekdays", weekday) + WEEKDAY_PRIOR * prior_share) / (
        F.col("volume") + WEEKDAY_PRIOR
    )
    forecast = (
        _predict_weekly_volume(company_stats, offset)
        * F.col("volume")
        / company_volume
        * weekday_share
    )
    return (
        branch_stats.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
        )
        .join(daily_counts, ["branch_id", "offset"], "left")
        .select(
            "branch_id",
            F.date_add(day_literal(start_date), offset).alias("forecast_date"),
            F.zeroifnull(count).alias("actual"),
            "baseline",
            forecast.alias("forecast"),
        )
    )
