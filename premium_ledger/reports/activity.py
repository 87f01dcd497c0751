"""Reports on premium collection times and agent activity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.dates import (
    day_literal,
    truncate_to_day,
    start_of_day,
    truncate_to_month,
    seconds_between,
)
from premium_ledger.operators.context import deduplicate_policies_by_number
from premium_ledger.operators.keyed import lookup, union_all
from premium_ledger.operators.ordered import with_running_aggregates
from premium_ledger.reports.accounts import is_debit, active_lines, is_in_accounts
from premium_ledger.session import pin
from premium_ledger.sources.tables import Tables

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# Bounds the rank error of approximate quantiles to 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000


def booking_branch(config: PostingConfig = DEFAULTS) -> Column:
    return F.coalesce("branch_id", F.lit(config.default_branch)).alias("branch_id")


def _filter_netted(collections: DataFrame) -> DataFrame:
    return collections.filter(F.col("status") == CollectionStatus.NETTED)


def first_collection_times(collections: DataFrame) -> DataFrame:
    """Return the earliest collection timestamp for each policy number as ``collected_at``."""
    return collections.groupBy("policy_number").agg(
        F.min("created_at").alias("collected_at")
    )


def collection_cohorts(tables: Tables, cutoff_date: date) -> DataFrame:
    """Compute cumulative collection rates for monthly cohorts of policies effective before ``cutoff_date``."""

    def months_since_cohort(date_col: Column) -> Column:
        return F.months_between(F.trunc(date_col, "month"), "cohort").cast("int")

    months_to_collect = months_since_cohort(truncate_to_day("collected_at"))
    cohort_counts = pin(
        deduplicate_policies_by_number(tables["policies"], "effective_date")
        .filter(F.col("effective_date") < start_of_day(cutoff_date))
        .join(
            first_collection_times(_filter_netted(tables["collections"])),
            "policy_number",
            "left",
        )
        .withColumn("cohort", truncate_to_month("effective_date"))
        .groupBy(
            "cohort", F.greatest(months_to_collect, F.lit(0)).alias("months_since")
        )
        .agg(*alias_columns(policies=F.count("*"), paid=F.count("collected_at")))
    )
    max_offset = months_since_cohort(day_literal(cutoff_date - timedelta(days=1)))
    month_spine = (
        cohort_counts.select("cohort")
        .distinct()
        .withColumn("months_since", F.explode(F.sequence(F.lit(0), max_offset)))
    )
    cohort_window = Window.partitionBy("cohort")
    return (
        union_all([cohort_counts, month_spine])
        .groupBy("cohort", "months_since")
        .agg(
            *alias_columns(
                policy_count=F.sum(F.sum("policies")).over(cohort_window),
                collected=F.zeroifnull(
                    F.sum(F.sum("paid")).over(cohort_window.orderBy("months_since"))
                ),
            )
        )
        .filter(F.col("months_since") <= max_offset)
        .withColumn("collected_share", F.col("collected") / F.col("policy_count"))
    )


def collection_step_times(collections: DataFrame) -> DataFrame:
    """Compute exact monthly duration statistics, in seconds, for each collection status transition."""
    sorted_entries = F.sort_array(
        F.filter(
            "history",
            lambda entry: entry["status"].isNotNull() & entry["created_at"].isNotNull(),
        )
    )
    first_entry_per_status = F.filter(
        "entries",
        lambda entry, i: ~entry["status"].eqNullSafe(F.get("entries", i - 1)["status"]),
    )
    from_entry = F.get("trail", F.col("pos") - 1)
    to_entry = F.col("col")
    group_keys = ["period", "from_status", "to_status"]
    histogram = pin(
        collections.select(
            truncate_to_month("created_at").alias("period"),
            sorted_entries.alias("entries"),
        )
        .withColumn("trail", first_entry_per_status)
        .select("period", "trail", F.posexplode("trail"))
        .filter(F.col("pos") > 0)
        .groupBy(
            "period",
            *alias_columns(
                from_status=from_entry["status"],
                to_status=to_entry["status"],
                seconds=seconds_between(
                    from_entry["created_at"], to_entry["created_at"]
                ),
            ),
        )
        .count()
    )
    group_sizes = histogram.groupBy(*group_keys).agg(F.sum("count").alias("step_count"))
    cumulative_counts = with_running_aggregates(
        histogram, ["seconds"], group_keys, sums={"shorter": F.col("count")}
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (F.col("shorter") + F.col("count")) * 100 >= F.col(
            "step_count"
        ) * percent
        return F.min(F.when(reaches_rank, F.col("seconds")))

    total_seconds = F.sum(F.col("seconds").cast("decimal(18,0)") * F.col("count"))
    return (
        lookup(cumulative_counts, group_sizes, group_keys)
        .groupBy(*group_keys, "step_count")
        .agg(
            *alias_columns(
                mean_seconds=total_seconds.cast("double") / F.sum("count"),
                median_seconds=percentile(50),
                p95_seconds=percentile(95),
                max_seconds=F.max("seconds"),
            )
        )
    )


def approx_days_to_collect(
    tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of days from effective date to collection, per branch and overall (null branch)."""
    effective_dates = deduplicate_policies_by_number(
        tables["policies"], "effective_date"
    ).dropna()
    days_to_collect = F.datediff(
        truncate_to_day("created_at"), truncate_to_day("effective_date")
    )
    quantiles = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lookup(
            _filter_netted(tables["collections"]),
            effective_dates,
            "policy_number",
            "inner",
        )
        .select(booking_branch(config), days_to_collect.alias("days"))
        .rollup("branch_id")
        .agg(
            *alias_columns(
                collection_count=F.count("*"),
                p50=quantiles[0],
                p90=quantiles[1],
                p99=quantiles[2],
            )
        )
    )


def approx_agent_reach(
    gl_lines: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Estimate the distinct customers billed by each agent, per month and overall (null period)."""
    receivable_debits = active_lines(gl_lines).filter(
        is_in_accounts(config.receivable_account) & is_debit()
    )
    monthly_sketches = (
        receivable_debits.dropna(subset=["agent_id", "customer_id", "journal_date"])
        .groupBy("agent_id", truncate_to_month("journal_date").alias("period"))
        .agg(
            *alias_columns(
                lines=F.count("*"),
                sketch=F.hll_sketch_agg("customer_id", HLL_PRECISION_BITS),
            )
        )
    )
    return monthly_sketches.groupingSets(
        [["agent_id", "period"], ["agent_id"]], "agent_id", "period"
    ).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def heavy_agents(gl_lines: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the agents that account for at least ``min_percent`` of the ledger lines with an agent.

    With partial aggregation, each task shuffles one count per agent, which is exact and as cheap as a sketch.
    """
    line_counts = pin(
        gl_lines.dropna(subset=["agent_id"])
        .groupBy("agent_id")
        .agg(F.count("*").alias("line_estimate"))
    )
    return line_counts.withColumn(
        "total_lines", line_counts.agg(F.sum("line_estimate")).scalar()
    ).filter(F.col("line_estimate") * 100 >= F.col("total_lines") * min_percent)
