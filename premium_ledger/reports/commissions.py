"""Commission reports: rule usage, band conflicts, forecasts and audits of booked amounts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.dates import day_literal, truncate_to_day
from premium_ledger.functions.money import coalesce_to_zero, total
from premium_ledger.operators import commission
from premium_ledger.operators.commission import PRICING_COLUMNS, RULE_JOIN_KEYS
from premium_ledger.operators.context import (
    deduplicate_policies_by_number,
    select_policies_by_id,
    policy_currency,
)
from premium_ledger.operators.keyed import anti_join, lookup, union_all
from premium_ledger.operators.receivables import is_direct_billing
from premium_ledger.operators.settlement import is_full_collection
from premium_ledger.schemas import TOTAL_AMOUNT
from premium_ledger.sources.tables import Tables

RULE_GROUP_KEYS = [*RULE_JOIN_KEYS, "agent_id", "comm_type"]
AUDIT_TOLERANCE = Decimal("0.01")


def commission_rule_usage(
    tables: Tables, day: date, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Count the basis rows that each distinct rule ``matched`` and was ``applied`` to on ``day``."""
    rules = tables["commission_rules"]
    policies_with_age = commission.with_age(
        select_policies_by_id(tables["policies"]), day_literal(day)
    )
    basis_counts = (
        commission.counted_basis(policies_with_age, tables, config)
        .groupBy(*RULE_JOIN_KEYS, "agent_id", "days")
        .agg(F.sum("basis_rows").alias("basis_rows"))
    )

    def get_rule_usage(select_rules, count_column: str) -> DataFrame:
        selected = select_rules(basis_counts, rules, config).drop("agent_id", "days")
        return selected.withColumnsRenamed(
            {"rule_agent_id": "agent_id", "basis_rows": count_column}
        )

    matched = get_rule_usage(commission.match_commission_rules, "matched")
    applied = get_rule_usage(commission.select_commissions, "applied")
    return (
        union_all([rules, matched, applied])
        .groupBy(*rules.columns)
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("matched", "applied"))
        )
    )


def commission_band_conflicts(rules: DataFrame) -> DataFrame:
    """Return the day ranges within each rule group covered by no band (GAP) or several (OVERLAP)."""
    bands = (
        rules.dropna(subset=[*RULE_JOIN_KEYS, "comm_type", "percentage"])
        .filter(F.col("from_day") <= F.col("to_day"))
        .distinct()
    )
    start = F.col("from_day").cast("bigint")
    end_exclusive = F.col("to_day").cast("bigint") + 1
    boundaries = F.stack(F.lit(2), start, F.lit(1), end_exclusive, F.lit(-1)).alias(
        "day", "step"
    )
    day_window = Window.partitionBy(*RULE_GROUP_KEYS).orderBy("day")
    active_band_count = F.sum("step").over(day_window)
    return (
        bands.select(*RULE_GROUP_KEYS, boundaries)
        .groupBy(*RULE_GROUP_KEYS, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "problem",
            F.when(active_band_count == 0, "GAP").when(
                active_band_count > 1, "OVERLAP"
            ),
        )
        .withColumn(
            "changes", ~F.col("problem").eqNullSafe(F.lag("problem").over(day_window))
        )
        .filter("changes")
        .select(
            *RULE_GROUP_KEYS,
            F.col("day").alias("first_day"),
            (F.lead("day").over(day_window) - 1).cast("int").alias("last_day"),
            "problem",
        )
        .dropna(subset=["problem", "last_day"])
        .withColumn("first_day", F.col("first_day").cast("int"))
    )


def _price_spans(policies: DataFrame, rules: DataFrame, horizon: int) -> DataFrame:
    """Split each policy's next ``horizon`` days into intervals at the commission band boundaries.

    An interval runs from ``first_delay`` through ``last_delay``; ``days`` is the age at its start.
    """
    boundary = F.explode(F.array("from_day", F.col("to_day").cast("bigint") + 1))
    all_boundaries = (
        rules.select(boundary).agg(F.sort_array(F.collect_set("col"))).scalar()
    )
    delays = F.transform("edges", lambda boundary_day: boundary_day - F.col("days"))
    split_points = F.filter(delays, lambda delay: (delay > 0) & (delay < horizon)).cast(
        "array<int>"
    )
    return (
        policies.withColumn("edges", all_boundaries)
        .withColumn("changes", split_points)
        .select(
            "*",
            F.posexplode(F.array_prepend("changes", 0)).alias("span", "first_delay"),
        )
        .withColumns(
            {
                "last_delay": F.coalesce(F.get("changes", "span"), F.lit(horizon)) - 1,
                "days": F.col("days") + F.col("first_delay"),
            }
        )
        .drop("edges", "changes", "span")
    )


def commission_outlook(
    tables: Tables, first_day: date, horizon: int = 30, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Forecast each agent's commission on unpaid policies if paid on each of the next ``horizon`` days.

    Each policy is priced once per interval of unchanged rules; only the totals are exploded by day.
    """
    rules = tables["commission_rules"]
    policies = deduplicate_policies_by_number(
        tables["policies"], *PRICING_COLUMNS, policy_currency(config).alias("currency")
    )
    unpaid_policies = anti_join(policies, tables["accepted"], "policy_number").dropna(
        subset=list(PRICING_COLUMNS)
    )
    basis = commission.counted_basis(
        commission.with_age(unpaid_policies, day_literal(first_day)), tables, config
    )
    interval_keys = ["agent_id", "currency", "first_delay", "last_delay"]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("policy_count", "commission_rows", "amount")
    ]
    return (
        commission.select_commissions(
            _price_spans(basis, rules, horizon), rules, config
        )
        .withColumn("amount", commission.commission_before_tax())
        .groupBy("policy_id", *interval_keys)
        .agg(
            F.lit(1).alias("policy_count"),
            F.sum("basis_rows").alias("commission_rows"),
            commission.sum_weighted_by_count("amount").alias("amount"),
        )
        .groupBy(*interval_keys)
        .agg(*sum_exprs)
        .withColumn("delay", F.explode(F.sequence("first_delay", "last_delay")))
        .withColumn("payment_date", F.date_add(day_literal(first_day), "delay"))
        .groupBy("agent_id", "currency", "payment_date")
        .agg(*sum_exprs)
        .withColumn("amount", F.col("amount").cast(TOTAL_AMOUNT))
    )


def commission_audit(tables: Tables, config: PostingConfig = DEFAULTS) -> DataFrame:
    """Return mismatches between booked and expected commission, per posted collection and type."""
    is_posted = F.col("status").isin(CollectionStatus.POSTED, CollectionStatus.NETTED)
    posted_collections = (
        tables["collections"]
        .filter(is_full_collection() & is_posted)
        .select(
            F.col("id").alias("collection_id"),
            F.col("debit_trn_id").alias("trn_id"),
            "policy_number",
            "created_at",
            "accruals",
        )
    )
    agent_billed = anti_join(
        posted_collections,
        tables["gl_lines"].filter(is_direct_billing(config)),
        "trn_id",
    )
    basis = commission.counted_basis(
        deduplicate_policies_by_number(tables["policies"], *PRICING_COLUMNS),
        tables,
        config,
    )
    expected = (
        lookup(agent_billed, basis, "policy_number", "inner")
        .transform(commission.with_age, truncate_to_day("created_at"))
        .transform(commission.select_commissions, tables["commission_rules"], config)
        .select(
            "collection_id",
            "comm_type",
            "basis_rows",
            commission.commission_before_tax().alias("due"),
        )
    )
    booked = union_all(
        [
            posted_collections.select("collection_id", F.inline("accruals")),
            lookup(
                tables["accruals"],
                posted_collections.select("collection_id"),
                "collection_id",
                "left_semi",
            ),
        ]
    ).select("collection_id", "comm_type", "amount")
    return (
        union_all(
            [expected, booked.filter(F.col("comm_type").isin(config.commission_codes))]
        )
        .groupBy("collection_id", "comm_type")
        .agg(
            coalesce_to_zero(commission.sum_weighted_by_count("due")).alias("expected"),
            total("amount").alias("booked"),
        )
        .withColumn(
            "difference", (F.col("booked") - F.col("expected")).cast(TOTAL_AMOUNT)
        )
        .filter(F.abs("difference") > AUDIT_TOLERANCE)
    )
