"""Quote the commission a policy would earn if it were paid on a given date. Quotes are read-only.

Requests have a ``policy_number`` and a ``payment_date``. An unknown policy earns no commission.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.operators import commission
from premium_ledger.operators.commission import PRICING_COLUMNS, RULE_JOIN_KEYS
from premium_ledger.operators.context import deduplicate_policies_by_number
from premium_ledger.operators.keyed import (
    distinct_keys,
    lookup,
    salted_join,
    compute_salt_counts,
)
from premium_ledger.operators.scope import prune_to_policy_numbers
from premium_ledger.session import pin
from premium_ledger.sources.tables import Tables

QUOTE = ["policy_number", "payment_date"]


def _build_basis_with_tax_rate(
    build_basis: Callable[..., DataFrame],
    quote_keys: DataFrame,
    tables: Tables,
    config: PostingConfig,
) -> DataFrame:
    pruned_tables = prune_to_policy_numbers(
        tables, quote_keys, ["gl_transactions", "gl_lines"]
    )
    basis = build_basis(
        deduplicate_policies_by_number(pruned_tables["policies"], *PRICING_COLUMNS),
        pruned_tables,
        config,
    )
    return commission.attach_tax_rate(basis, pruned_tables["parties"])


def _build_itemised_basis(
    requests: DataFrame, tables: Tables, config: PostingConfig
) -> DataFrame:
    """Build the basis rows of each distinct quote, with their age and the agent's tax rate.

    Payment dates are joined last, so rows that fan out across many dates are not shuffled again.
    """
    quote_keys = pin(distinct_keys(requests, QUOTE))
    basis = pin(
        _build_basis_with_tax_rate(
            commission.commission_basis, quote_keys, tables, config
        )
    )
    salt_counts = compute_salt_counts(
        basis.groupBy("policy_number").count(), quote_keys, "policy_number"
    )
    return commission.with_age(
        salted_join(basis, quote_keys, "policy_number", salt_counts),
        F.col("payment_date"),
    )


def _aggregated_basis(
    requests: DataFrame, tables: Tables, config: PostingConfig
) -> DataFrame:
    """Build the basis of each distinct quote with identically priced rows aggregated.

    This leaves few rows per policy, so the join needs no salting.
    """
    quote_keys = pin(distinct_keys(requests, QUOTE))
    basis = _build_basis_with_tax_rate(
        commission.counted_basis, quote_keys, tables, config
    )
    return commission.with_age(
        lookup(quote_keys, basis, "policy_number", "inner"), F.col("payment_date")
    )


def _price_basis(basis: DataFrame, tables: Tables, config: PostingConfig) -> DataFrame:
    applicable_commissions = commission.select_commissions(
        basis, tables["commission_rules"], config
    )
    return commission.commission_amounts(applicable_commissions)


def calculate_commissions(
    requests: DataFrame, tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Calculate the commission and tax of each distinct quote, per basis row and rule."""
    basis = _build_itemised_basis(requests, tables, config)
    return _price_basis(basis, tables, config).select(
        *QUOTE,
        "voucher_id",
        "comm_type",
        "days",
        "from_day",
        "to_day",
        "percentage",
        "tax_per",
        "amount",
        "amount_with_tax",
    )


def explain_quotes(
    requests: DataFrame, tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """List every rule that matches a quote, with its ``basis_rows`` and whether it ``pays`` or is overridden."""
    basis = _aggregated_basis(requests, tables, config)
    # Window partitions are small: each holds only one agent's rules and the defaults for one scope and type.
    rule_window = Window.partitionBy(*QUOTE, *RULE_JOIN_KEYS, "comm_type")
    rule_applies = F.col("rule_agent_id").isNotNull() | (
        F.count("rule_agent_id").over(rule_window) == 0
    )
    return commission.match_commission_rules(
        basis, tables["commission_rules"], config
    ).select(
        *QUOTE,
        "days",
        *RULE_JOIN_KEYS,
        "rule_agent_id",
        "comm_type",
        "from_day",
        "to_day",
        "percentage",
        "is_taxable",
        "basis_rows",
        rule_applies.alias("pays"),
    )


def quote_totals(
    requests: DataFrame, tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Add commission totals to every request: 0 if nothing is earned, null if the premium is unknown."""
    basis = _aggregated_basis(requests, tables, config)
    totals = (
        _price_basis(basis, tables, config)
        .groupBy(*QUOTE)
        .agg(
            F.sum("basis_rows").alias("commission_rows"),
            commission.sum_weighted_by_count("amount").alias("amount"),
            commission.sum_weighted_by_count("amount_with_tax").alias(
                "amount_with_tax"
            ),
        )
    )
    has_no_commission = F.col("commission_rows").isNull()
    return lookup(requests, totals, QUOTE).withColumns(
        {
            name: F.when(has_no_commission, 0).otherwise(F.col(name))
            for name in ("commission_rows", "amount", "amount_with_tax")
        }
    )
