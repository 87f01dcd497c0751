"""Agent commission calculation: eligible revenue lines, rule matching and tax."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import JournalType, JournalLine
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.dates import day_difference, day_literal
from premium_ledger.functions.money import (
    percent_to_fraction,
    to_local_currency,
    round_money,
)
from premium_ledger.operators.context import policy_currency
from premium_ledger.operators.keyed import (
    broadcast_if_small,
    lookup,
    salted_join,
    compute_salt_counts,
)
from premium_ledger.operators.receivables import select_journal_columns
from premium_ledger.operators.setup import attach_fx_rate
from premium_ledger.schemas import PERCENT, TOTAL_AMOUNT
from premium_ledger.sources.tables import Tables

PRICING_COLUMNS = ("agent_id", "net_premium", "effective_date")
RULE_JOIN_KEYS = ["cpc_id", "account_code"]

# Enough precision to hold a percentage of a premium, and the tax on it, without rounding.
EXACT_AMOUNT_TYPE = "decimal(26,11)"
EXACT_AMOUNT_WITH_TAX_TYPE = "decimal(35,17)"


def _get_commissionable_vouchers(tables: Tables, config: PostingConfig) -> DataFrame:
    return (
        tables["vouchers"]
        .filter(F.arrays_overlap("share_roles", F.lit(list(config.commission_roles))))
        .select("policy_id", F.col("id").alias("voucher_id"), "trn_id")
    )


def _get_revenue_lines(tables: Tables) -> DataFrame:
    return (
        tables["gl_lines"]
        .filter(
            (F.col("serial") == JournalLine.DEBIT_NOTE_REVENUE)
            & (F.col("trt_code") == JournalType.DEBIT_NOTE)
            & (F.col("is_deleted") == 0)
        )
        .select("trn_id", *RULE_JOIN_KEYS, F.col("agent_id").alias("line_agent_id"))
    )


def commission_basis(
    policies: DataFrame, tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Return one row per policy, commissionable voucher and revenue line.

    Each row earns commission on the full premium, so a policy with two installments pays it twice.
    """
    vouchers = _get_commissionable_vouchers(tables, config)
    lines = _get_revenue_lines(tables)
    return salted_join(
        lookup(vouchers, policies, "policy_id", "inner"),
        lookup(
            lines,
            select_journal_columns(tables["gl_transactions"]),
            "trn_id",
            "left_semi",
        ),
        "trn_id",
        compute_salt_counts(vouchers.groupBy("trn_id").count(), lines, "trn_id"),
    )


def counted_basis(
    policies: DataFrame, tables: Tables, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Return the commission basis aggregated by policy and rule keys, with row counts in ``basis_rows``.

    Use this when only totals are needed, as it avoids the many-to-many join of vouchers and lines.
    """
    line_counts = _get_revenue_lines(tables).groupBy("trn_id", *RULE_JOIN_KEYS).count()
    line_counts = line_counts.join(
        select_journal_columns(tables["gl_transactions"]), "trn_id", "left_semi"
    )
    basis = (
        lookup(
            _get_commissionable_vouchers(tables, config), line_counts, "trn_id", "inner"
        )
        .groupBy("policy_id", *RULE_JOIN_KEYS)
        .agg(F.sum("count").alias("basis_rows"))
    )
    return policies.join(basis, "policy_id")


def sum_weighted_by_count(amount_col: str) -> Column:
    """Return an aggregate expression that sums the rounded ``amount_col``, weighted by ``basis_rows``."""
    return F.sum(
        F.round(amount_col, 5) * F.col("basis_rows").cast("decimal(13,0)")
    ).cast(TOTAL_AMOUNT)


def filter_payable_rules(
    rules: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Return the distinct payable rules, with ``agent_id`` renamed to ``rule_agent_id``."""
    is_payable = (
        F.col("comm_type").isin(config.commission_codes)
        & F.col("percentage").isNotNull()
    )
    return (
        rules.filter(is_payable)
        .distinct()
        .withColumnRenamed("agent_id", "rule_agent_id")
    )


def with_age(rows: DataFrame, payment_date: Column) -> DataFrame:
    """Add ``days``, the number of days from the effective date to the payment date."""
    return rows.withColumn(
        "days", day_difference(F.col("effective_date"), payment_date)
    )


def _rule_join_conditions() -> list[Column]:
    key_conditions = [
        F.col(f"basis.{name}") == F.col(f"rule.{name}") for name in RULE_JOIN_KEYS
    ]
    return [
        *key_conditions,
        F.col("basis.days").between(F.col("rule.from_day"), F.col("rule.to_day")),
    ]


def match_commission_rules(
    basis: DataFrame, rules: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Join each basis row to the agent-specific and default rules whose day range contains ``days``."""
    rules = filter_payable_rules(rules, config)
    candidate_agent_ids = F.array_distinct(F.array("agent_id", F.lit(None)))
    tiered_basis = basis.withColumn("tier", F.explode(candidate_agent_ids))
    is_same_tier = F.col("basis.tier").eqNullSafe(F.col("rule.rule_agent_id"))
    matched = tiered_basis.alias("basis").join(
        broadcast_if_small(rules).alias("rule"),
        [*_rule_join_conditions(), is_same_tier],
    )
    rule_columns = (
        f"rule.{name}" for name in rules.columns if name not in RULE_JOIN_KEYS
    )
    return matched.select("basis.*", *rule_columns).drop("tier")


def select_commissions(
    basis: DataFrame, rules: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Return the matched rules, excluding defaults overridden by an agent-specific rule of the same type."""
    is_overridden = [
        *_rule_join_conditions(),
        F.col("basis.rule_agent_id").isNull(),
        F.col("basis.agent_id") == F.col("rule.rule_agent_id"),
        F.col("basis.comm_type") == F.col("rule.comm_type"),
    ]
    return (
        match_commission_rules(basis, rules, config)
        .alias("basis")
        .join(
            broadcast_if_small(filter_payable_rules(rules, config)).alias("rule"),
            is_overridden,
            "left_anti",
        )
    )


def attach_tax_rate(basis: DataFrame, parties: DataFrame) -> DataFrame:
    """Add ``agent_tax``, the lowest tax percentage for the policy's agent and the account."""
    tax_rates = (
        parties.select(F.col("id").alias("agent_id"), F.inline("taxes"))
        .groupBy("agent_id", "account_code")
        .agg(F.min("percentage").alias("agent_tax"))
    )
    return lookup(basis, tax_rates, ["agent_id", "account_code"])


def commission_before_tax() -> Column:
    return (percent_to_fraction("percentage") * F.col("net_premium")).cast(
        EXACT_AMOUNT_TYPE
    )


def commission_amounts(commissions: DataFrame) -> DataFrame:
    """Add ``tax_per`` and the unrounded ``amount`` and ``amount_with_tax``."""
    tax_percent = F.zeroifnull(F.when(F.col("is_taxable") != 0, F.col("agent_tax")))
    amount_with_tax = F.col("amount") * (1 + percent_to_fraction("tax_per"))
    return commissions.withColumns(
        {"tax_per": tax_percent.cast(PERCENT), "amount": commission_before_tax()}
    ).withColumn("amount_with_tax", amount_with_tax.cast(EXACT_AMOUNT_WITH_TAX_TYPE))


def compute_posting_amounts(
    policies: DataFrame,
    tables: Tables,
    payment_date: date,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Compute the commissions for a payment on ``payment_date``, rounded and converted for posting.

    Tax is withheld from the local-currency amount but is not itself converted.
    """
    policies = policies.select(
        "policy_id", *PRICING_COLUMNS, policy_currency(config).alias("currency")
    )
    basis = commission_basis(
        attach_fx_rate(policies, tables["ledger_setup"], payment_date), tables, config
    )
    # Without the zero-rate check, an amount on a rounding tie would produce a tax of -0.00001.
    tax = F.when((F.col("tax_per") == 0) & F.col("amt").isNotNull(), 0).otherwise(
        F.col("amount_with_tax") - F.col("amt")
    )
    return (
        attach_tax_rate(with_age(basis, day_literal(payment_date)), tables["parties"])
        .transform(select_commissions, tables["commission_rules"], config)
        .transform(commission_amounts)
        .withColumn("amt", F.round("amount", 5))
        .withColumns(
            {"amt_lc": to_local_currency("amt", "exrate"), "tax": round_money(tax)}
        )
        .select(
            "policy_id",
            "voucher_id",
            "comm_type",
            "from_day",
            "to_day",
            "percentage",
            "tax_per",
            "exrate",
            F.col("amt").cast(TOTAL_AMOUNT),
            "amt_lc",
            "tax",
            (F.col("amt_lc") - F.col("tax")).cast(TOTAL_AMOUNT).alias("net"),
        )
    )


def count_commissions(
    policies: DataFrame,
    tables: Tables,
    payment_date: date,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Count ``commission_rows`` per policy on ``payment_date`` without computing amounts.

    Policies that earn no commission are omitted.
    """
    policies_with_age = with_age(
        policies.select("policy_id", "agent_id", "effective_date"),
        day_literal(payment_date),
    )
    return (
        select_commissions(
            counted_basis(policies_with_age, tables, config),
            tables["commission_rules"],
            config,
        )
        .groupBy("policy_id")
        .agg(F.sum("basis_rows").alias("commission_rows"))
    )
