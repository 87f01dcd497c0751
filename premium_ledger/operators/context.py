"""Enrich policies with their payer, branch, agent and exchange rate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.lists import array_size_or_zero, sort_nulls_last
from premium_ledger.operators.keyed import broadcast_if_small, first_per_key, lookup
from premium_ledger.operators.setup import attach_fx_rate, known_branches
from premium_ledger.schemas import MONEY
from premium_ledger.sources.tables import Tables

POLICY_CONTEXT_COLUMNS = (
    "customer_id",
    "acc_customer_id",
    "agent_id",
    "currency",
    "net_premium",
    "payment_method",
    "branch_id",
    "effective_date",
)


def select_policies_by_id(policies: DataFrame) -> DataFrame:
    """Return all policies with ``id`` renamed to ``policy_id``."""
    return policies.withColumnRenamed("id", "policy_id")


def deduplicate_policies_by_number(
    policies: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the policy with the lowest ID for each non-null policy number, including ``columns``."""
    numbered_policies = select_policies_by_id(policies).dropna(subset=["policy_number"])
    return first_per_key(
        numbered_policies.select("policy_number", "policy_id", *columns),
        "policy_number",
        "policy_id",
    )


def select_party_names(parties: DataFrame, id_alias: str, name_alias: str) -> DataFrame:
    return parties.select(F.col("id").alias(id_alias), F.col("name").alias(name_alias))


def policy_currency(config: PostingConfig = DEFAULTS) -> Column:
    return F.coalesce(F.nullif("currency", F.lit("")), F.lit(config.local_currency))


def apply_policy_defaults(
    policies: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Fill in default currency, payment method and ``premium``, and set ``customer_id`` to the payer.

    The payer is the billed party, falling back to the policyholder. An ID of 0 is treated as null.
    """
    return policies.withColumns(
        {
            "customer_id": F.coalesce(
                F.nullifzero("acc_customer_id"), F.nullifzero("customer_id")
            ),
            "currency": policy_currency(config),
            "premium": F.coalesce("net_premium", F.lit(0)).cast(MONEY),
            "payment_method": F.coalesce(
                "payment_method", F.lit(config.default_payment_method)
            ),
        }
    ).drop("acc_customer_id")


def attach_parties(
    policies: DataFrame, parties: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Add ``payee`` and flags for whether the customer and agent exist in ``parties``."""
    customers = select_party_names(parties, "customer_id", "payee").withColumn(
        "customer_known", F.lit(True)
    )
    agents = parties.select(
        F.col("id").alias("agent_id"), F.lit(True).alias("agent_known")
    )
    payee = F.when(F.col("customer_known"), F.col("payee")).otherwise(
        config.unknown_payee
    )
    return (
        lookup(lookup(policies, customers, "customer_id"), agents, "agent_id")
        .fillna(False, ["customer_known", "agent_known"])
        .withColumn("payee", payee)
    )


def attach_branch(
    policies: DataFrame, ledger_setup: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Replace any ``branch_id`` missing from ``ledger_setup`` with the default branch."""
    branches = known_branches(ledger_setup).withColumn(
        "known_branch", F.col("branch_id")
    )
    return (
        policies.join(broadcast_if_small(branches), "branch_id", "left")
        .withColumn(
            "branch_id", F.coalesce("known_branch", F.lit(config.default_branch))
        )
        .drop("known_branch")
    )


def build_policy_context(
    policies: DataFrame,
    tables: Tables,
    payment_date: date,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Add the payer, branch and exchange rate needed to build documents for a payment on ``payment_date``."""
    return (
        apply_policy_defaults(policies, config)
        .transform(attach_parties, tables["parties"], config)
        .transform(attach_branch, tables["ledger_setup"], config)
        .transform(attach_fx_rate, tables["ledger_setup"], payment_date)
    )


def lookup_policies(requests: DataFrame, tables: Tables) -> DataFrame:
    """Enrich each request with its policy, the first insured subject and the billed party's name.

    Policies with no insured subjects are treated as not ``found``.
    """
    policies_with_subjects = deduplicate_policies_by_number(
        tables["policies"].filter(array_size_or_zero("subjects") > 0),
        "acc_customer_id",
        "currency",
        "net_premium",
        "branch_id",
        F.get(sort_nulls_last("subjects", "serial", "description"), 0).alias("subject"),
    )
    customer_names = select_party_names(
        tables["parties"], "acc_customer_id", "customer_name"
    )
    return (
        lookup(
            lookup(requests, policies_with_subjects, "policy_number"),
            customer_names,
            "acc_customer_id",
        )
        .withColumns(
            {
                "found": F.col("policy_id").isNotNull(),
                "subject_serial": F.col("subject.serial"),
                "subject_description": F.col("subject.description"),
            }
        )
        .drop("subject")
    )
