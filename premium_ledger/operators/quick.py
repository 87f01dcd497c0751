"""Quick collections, which record a payment without commissions or ledger entries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus, RejectionReason, StagingFlag
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import literal_columns, alias_columns
from premium_ledger.functions.dates import time_literal
from premium_ledger.functions.money import to_local_currency
from premium_ledger.operators.context import lookup_policies
from premium_ledger.operators.ordered import with_running_aggregates
from premium_ledger.operators.scope import prune_register
from premium_ledger.operators.series import (
    COLLECTION_SERIES,
    last_values,
    get_high_water_marks,
)
from premium_ledger.operators.setup import attach_fx_rate
from premium_ledger.operators.staging import QUEUE_ORDER
from premium_ledger.schemas import ID, RATE
from premium_ledger.sources.tables import Tables


def price_quick_collections(
    queue: DataFrame, tables: Tables, as_of: datetime, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Return each queue row with either an ``error_code`` or its collection ids and local currency amount.

    Rows are not deduplicated: a policy number that is queued twice is collected twice.
    """
    error_code = F.when(~F.col("found"), RejectionReason.POLICY_NOT_FOUND).when(
        F.col("net_premium").isNull(), RejectionReason.PREMIUM_MISSING
    )
    policies = lookup_policies(queue, prune_register(tables, queue))
    validated = attach_fx_rate(policies, tables["ledger_setup"], as_of).select(
        *QUEUE_ORDER,
        "policy_number",
        "acc_customer_id",
        "customer_name",
        "branch_id",
        "net_premium",
        error_code.alias("error_code"),
        F.coalesce(F.nullifzero("exrate"), F.lit(1)).cast(RATE).alias("exrate"),
    )

    is_valid = F.col("error_code").isNull()
    rank = F.col("successes_before") + 1
    last_ids = last_values(tables, get_high_water_marks(tables), COLLECTION_SERIES)
    payer = F.coalesce("customer_name", F.lit(config.unknown_payee))
    collection_columns = {
        **{name: rank + last_id for name, last_id in last_ids.items()},
        "customer_id": F.col("acc_customer_id"),
        "total_debit": to_local_currency("net_premium", "exrate"),
        "notes": F.format_string(config.quick_narration, payer),
    }
    return with_running_aggregates(
        validated, QUEUE_ORDER, sums={"successes_before": is_valid.cast(ID)}
    ).select(
        "staging_id",
        "policy_number",
        "error_code",
        "branch_id",
        time_literal(as_of).alias("created_at"),
        *(
            F.when(is_valid, value).alias(name)
            for name, value in collection_columns.items()
        ),
    )


def build_quick_headers(
    collections: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Build collection headers with status ``CREATED``, each with a single nested line."""
    line = F.struct(
        *literal_columns(line_num=1, debit_amount=F.col("total_debit"), credit_amount=0)
    )
    return collections.select(
        "policy_number",
        "customer_id",
        "branch_id",
        "total_debit",
        "notes",
        "created_at",
        *alias_columns(
            id="collection_id",
            serial="collection_serial",
            status_date="created_at",
            quick_lines=F.array(line),
        ),
        *literal_columns(
            status=CollectionStatus.CREATED, created_by=config.posting_user
        ),
    )


def build_quick_acceptances(collections: DataFrame) -> DataFrame:
    return collections.select(
        "policy_number",
        "collection_id",
        "collection_serial",
        "created_at",
        *alias_columns(
            id="accepted_id", element_id=F.col("collection_id").cast("string")
        ),
        *literal_columns(processed_flag=StagingFlag.QUICK),
    )
