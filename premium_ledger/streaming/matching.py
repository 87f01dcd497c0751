"""Match collections to receipts when either side may arrive first, or weeks late.

A stream-stream outer join would need a watermark, which drops late rows and delays output for the
latest collections. Instead, an unmatched collection is written immediately as overdue and updated when
its receipt arrives. Only receipts that arrive before their collection are buffered, in a separate table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.dates import seconds_between
from premium_ledger.operators.keyed import (
    first_per_key,
    semi_join,
    anti_join,
    lookup,
    force_reshuffle,
    union_all,
)
from premium_ledger.operators.numbering import is_receipt
from premium_ledger.operators.scope import prune_to_collections
from premium_ledger.operators.settlement import is_full_collection
from premium_ledger.session import pin
from premium_ledger.sources.batch import Batch, append, delete, upsert
from premium_ledger.sources.tables import Tables
from premium_ledger.sources.warehouse import Warehouse
from premium_ledger.streaming.runner import start_stream

COLLECTION_KEYS = ["collection_id", "collected_at"]
RECEIPT = ["collection_id", "received_at", "receipt_trn_id"]


def stream_receipt_matching(
    collections: DataFrame,
    gl_transactions: DataFrame,
    warehouse: Warehouse,
    allowed_wait: timedelta = timedelta(hours=1),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``receipt_matches``: each full collection is MATCHED to its first on-time receipt or OVERDUE."""
    events_df = union_all(
        [
            collections.filter(is_full_collection()).select(
                *alias_columns(collection_id="id", collected_at="created_at")
            ),
            gl_transactions.filter(is_receipt())
            .dropna(subset=["collection_id"])
            .select(
                "collection_id",
                *alias_columns(received_at="created_at", receipt_trn_id="id")
            ),
        ]
    )

    def plan_writes(batch_df: DataFrame, tables: Tables) -> Batch:
        pruned_tables = prune_to_collections(
            tables, batch_df, "receipt_matches", "waiting_receipts"
        )
        existing_matches_df = semi_join(
            pruned_tables["receipt_matches"], batch_df, "collection_id"
        )
        combined_df = pin(union_all([batch_df, existing_matches_df]))
        collections_df = combined_df.select(*COLLECTION_KEYS).dropna()
        released_receipts_df = semi_join(
            pruned_tables["waiting_receipts"], collections_df, "collection_id"
        )
        receipts_df = union_all(
            [combined_df.select(*RECEIPT).dropna(), released_receipts_df]
        )
        unmatched_receipts_df = anti_join(
            batch_df.select(*RECEIPT).dropna(), collections_df, "collection_id"
        )
        return Batch(
            [
                upsert(
                    "receipt_matches",
                    match_receipts(collections_df, receipts_df, allowed_wait),
                ),
                append("waiting_receipts", unmatched_receipts_df),
                delete("waiting_receipts", released_receipts_df),
            ]
        )

    return start_stream(events_df, warehouse, "receipt_matching", plan_writes, interval)


def match_receipts(
    collections: DataFrame, receipts: DataFrame, allowed_wait: timedelta
) -> DataFrame:
    """Left join each collection to its earliest receipt within ``allowed_wait``."""
    collected_at = F.col("collected_at")
    received_at = F.col("received_at")
    on_time_df = lookup(receipts, collections, "collection_id", "inner").filter(
        received_at.between(collected_at, collected_at + F.lit(allowed_wait))
    )
    # Reshuffle so the aggregation doesn't rely on the join's partitioning, which would stop AQE from
    # splitting a skewed collection with many receipts.
    earliest_df = first_per_key(
        force_reshuffle(on_time_df.select(*RECEIPT), "collection_id"),
        "collection_id",
        RECEIPT[1:],
    )
    return collections.join(earliest_df, "collection_id", "left").withColumns(
        {
            "status": F.when(received_at.isNull(), "OVERDUE").otherwise("MATCHED"),
            "wait_seconds": seconds_between(collected_at, received_at),
        }
    )
