"""Helpers for reading and building user requests to the collection desk."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_ledger.codes import RequestKind

REQUEST_ARGUMENTS = {
    RequestKind.QUOTE: ("policy_number", "payment_date"),
    RequestKind.FIND: ("policy_number",),
    RequestKind.REPROCESS: ("policy_number",),
    RequestKind.DELETE: ("collection_ref",),
}


def select_requests(desk_requests: DataFrame, kind: str) -> DataFrame:
    """Return deduplicated requests of one kind, with ``request_id``, ``created_at`` and their arguments."""
    return (
        desk_requests.filter(F.col("kind") == kind)
        .select(F.col("id").alias("request_id"), "created_at", *REQUEST_ARGUMENTS[kind])
        .distinct()
    )


def as_requests(
    spark: SparkSession,
    requests: DataFrame | Sequence[str],
    argument_column: str,
    created_at: datetime,
) -> DataFrame:
    """Convert a list of argument values to requests with sequential IDs. Return a DataFrame unchanged."""
    if isinstance(requests, DataFrame):
        return requests
    return spark.createDataFrame(
        [
            (request_id, created_at, value)
            for request_id, value in enumerate(requests, 1)
        ],
        f"request_id bigint, created_at timestamp_ntz, {argument_column} string",
    )
