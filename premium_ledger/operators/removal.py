"""Find collections to delete: those requested by users and those left by failed runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus, Status
from premium_ledger.functions.lists import array_size_or_zero, coalesce_to_empty_array
from premium_ledger.functions.text import parse_id
from premium_ledger.operators.keyed import distinct_keys, first_per_key, semi_join
from premium_ledger.operators.numbering import is_receipt
from premium_ledger.operators.settlement import is_full_collection
from premium_ledger.sources.tables import Tables


def count_children(tables: Tables) -> DataFrame:
    """Count the history entries, quick lines and accruals of each collection.

    Legacy collections store accruals in an array column. New ones use rows of the ``accruals`` table,
    because the number of commissions per policy is unbounded.
    """
    accrual_counts = (
        tables["accruals"]
        .groupBy("collection_id")
        .agg(F.count("*").cast("int").alias("booked"))
    )
    collections = tables["collections"].withColumnRenamed("id", "collection_id")
    return collections.join(accrual_counts, "collection_id", "left").select(
        "collection_id",
        "policy_number",
        "status",
        array_size_or_zero("history").alias("history_rows"),
        array_size_or_zero("quick_lines").alias("quick_line_rows"),
        (array_size_or_zero("accruals") + F.zeroifnull("booked")).alias("accrual_rows"),
    )


def parse_collection_refs(requests: DataFrame) -> DataFrame:
    """Parse each request's ``collection_ref`` into a ``collection_id``, or null if it is not a valid id."""
    return requests.select(
        parse_id("collection_ref").alias("collection_id"), "created_at", "request_id"
    )


def find_collections(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return the existing collections referenced by a ``collection_ref``, each with its earliest request."""
    first_requests = first_per_key(
        parse_collection_refs(requests), "collection_id", ["created_at", "request_id"]
    )
    child_rows = (
        F.col("history_rows") + F.col("quick_line_rows") + F.col("accrual_rows")
    )
    return first_requests.join(count_children(tables), "collection_id").select(
        "request_id", "collection_id", child_rows.alias("child_rows")
    )


def filter_accepted_by_collection(
    collections: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Return the ``accepted`` rows whose ``collection_id`` is in ``collections``."""
    return semi_join(accepted, collections, "collection_id")


def deletion_outcomes(
    requests: DataFrame, matched_collections: DataFrame, deleted_acceptances: DataFrame
) -> DataFrame:
    """Build the outcome of each delete request: its status, what was deleted and the affected policies."""
    affected_policies = (
        distinct_keys(deleted_acceptances, ["collection_id", "policy_number"])
        .groupBy("collection_id")
        .agg(F.sort_array(F.collect_list("policy_number")).alias("affected_policies"))
    )
    deleted = matched_collections.join(affected_policies, "collection_id", "left")
    status = F.when(F.col("collection_id").isNull(), Status.NOT_FOUND).otherwise(
        Status.DELETED
    )
    return (
        requests.select("request_id", "created_at")
        .join(deleted, "request_id", "left")
        .select(
            "request_id",
            status.alias("status"),
            "collection_id",
            F.zeroifnull("child_rows").alias("child_rows"),
            coalesce_to_empty_array("affected_policies").alias("affected_policies"),
            "created_at",
        )
    )


def failed_collections(tables: Tables) -> DataFrame:
    """Return the ``collection_id`` of each full collection whose run stopped before posting its receipt."""
    incomplete_collections = tables["collections"].filter(
        is_full_collection() & (F.col("status") != CollectionStatus.NETTED)
    )
    ids_with_receipt = distinct_keys(
        tables["gl_transactions"].filter(is_receipt()), "collection_id"
    )
    return incomplete_collections.select(F.col("id").alias("collection_id")).join(
        ids_with_receipt, "collection_id", "left_anti"
    )
