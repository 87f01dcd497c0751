"""Validate uploaded rows, merge them into staging and build the posting queue."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import RowError, StagingFlag, Status
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.dates import time_literal
from premium_ledger.functions.outcomes import status_of
from premium_ledger.functions.text import clean_policy_number, strip
from premium_ledger.operators.keyed import (
    distinct_keys,
    with_match_flag,
    semi_join,
    highest,
    anti_join,
    last_per_key,
    lookup,
)
from premium_ledger.operators.ordered import assign_ids
from premium_ledger.session import pin

UPLOAD_ORDER = ["created_at", "job_id", "row_no"]
QUEUE_ORDER = ["created_at", "staging_id"]


def normalize_upload(df: DataFrame) -> DataFrame:
    """Trim ``policy_number`` and ``element_id``, converting blank values to null."""
    return df.withColumns(
        {
            "policy_number": clean_policy_number("policy_number"),
            "element_id": strip("element_id"),
        }
    )


def classify_upload(
    df: DataFrame, accepted: DataFrame, *, normalized: bool = False
) -> DataFrame:
    """Normalize the uploaded rows and add ``status`` and ``error_code``.

    Normalization is skipped if ``normalized`` is true. Policy existence is not checked until the policy
    is posted.
    """
    error_code = F.when(F.col("policy_number").isNull(), RowError.BLANK_NUMBER).when(
        F.col("is_accepted"), RowError.ALREADY_ACCEPTED
    )
    cleaned = df if normalized else normalize_upload(df)
    return with_match_flag(cleaned, accepted, "policy_number", "is_accepted").select(
        *df.columns,
        status_of(error_code).alias("status"),
        error_code.alias("error_code"),
    )


def count_by_job(report: DataFrame) -> DataFrame:
    """Aggregate a row-level report into ``success_rows`` and ``error_rows`` per job."""
    return report.groupBy("job_id").agg(
        F.count_if(F.col("status") == Status.SUCCESS).alias("success_rows"),
        F.count_if(F.col("status") == Status.ERROR).alias("error_rows"),
    )


def upload_job_summary(files: DataFrame, report: DataFrame) -> DataFrame:
    """Return each file's status and row counts. A readable file succeeds even if all its rows fail."""
    files_with_counts = files.join(count_by_job(report), "job_id", "left")
    is_readable = F.col("error_code").isNull()
    return files_with_counts.fillna(0, ["success_rows", "error_rows"]).withColumns(
        {
            "status": status_of(F.col("error_code")),
            "total_rows": F.when(
                is_readable, F.col("success_rows") + F.col("error_rows")
            ),
        }
    )


def select_latest_uploads(report: DataFrame, latest_uploads: DataFrame) -> DataFrame:
    """Return the latest uploaded row per policy number, if it is newer than any already imported."""
    latest = last_per_key(
        report.dropna(subset=["policy_number"]), "policy_number", UPLOAD_ORDER
    )
    imported = latest_uploads.select(
        "policy_number", F.struct(*UPLOAD_ORDER).alias("seen")
    )
    is_newer = F.col("seen").isNull() | (F.struct(*UPLOAD_ORDER) > F.col("seen"))
    return latest.join(imported, "policy_number", "left").filter(is_newer).drop("seen")


def _flag_matching_numbers(
    policy_numbers: DataFrame, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Like ``with_match_flag``, for distinct policy numbers. With no key skew, it needs no extra shuffle."""
    flagged_keys = distinct_keys(lookup_df, "policy_number").withColumn(
        flag_col, F.lit(True)
    )
    return policy_numbers.join(flagged_keys, "policy_number", "left").fillna(
        False, [flag_col]
    )


@dataclass(frozen=True)
class StagingChanges:
    added: DataFrame
    updated: DataFrame
    removed: DataFrame


def stage_policies(
    latest_rows: DataFrame,
    staging: DataFrame,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
) -> StagingChanges:
    """Merge one classified row per policy number into staging.

    If the policy is not yet accepted, a new pending row replaces all its existing rows. Otherwise its
    existing rows are marked as duplicates, or a duplicate row is inserted if it has none.
    """
    now = time_literal(as_of)
    is_duplicate = F.col("error_code").eqNullSafe(RowError.ALREADY_ACCEPTED)
    status_columns = {
        "processed_flag": F.when(is_duplicate, StagingFlag.DUPLICATE).otherwise(
            StagingFlag.PENDING
        ),
        "processed_at": F.when(is_duplicate, now),
        "error_msg": F.when(is_duplicate, config.duplicate_message),
    }
    uploaded = latest_rows.select("policy_number", "element_id", "error_code")
    matched = pin(
        lookup(staging.drop("element_id"), uploaded, "policy_number", "inner")
    )
    to_update = matched.filter(is_duplicate)
    duplicates = _flag_matching_numbers(
        latest_rows.filter(is_duplicate), to_update, "is_staged"
    )
    to_insert = latest_rows.filter(~is_duplicate).unionByName(
        duplicates.filter("NOT is_staged").drop("is_staged")
    )
    [max_id] = highest(staging, "id")
    added = assign_ids(to_insert, UPLOAD_ORDER, "id", after=max_id)
    return StagingChanges(
        added=added.withColumns({**status_columns, "created_at": now}),
        updated=to_update.withColumns(status_columns),
        removed=matched.filter(~is_duplicate),
    )


def flag_duplicates(
    policy_numbers: DataFrame, staging: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Add ``is_accepted`` and ``is_duplicate`` (accepted or already pending) to distinct policy numbers."""
    pending = staging.filter(F.col("processed_flag") == StagingFlag.PENDING)
    flagged = _flag_matching_numbers(
        _flag_matching_numbers(policy_numbers, accepted, "is_accepted"),
        pending,
        "is_waiting",
    )
    return flagged.select(
        *policy_numbers.columns,
        "is_accepted",
        (F.col("is_accepted") | F.col("is_waiting")).alias("is_duplicate"),
    )


def pending_rows(staging: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the staged rows that are still to be posted. ``staging`` may be a streaming DataFrame."""
    pending = staging.filter(F.col("processed_flag") == StagingFlag.PENDING)
    return anti_join(pending, accepted, "policy_number").select(
        F.col("id").alias("staging_id"), "policy_number", "element_id", "created_at"
    )


def pending_queue(staging: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the pending rows with ``queue_pos``, their position in processing order."""
    return assign_ids(pending_rows(staging, accepted), QUEUE_ORDER, "queue_pos")


def latest_pending(staging: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the queue deduplicated to the latest pending row per policy."""
    latest = last_per_key(pending_rows(staging, accepted), "policy_number", QUEUE_ORDER)
    return assign_ids(latest, QUEUE_ORDER, "queue_pos")


def superseded_staging(
    staging: DataFrame, policy_numbers: DataFrame | None = None
) -> DataFrame:
    """Return the staging rows superseded by a newer row for the same policy, regardless of their flags.

    If ``policy_numbers`` is given, only those policies are checked.
    """
    candidates = (
        staging
        if policy_numbers is None
        else semi_join(staging, policy_numbers, "policy_number")
    )
    latest_ids = candidates.groupBy("policy_number").agg(
        F.max_by("id", F.struct("created_at", "id")).alias("newest_id"),
        F.count("*").alias("rows"),
    )
    duplicate_keys = latest_ids.filter(F.col("rows") > 1)
    return (
        lookup(candidates, duplicate_keys, "policy_number", "inner")
        .filter(F.col("id") != F.col("newest_id"))
        .select(*staging.columns)
    )


def reset_staging(staging: DataFrame, policy_numbers: DataFrame) -> DataFrame:
    """Return the given policies' staging rows with their state reset. A reset row is not pending."""
    null_columns = {
        name: F.lit(None) for name in ("processed_at", "error_msg", "element_id")
    }
    return semi_join(staging, policy_numbers, "policy_number").withColumns(
        {"processed_flag": F.lit(StagingFlag.RESET), **null_columns}
    )
