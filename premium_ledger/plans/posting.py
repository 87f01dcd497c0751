"""Posting pipeline: enrich and validate requests, assign numbers, build rows and commit one batch.

All data errors are detected before any number is assigned, so a rejected policy writes no ledger
rows, consumes no number and never blocks another policy.
"""

import hashlib
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import RequestKind, Status
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.operators import documents, ledger, numbering, quick, settlement
from premium_ledger.operators.assessment import (
    assess_requests,
    get_pending_requests,
    request_outcomes,
    filter_unprocessed_requests,
)
from premium_ledger.operators.keyed import lookup, union_all
from premium_ledger.operators.scope import number_sieve
from premium_ledger.operators.validation import validate_policies
from premium_ledger.reports.uploads import retried_rows
from premium_ledger.session import pin, run_concurrently
from premium_ledger.sources.batch import (
    Batch,
    Store,
    Write,
    append,
    delete,
    replace,
    written_rows_by_table,
    upsert,
    warn_skipped,
)
from premium_ledger.sources.desk import as_requests
from premium_ledger.sources.tables import Tables, read_filtered


class JournalCodeCollision(RuntimeError):
    """Raised when a run would reuse a journal code because a stored counter lags the ledger."""


def process_pending(
    store: Store,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
    run_id: str | None = None,
) -> Tables:
    """Post the pending queue at ``as_of`` and return the written rows, including ``posting_outcomes``.

    Rerunning a committed ``run_id`` posts nothing, and warns if rows have been queued since.
    """
    if run_id and store.has_run(run_id):
        current_tables = store.tables()
        if not filter_unprocessed_requests(
            get_pending_requests(current_tables["staging"], current_tables),
            current_tables,
            RequestKind.QUEUE,
        ).isEmpty():
            warn_skipped("rows queued", run_id)

    def build_batch(tables: Tables) -> Batch:
        return plan_posting(
            get_pending_requests(tables["staging"], tables), tables, as_of, config
        )

    return store.run(build_batch, run_id)


def process_queue(
    store: Store,
    queue: DataFrame,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
    run_id: str | None = None,
) -> Tables:
    """Post previously queued requests. Policies accepted in the meantime are reported as DUPLICATE."""
    return store.run(
        lambda tables: plan_posting(queue, tables, as_of, config, Status.DUPLICATE),
        run_id,
    )


def reprocess_policies(
    store: Store,
    requests: DataFrame | Sequence[str],
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
    run_id: str | None = None,
) -> Tables:
    """Post the requested policies, staged or not, and upsert the outcomes into the upload report.

    DataFrame requests are idempotent, so replaying an old one cannot collect a premium again after its
    collection was deleted. A plain list of policy numbers is always treated as a new request.
    """

    def build_batch(tables: Tables) -> Batch:
        if isinstance(requests, DataFrame):
            retries = pin(
                filter_unprocessed_requests(requests, tables, RequestKind.REPROCESS)
            )
        else:
            retries = as_requests(store.spark, requests, "policy_number", as_of)
        posting = plan_posting(
            retries, tables, as_of, config, kind=RequestKind.REPROCESS
        )
        outcomes = written_rows_by_table(store.spark, posting.writes)[
            "posting_outcomes"
        ]
        report = read_filtered(
            tables, "upload_report", "policy_number", number_sieve(retries)
        )
        return posting.plus(upsert("upload_report", retried_rows(report, outcomes)))

    return store.run(build_batch, run_id)


def preview_posting(
    requests: DataFrame,
    tables: Tables,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Dry-run the posting of ``requests`` and return the outcomes. Fails wherever a real run would."""
    posting = plan_posting(requests, tables, as_of, config)
    return written_rows_by_table(requests.sparkSession, posting.writes)[
        "posting_outcomes"
    ]


def quick_collections(
    store: Store,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
    run_id: str | None = None,
) -> Tables:
    """Create quick collections for the pending queue and write the results to ``quick_outcomes``."""

    def build_batch(tables: Tables) -> Batch:
        queue = pin(
            get_pending_requests(tables["staging"], tables).withColumnRenamed(
                "request_id", "staging_id"
            )
        )
        outcomes = pin(quick.price_quick_collections(queue, tables, as_of, config))
        collected = outcomes.filter(F.col("error_code").isNull())
        return Batch(
            [
                append("collections", quick.build_quick_headers(collected, config)),
                append("accepted", quick.build_quick_acceptances(collected)),
                append("quick_outcomes", outcomes),
            ]
        )

    return store.run(build_batch, run_id)


def screen_policies(
    store: Store,
    policy_numbers: DataFrame,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
) -> DataFrame:
    """Validate ``policy_numbers`` without posting and overwrite ``rejected_policies`` with the invalid ones."""
    results = pin(validate_policies(policy_numbers, store.tables(), as_of, config))
    store.run(
        lambda _: Batch(
            [replace("rejected_policies", results.filter(~F.col("is_valid")))]
        )
    )
    return results


def plan_posting(
    requests: DataFrame,
    tables: Tables,
    as_of: datetime,
    config: PostingConfig = DEFAULTS,
    accepted_status: str = Status.ERROR,
    kind: str = RequestKind.QUEUE,
) -> Batch:
    """Plan all writes for posting ``requests``, processed in ``created_at`` and ``request_id`` order.

    The output is deterministic for the same requests, tables and time, so an interrupted run is safe
    to retry. Raises ``JournalCodeCollision`` if a journal code would be reused.
    """
    spark = requests.sparkSession
    assessment, high_water_marks = run_concurrently(
        spark,
        [
            partial(assess_requests, requests, tables, as_of, config),
            partial(numbering.read_high_water_marks, tables, as_of.year, config),
        ],
    )
    journals = pin(
        numbering.number_journals(
            assessment.valid, assessment.commissions, high_water_marks, as_of, config
        )
    )
    receipts = journals.filter(numbering.is_receipt())

    fingerprint_inputs = [assessment.requests, assessment.verdicts, journals]
    _, fingerprint, outcomes, append_writes, upsert_writes = run_concurrently(
        spark,
        [
            partial(
                _require_unused_codes,
                journals,
                tables["gl_transactions"],
                as_of,
                config,
            ),
            partial(
                _fingerprint, fingerprint_inputs, as_of, config, accepted_status, kind
            ),
            partial(request_outcomes, assessment, receipts, as_of, accepted_status),
            partial(_plan_appends, journals, config),
            partial(_plan_upserts, receipts, assessment.reached),
        ],
    )
    outcomes_write = append(
        "posting_outcomes", outcomes.withColumn("request_kind", F.lit(kind))
    )
    return Batch(
        [
            write.with_fingerprint(fingerprint)
            for write in (*upsert_writes, outcomes_write, *append_writes)
        ]
    )


def _require_unused_codes(
    journals: DataFrame,
    gl_transactions: DataFrame,
    as_of: datetime,
    config: PostingConfig,
) -> None:
    code = F.col("segment_code")
    month = f"{as_of:%y-%m}"
    same_month = gl_transactions.filter(
        code.startswith(f"{config.credit_note_prefix}-{month}")
        | code.startswith(f"{config.receipt_prefix}-{month}")
    )
    collisions = numbering.find_segment_code_collisions(journals, same_month)
    count, example = collisions.agg(F.count("*"), F.min("segment_code")).first()
    if count:
        raise JournalCodeCollision(
            f"{count} new journal codes exist already, such as {example}"
        )


def _plan_upserts(receipts: DataFrame, tables: Tables) -> list[Write]:
    return [
        upsert(
            "gl_transactions",
            settlement.settle_dues(receipts, tables),
            settlement.DUE_COLUMNS,
        ),
        upsert(
            "invoices",
            settlement.settle_invoices(receipts, tables["invoices"]),
            ["due_amount"],
        ),
        delete(
            "staging", lookup(tables["staging"], receipts, "policy_number", "left_semi")
        ),
    ]


def _plan_appends(journals: DataFrame, config: PostingConfig) -> list[Write]:
    receipts = journals.filter(numbering.is_receipt())
    credit_notes = journals.filter(~numbering.is_receipt())
    headers = ledger.build_journal_headers(journals, config)
    lines = [
        ledger.build_credit_note_lines(credit_notes, config),
        ledger.build_receipt_lines(receipts, config),
    ]
    invoices = [
        ledger.build_credit_note_invoices(credit_notes),
        ledger.build_receipt_invoices(receipts),
    ]
    return [
        append("collections", documents.build_collection_headers(receipts, config)),
        append("collection_lines", documents.collection_lines(receipts)),
        append("collection_payments", documents.collection_payments(receipts, config)),
        append(
            "collection_summaries", documents.collection_summaries(receipts, config)
        ),
        append("accruals", documents.build_commission_accruals(credit_notes)),
        append("accrual_details", documents.accrual_details(credit_notes)),
        append("gl_transactions", headers),
        append("gl_lines", union_all(lines)),
        append("invoices", union_all(invoices)),
        append("invoice_links", ledger.invoice_links(credit_notes)),
        append("transaction_log", ledger.transaction_log(journals)),
        append("nettings", settlement.nettings(receipts)),
        append("netting_log", settlement.netting_log(receipts)),
        upsert(
            "ledger_setup", numbering.advance_journal_counters(headers), ["journal_no"]
        ),
        append("series_marks", numbering.advance_series_marks(journals)),
        append("accepted", documents.build_accepted_policies(receipts)),
    ]


def _fingerprint(frames: Sequence[DataFrame], *settings) -> str:
    """Return a hash of the DataFrames' rows and the settings, independent of row order."""
    row_hashes = union_all(df.select(F.xxhash64("*").alias("hash")) for df in frames)
    checksum = row_hashes.agg(F.count("*"), F.bit_xor("hash")).first()
    return hashlib.sha256(repr((tuple(checksum), settings)).encode()).hexdigest()[:32]
