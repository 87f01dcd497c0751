"""Ledger consistency and reconciliation checks to run before and after posting."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_ledger.codes import CollectionStatus, JournalType
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import literal_columns, alias_columns
from premium_ledger.functions.dates import truncate_to_day
from premium_ledger.functions.money import to_local_currency, coalesce_to_zero, total
from premium_ledger.operators.keyed import (
    broadcast_if_small,
    anti_join,
    lookup,
    union_all,
)
from premium_ledger.operators.ordered import with_running_aggregates
from premium_ledger.operators.receivables import select_journal_columns
from premium_ledger.operators.setup import SERIES, daily_rates, journal_counters
from premium_ledger.reports.accounts import is_credit, is_debit, active_lines
from premium_ledger.reports.receivables import debit_note_dues
from premium_ledger.schemas import MONEY, RATE
from premium_ledger.sources.tables import Tables

RATE_TOLERANCE = Decimal("0.00001")

# Foreign keys used when posting a policy to the ledger, mapped to the columns they reference.
POSTING_LINKS = {
    "policies.acc_customer_id": "parties.id",
    "policies.agent_id": "parties.id",
    "gl_lines.agent_id": "parties.id",
    "vouchers.policy_id": "policies.id",
    "vouchers.trn_id": "gl_transactions.id",
    "gl_lines.trn_id": "gl_transactions.id",
    "invoices.trn_id": "gl_transactions.id",
    "collections.invoice_serial": "invoices.serial",
    "accepted.collection_id": "collections.id",
    "staging.policy_number": "policies.policy_number",
}


def unbalanced_journals(tables: Tables) -> DataFrame:
    """Return journals with no header, no active lines, or unequal debit and credit totals."""
    line_totals = (
        active_lines(tables["gl_lines"])
        .groupBy("trn_id")
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                debit=total("amount_lc", is_debit()),
                credit=total("amount_lc", is_credit()),
            )
        )
    )
    problem = (
        F.when(F.col("id").isNull(), "NO_HEADER")
        .when(F.col("line_count").isNull(), "NO_LINES")
        .when(F.col("debit") != F.col("credit"), "UNBALANCED")
    )
    return (
        select_journal_columns(tables["gl_transactions"], "id")
        .join(line_totals, "trn_id", "full")
        .select(
            "trn_id",
            *alias_columns(
                problem=problem,
                line_count=F.zeroifnull("line_count"),
                debit=coalesce_to_zero("debit"),
                credit=coalesce_to_zero("credit"),
            ),
        )
        .dropna(subset=["problem"])
    )


def _numbered_journals(gl_transactions: DataFrame) -> DataFrame:
    year = F.year("journal_date").alias("fiscal_year")
    return gl_transactions.select("trt_code", year, "journal_no").dropna()


def journal_number_gaps(gl_transactions: DataFrame) -> DataFrame:
    """Return missing journal number ranges (GAP) and duplicates (REPEAT) in each yearly series."""
    number_counts = (
        _numbered_journals(gl_transactions).groupBy(*SERIES, "journal_no").count()
    )
    number = F.col("journal_no")
    previous = F.col("previous_no")
    gap = literal_columns(
        first_no=previous + 1, last_no=number - 1, problem="GAP", journals=0
    )
    duplicate = literal_columns(
        first_no=number, last_no=number, problem="REPEAT", journals=F.col("count")
    )
    findings = F.array(
        F.when(previous + 1 < number, F.struct(*gap)),
        F.when(F.col("count") > 1, F.struct(*duplicate)),
    )
    return (
        with_running_aggregates(
            number_counts, ["journal_no"], SERIES, latest={"previous_no": number}
        )
        .select(*SERIES, F.inline(findings))
        .dropna(subset=["problem"])
    )


def journal_counter_drift(tables: Tables) -> DataFrame:
    """Compare each stored counter with the ledger. A BEHIND counter would issue a duplicate number."""
    counters = journal_counters(tables["ledger_setup"]).withColumnRenamed(
        "journal_no", "counter_no"
    )
    ledger_stats = (
        _numbered_journals(tables["gl_transactions"])
        .join(broadcast_if_small(counters), SERIES, "left")
        .groupBy(*SERIES)
        .agg(
            F.max("journal_no").alias("ledger_no"),
            F.count_if(F.col("journal_no") > F.zeroifnull("counter_no")).alias(
                "journals_above"
            ),
        )
    )
    state = (
        F.when(F.col("counter_no") < F.col("ledger_no"), "BEHIND")
        .when(F.col("counter_no") > F.col("ledger_no"), "AHEAD")
        .otherwise("IN_STEP")
    )
    return (
        counters.join(ledger_stats, SERIES, "full").fillna(0).withColumn("state", state)
    )


def orphan_journals(tables: Tables) -> DataFrame:
    """Summarize orphaned journals for each collection that no longer exists."""
    collection_ids = tables["collections"].select(F.col("id").alias("collection_id"))
    journals = select_journal_columns(
        tables["gl_transactions"], "collection_id", "trt_code", "total_amount"
    )
    dues = tables["invoices"].groupBy("trn_id").agg(F.sum("due_amount").alias("due"))
    return (
        lookup(
            journals.dropna(subset=["collection_id"]),
            collection_ids,
            "collection_id",
            "left_anti",
        )
        .join(dues, "trn_id", "left")
        .groupBy("collection_id")
        .agg(
            *alias_columns(
                journals=F.count("*"),
                first_trn_id=F.min("trn_id"),
                commission_total=total(
                    "total_amount", F.col("trt_code") == JournalType.CREDIT_NOTE
                ),
                receipt_total=total(
                    "total_amount", F.col("trt_code") == JournalType.RECEIPT
                ),
                open_due=total("due"),
            )
        )
    )


def double_collections(collections: DataFrame) -> DataFrame:
    """Return duplicate collections: all but the earliest for each policy number."""
    is_netted = F.col("status") == CollectionStatus.NETTED
    duplicated_numbers = (
        collections.groupBy("policy_number")
        .agg(
            F.count("*").alias("attempts"),
            F.min_by("id", F.struct("created_at", "id")).alias("first_collection_id"),
        )
        .filter(F.col("attempts") > 1)
    )
    attempts = collections.select("id", "policy_number", "created_at", "status")
    ranked_attempts = with_running_aggregates(
        lookup(attempts, duplicated_numbers, "policy_number", "inner"),
        ["created_at", "id"],
        ["policy_number"],
        sums={"netted_before": is_netted.cast("int")},
        latest={"previous_day": truncate_to_day("created_at")},
    )
    return ranked_attempts.filter(F.col("position") > 1).select(
        F.col("id").alias("collection_id"),
        "policy_number",
        F.col("position").alias("attempt"),
        "first_collection_id",
        F.datediff(truncate_to_day("created_at"), "previous_day").alias(
            "days_since_previous"
        ),
        (is_netted & (F.col("netted_before") > 0)).alias("netted_twice"),
    )


def acceptance_reconciliation(accepted: DataFrame, collections: DataFrame) -> DataFrame:
    """Match accepted rows to collections by policy number, and list unaccepted netted collections.

    Older acceptances stored the collection's serial instead of its id, so the stored value is matched
    as an ID, then as a SERIAL, before falling back to any collection with the same policy NUMBER.
    """
    acceptances = accepted.select(
        *alias_columns(accepted_id="id", stored="collection_id"), "policy_number"
    )
    by_id = collections.select("policy_number", *alias_columns(stored="id", by_id="id"))
    by_serial = collections.select(
        "policy_number", *alias_columns(stored="serial", by_serial="id")
    )
    by_number = collections.groupBy("policy_number").agg(F.min("id").alias("by_number"))
    by_id_or_serial = (
        union_all([by_id, by_serial])
        .groupBy("policy_number", "stored")
        .agg(*alias_columns(by_id=F.min("by_id"), by_serial=F.min("by_serial")))
    )
    match_type = (
        F.when(F.col("by_id").isNotNull(), "ID")
        .when(F.col("by_serial").isNotNull(), "SERIAL")
        .when(F.col("by_number").isNotNull(), "NUMBER")
        .otherwise("NONE")
    )
    match_results = (
        acceptances.transform(lookup, by_id_or_serial, ["policy_number", "stored"])
        .transform(lookup, by_number, "policy_number")
        .select(
            "accepted_id",
            F.coalesce("by_id", "by_serial", "by_number").alias("collection_id"),
            "policy_number",
            match_type.alias("link"),
        )
    )
    netted = collections.filter(F.col("status") == CollectionStatus.NETTED)
    unaccepted = anti_join(netted, accepted, "policy_number").select(
        F.col("id").alias("collection_id"),
        "policy_number",
        F.lit("NOT_ACCEPTED").alias("link"),
    )
    return union_all([match_results, unaccepted])


def dues_reconciliation(tables: Tables) -> DataFrame:
    """Return debit notes whose amount due differs between the header, balance details and invoices."""
    dues = debit_note_dues(tables).select(
        "trn_id",
        *alias_columns(
            header_due=F.zeroifnull("due_amount_fc").cast(MONEY),
            details_due="details_due_fc",
        ),
        "invoice_due",
        "invoice_count",
    )
    return dues.filter("header_due != details_due OR header_due != invoice_due")


def broken_references(
    tables: Tables, foreign_keys: Mapping[str, str] = POSTING_LINKS
) -> DataFrame:
    """Count null and dangling references for each foreign key, given as ``table.column``."""

    def select_key_values(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return tables[table].select(
            F.col(column).alias("value"), F.lit(qualified_name).alias("origin")
        )

    def count_references(target: str) -> DataFrame:
        """Count references to each value and flag whether it exists in ``target``, without a join."""
        sources = [source for source in foreign_keys if foreign_keys[source] == target]
        source_counts = F.array(
            *(
                F.struct(
                    *literal_columns(
                        link=source, rows=F.count_if(F.col("origin") == source)
                    )
                )
                for source in sources
            )
        )
        return (
            union_all(map(select_key_values, [target, *sources]))
            .groupBy("value")
            .agg(
                F.bool_or(F.col("origin") == target).alias("known"),
                source_counts.alias("uses"),
            )
            .select(F.col("value").isNull().alias("empty"), "known", F.inline("uses"))
        )

    row_count = F.col("rows")
    is_dangling = ~F.col("empty") & ~F.col("known")
    reference_counts = union_all(
        map(count_references, dict.fromkeys(foreign_keys.values()))
    )
    key_names = reference_counts.sparkSession.range(1).select(
        F.explode(F.lit(list(foreign_keys))).alias("link")
    )
    return (
        union_all([reference_counts, key_names])
        .groupBy("link")
        .agg(
            *alias_columns(
                total_rows=F.zeroifnull(F.sum(row_count)),
                null_rows=F.zeroifnull(F.sum(F.when(F.col("empty"), row_count))),
                dangling_rows=F.zeroifnull(F.sum(F.when(is_dangling, row_count))),
                dangling_values=F.count_if(is_dangling & (row_count > 0)),
            )
        )
    )


def booked_rate_check(tables: Tables, config: PostingConfig = DEFAULTS) -> DataFrame:
    """Count foreign-currency lines not booked at the daily exchange rate, per currency and day."""
    rates = daily_rates(tables["ledger_setup"]).withColumnRenamed(
        "rate_date", "journal_date"
    )
    foreign_lines = active_lines(tables["gl_lines"]).filter(
        F.col("currency") != config.local_currency
    )
    is_rate_mismatch = F.col("exrate").isNull() | (
        F.abs(F.col("exrate") - F.col("day_rate")) > RATE_TOLERANCE
    )
    return (
        foreign_lines.dropna(subset=["journal_date"])
        .join(broadcast_if_small(rates), ["currency", "journal_date"], "left")
        .withColumns(
            {
                "has_rate": F.col("rate").isNotNull(),
                "day_rate": F.coalesce("rate", F.lit(1)).cast(RATE),
            }
        )
        .groupBy("currency", "journal_date", "has_rate", "day_rate")
        .agg(
            *alias_columns(
                line_count=F.count("*"),
                off_rate_lines=F.count_if(is_rate_mismatch),
                booked_lc=total("amount_lc"),
                expected_lc=total(to_local_currency("amount", "day_rate")),
            )
        )
    )
