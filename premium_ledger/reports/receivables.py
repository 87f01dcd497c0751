"""Receivables reports: aging, FX revaluation, receipt allocation and balances by connected group."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.codes import JournalType
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.dates import (
    day_literal,
    truncate_to_day,
    truncate_to_month,
    month_sequence,
)
from premium_ledger.functions.money import (
    to_local_currency,
    sum_amounts,
    coalesce_to_zero,
    round_money,
    total,
)
from premium_ledger.operators.components import connected_components, with_component
from premium_ledger.operators.context import select_party_names
from premium_ledger.operators.keyed import broadcast_if_small, distinct_keys, lookup
from premium_ledger.operators.ordered import with_running_aggregates
from premium_ledger.operators.receivables import debit_notes, select_journal_columns
from premium_ledger.operators.setup import daily_rates
from premium_ledger.reports.accounts import (
    booked_lines,
    is_credit,
    is_debit,
    active_lines,
    is_in_accounts,
)
from premium_ledger.schemas import TOTAL_AMOUNT
from premium_ledger.session import pin
from premium_ledger.sources.tables import Tables

ACCOUNT_KEYS = ["customer_id", "currency"]


def open_invoices(invoices: DataFrame) -> DataFrame:
    """Return unpaid premium invoices, with ``due_lc`` converted at the billed exchange rate."""
    is_unpaid = (F.col("trt_code") == JournalType.DEBIT_NOTE) & (
        F.col("due_amount") > 0
    )
    return invoices.filter(is_unpaid).withColumn(
        "due_lc", to_local_currency("due_amount", "exrate")
    )


def debit_note_dues(tables: Tables) -> DataFrame:
    """Return each debit note's amount due according to its header, balance details and invoices."""
    invoice_totals = (
        tables["invoices"]
        .groupBy("trn_id")
        .agg(
            *alias_columns(invoice_due=F.sum("due_amount"), invoice_count=F.count("*"))
        )
    )
    notes = debit_notes(tables["gl_transactions"]).withColumnRenamed("id", "trn_id")
    return notes.join(invoice_totals, "trn_id", "left").select(
        "trn_id",
        "due_amount_fc",
        "due_amount_lc",
        *alias_columns(
            details_due_fc=sum_amounts("due_details.due_amount_fc"),
            details_due_lc=sum_amounts("due_details.due_amount_lc"),
            invoice_due=coalesce_to_zero("invoice_due"),
            invoice_count=F.zeroifnull("invoice_count"),
        ),
    )


def receivables_aging(tables: Tables, day: date) -> DataFrame:
    """Return each customer's unpaid premium in local currency, by aging bucket as of ``day``."""
    days_overdue = F.datediff(day_literal(day), "due_date")
    aggregates = dict(
        open_invoices=F.count("*"),
        not_due=total("due_lc", days_overdue <= 0),
        days_1_30=total("due_lc", days_overdue.between(1, 30)),
        days_31_60=total("due_lc", days_overdue.between(31, 60)),
        days_61_90=total("due_lc", days_overdue.between(61, 90)),
        over_90=total("due_lc", days_overdue > 90),
        total_due=total("due_lc"),
        oldest_due_date=F.min("due_date"),
    )
    aging = (
        open_invoices(tables["invoices"])
        .groupBy("customer_id")
        .agg(*alias_columns(**aggregates))
    )
    customer_names = select_party_names(
        tables["parties"], "customer_id", "customer_name"
    )
    return aging.join(customer_names, "customer_id", "left").select(
        "customer_id", "customer_name", *aggregates
    )


def _with_latest_rate(
    rows: DataFrame, ledger_setup: DataFrame, day: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the latest positive exchange rate for the row's currency as of ``day``.

    Rate validity periods are exploded by month, so the range join compares each row with at most one
    month of rates.
    """
    rates = daily_rates(ledger_setup.filter(F.col("rate") > 0))
    max_rate_date = rates.agg(F.max("rate_date")).scalar()
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_periods = rates.withColumn(
        "until", F.coalesce(F.date_sub(next_rate_date, 1), max_rate_date)
    ).select(
        F.col("currency").alias("rate_currency"),
        "rate_date",
        "until",
        F.col("rate").alias(name),
        F.explode(
            month_sequence(truncate_to_month("rate_date"), truncate_to_month("until"))
        ).alias("rate_month"),
    )
    join_conditions = [
        F.col("currency") == F.col("rate_currency"),
        truncate_to_month("rate_day") == F.col("rate_month"),
        F.col("rate_day").between(F.col("rate_date"), F.col("until")),
    ]
    return (
        rows.withColumn(
            "rate_day", F.when(day.isNotNull(), F.least(day, max_rate_date))
        )
        .join(broadcast_if_small(rate_periods), join_conditions, "left")
        .select(*rows.columns, name)
    )


def revalue_open_receivables(
    tables: Tables, day: date, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Compute the FX gain on each open foreign-currency debit note between billing and ``day``."""
    foreign_journals = (
        active_lines(tables["gl_lines"])
        .filter(is_in_accounts(config.receivable_account))
        .groupBy("trn_id")
        .agg(F.min("currency").alias("currency"))
        .filter(F.col("currency") != config.local_currency)
    )
    unpaid_notes = debit_notes(tables["gl_transactions"]).filter(
        F.col("due_amount_fc") != 0
    )
    gain = F.col("due_amount_fc") * (F.col("closing_rate") - F.col("billed_rate"))
    return (
        foreign_journals.join(
            select_journal_columns(unpaid_notes, "due_amount_fc", "journal_date"),
            "trn_id",
        )
        .transform(
            _with_latest_rate,
            tables["ledger_setup"],
            truncate_to_day("journal_date"),
            "billed_rate",
        )
        .transform(
            _with_latest_rate, tables["ledger_setup"], day_literal(day), "closing_rate"
        )
        .withColumn("gain_lc", round_money(gain))
        .drop("journal_date")
    )


def allocate_receipts(
    gl_lines: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Allocate credits to debits in FIFO order for each customer and currency.

    Running totals map each debit and credit to an interval of cumulative amount, and a credit is
    allocated to the debits that it overlaps. Every overlap begins at the start of an interval, so it
    is enough to pair each interval with the most recently started one on the opposite side.
    """
    receivable_lines = gl_lines.filter(
        is_in_accounts(config.receivable_account) & (F.col("amount") > 0)
    )
    entries = (
        booked_lines(receivable_lines.dropna(subset=ACCOUNT_KEYS))
        .groupBy(*ACCOUNT_KEYS, "dr_cr", "trn_id")
        .agg(*alias_columns(amount=F.sum("amount"), day=F.min("journal_date")))
    )
    cumulative = with_running_aggregates(
        entries,
        ["day", "trn_id"],
        [*ACCOUNT_KEYS, "dr_cr"],
        sums={"start": F.col("amount")},
    )
    entry = F.struct(
        "trn_id", (F.col("start") + F.col("amount")).cast(TOTAL_AMOUNT).alias("end")
    )
    intervals = cumulative.select(
        *ACCOUNT_KEYS,
        "dr_cr",
        F.col("start").cast(TOTAL_AMOUNT),
        *alias_columns(
            debit=F.when(is_debit(), entry), credit=F.when(is_credit(), entry)
        ),
    )
    forward_filled = with_running_aggregates(
        intervals,
        ["start", "dr_cr"],
        ACCOUNT_KEYS,
        latest={"last_debit": F.col("debit"), "last_credit": F.col("credit")},
    )
    debit = F.coalesce("debit", "last_debit")
    credit = F.coalesce("credit", "last_credit")
    overlap = (F.least(debit["end"], credit["end"]) - F.col("start")).cast(TOTAL_AMOUNT)
    allocations = forward_filled.select(
        *ACCOUNT_KEYS,
        *alias_columns(
            debit_trn_id=debit["trn_id"],
            credit_trn_id=credit["trn_id"],
            allocated=overlap,
        ),
    )
    return allocations.dropna().filter(F.col("allocated") > 0)


def _with_group_totals(
    nodes: DataFrame, id_column: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each node's ``id_column`` with ``aggregates`` computed over its connected component."""
    labeled_nodes = pin(with_component(nodes, id_column, connected_components(edges)))
    component_totals = labeled_nodes.groupBy("component").agg(
        *alias_columns(**aggregates)
    )
    return lookup(
        labeled_nodes.select(id_column, "component"), component_totals, "component"
    ).drop("component")


def settlement_clusters(tables: Tables) -> DataFrame:
    """Cluster policies that share debit notes, where paying one also settles dues of the others."""
    policies = tables["policies"].select(F.col("id").alias("policy_id"))
    notes = select_journal_columns(
        debit_notes(tables["gl_transactions"]), "due_amount_lc"
    )
    vouchers = distinct_keys(tables["vouchers"], ["policy_id", "trn_id"])
    policy_notes = pin(
        lookup(
            lookup(vouchers, policies, "policy_id", "left_semi"),
            notes,
            "trn_id",
            "inner",
        )
    )

    # Attribute each note to its lowest policy id and link the others to it, avoiding pairwise edges.
    note_owners = policy_notes.groupBy("trn_id", "due_amount_lc").agg(
        F.min("policy_id").alias("owner")
    )
    edges = lookup(
        policy_notes, note_owners.select("trn_id", "owner"), "trn_id"
    ).select("policy_id", "owner")
    owner_totals = note_owners.groupBy(F.col("owner").alias("policy_id")).agg(
        *alias_columns(notes=F.count("*"), due=F.sum("due_amount_lc"))
    )
    return _with_group_totals(
        policies.join(owner_totals, "policy_id", "left"),
        "policy_id",
        edges,
        cluster_id=F.min("policy_id"),
        cluster_size=F.count("*"),
        debit_notes=F.zeroifnull(F.sum("notes")),
        due_lc=total("due"),
    )


def payer_groups(tables: Tables) -> DataFrame:
    """Group transitively linked policyholders and billed parties, with each group's unpaid premium."""
    parties = tables["parties"].select(F.col("id").alias("party_id"))
    edge_columns = ["customer_id", "acc_customer_id"]
    edges = distinct_keys(
        tables["policies"].filter(F.col(edge_columns[0]) != F.col(edge_columns[1])),
        edge_columns,
    )
    for column in edge_columns:
        edges = lookup(
            edges.filter(F.col(column) != 0), parties.toDF(column), column, "left_semi"
        )
    dues = (
        open_invoices(tables["invoices"])
        .groupBy(F.col("customer_id").alias("party_id"))
        .agg(F.sum("due_lc").alias("due"))
    )
    return _with_group_totals(
        parties.join(dues, "party_id", "left"),
        "party_id",
        edges,
        group_id=F.min("party_id"),
        group_size=F.count("*"),
        group_due_lc=total("due"),
    )
