"""Financial reports built from general ledger lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from premium_ledger.codes import JournalType, Side
from premium_ledger.config import DEFAULTS, PostingConfig
from premium_ledger.functions.columns import alias_columns
from premium_ledger.functions.dates import (
    day_literal,
    truncate_to_month,
    month_sequence,
)
from premium_ledger.functions.money import coalesce_to_zero, total
from premium_ledger.operators.context import select_party_names
from premium_ledger.operators.keyed import lookup
from premium_ledger.operators.ordered import with_running_aggregates
from premium_ledger.operators.receivables import select_journal_columns
from premium_ledger.schemas import TOTAL_AMOUNT
from premium_ledger.session import pin
from premium_ledger.sources.tables import Tables


def is_debit() -> Column:
    return F.col("dr_cr") == Side.DEBIT


def is_credit() -> Column:
    return F.col("dr_cr") == Side.CREDIT


def is_in_accounts(*accounts: int) -> Column:
    return F.col("account_code").isin(*accounts)


def active_lines(gl_lines: DataFrame) -> DataFrame:
    return gl_lines.filter(F.col("is_deleted") == 0)


def booked_lines(gl_lines: DataFrame) -> DataFrame:
    """Return non-deleted debit and credit lines that have a journal date, dropping exact duplicates."""
    dated_lines = active_lines(gl_lines).dropna(subset=["journal_date"])
    return dated_lines.filter(is_debit() | is_credit()).distinct()


def ledger_period(tables: Tables, start_date: date, end_date: date) -> DataFrame:
    """Return all lines in the inclusive date range, left-joined to their header's code and source."""
    in_period = F.col("journal_date").between(
        day_literal(start_date), day_literal(end_date)
    )
    headers = select_journal_columns(
        tables["gl_transactions"], "id", "segment_code", "source"
    )
    return lookup(tables["gl_lines"].filter(in_period), headers, "trn_id").select(
        "trn_id",
        "serial",
        "journal_date",
        F.col("id").isNotNull().alias("has_header"),
        "segment_code",
        "source",
        "account_code",
        "dr_cr",
        "currency",
        "amount",
        "amount_lc",
        "is_deleted",
    )


def trial_balance(gl_lines: DataFrame) -> DataFrame:
    """Compute opening balance, movements and closing balance per account and month.

    Months with no activity are included, with the closing balance forward-filled.
    """
    movements = pin(
        booked_lines(gl_lines)
        .groupBy("account_code", truncate_to_month("journal_date").alias("month"))
        .agg(
            *alias_columns(
                debit=total("amount_lc", is_debit()),
                credit=total("amount_lc", is_credit()),
            )
        )
    )
    account_window = Window.partitionBy("account_code").orderBy("month")
    last_month = movements.agg(F.max("month")).scalar()
    fill_end_month = F.coalesce(
        F.add_months(F.lead("month").over(account_window), -1), last_month
    )
    has_activity = F.col("period") == F.col("month")
    return (
        movements.withColumns(
            {
                "closing": F.sum(F.col("debit") - F.col("credit"))
                .over(account_window)
                .cast(TOTAL_AMOUNT),
                "stands_until": fill_end_month,
            }
        )
        .withColumn("period", F.explode(month_sequence("month", "stands_until")))
        .withColumns(
            {
                side: coalesce_to_zero(F.when(has_activity, F.col(side)))
                for side in ("debit", "credit")
            }
        )
        .withColumn(
            "opening",
            (F.col("closing") - F.col("debit") + F.col("credit")).cast(TOTAL_AMOUNT),
        )
        .select("account_code", "period", "opening", "debit", "credit", "closing")
    )


def agent_statement(gl_lines: DataFrame, config: PostingConfig = DEFAULTS) -> DataFrame:
    """Compute commission earned and paid per agent and journal, with the running balance."""
    payable_lines = gl_lines.filter(is_in_accounts(config.commission_payable_account))
    entries = (
        booked_lines(payable_lines.dropna(subset=["agent_id"]))
        .groupBy("agent_id", "journal_date", "trn_id")
        .agg(
            *alias_columns(
                earned=total("amount_lc", is_credit()),
                paid=total("amount_lc", is_debit()),
            )
        )
    )
    net_change = F.col("earned") - F.col("paid")
    running_totals = with_running_aggregates(
        entries, ["journal_date", "trn_id"], ["agent_id"], sums={"before": net_change}
    )
    return running_totals.select(
        "agent_id",
        "journal_date",
        "trn_id",
        F.col("position").alias("entry_no"),
        "earned",
        "paid",
        (F.col("before") + net_change).cast(TOTAL_AMOUNT).alias("balance"),
    )


def withheld_tax_report(tables: Tables, config: PostingConfig = DEFAULTS) -> DataFrame:
    """Compute gross commission, withheld tax and net amount per agent and month, with year-to-date tax."""
    payable_account = config.commission_payable_account
    tax_account = config.tax_account
    journal_amounts = (
        active_lines(tables["gl_lines"])
        .filter(is_in_accounts(payable_account, tax_account, *config.expense_accounts))
        .distinct()
        .groupBy("trn_id")
        .agg(
            *alias_columns(
                agent_id=F.min(
                    F.when(is_in_accounts(payable_account), F.col("agent_id"))
                ),
                gross=total("amount_lc", is_in_accounts(*config.expense_accounts)),
                tax=total("amount_lc", is_in_accounts(tax_account)),
                net=total("amount_lc", is_in_accounts(payable_account)),
            )
        )
    )
    credit_notes = tables["gl_transactions"].filter(
        (F.col("trt_code") == JournalType.CREDIT_NOTE)
        & (F.col("source") == config.collection_source)
    )
    ytd_window = Window.partitionBy("agent_id", F.year("period")).orderBy("period")
    monthly_totals = (
        select_journal_columns(credit_notes, "journal_date")
        .join(journal_amounts, "trn_id")
        .dropna(subset=["agent_id", "journal_date"])
        .groupBy("agent_id", truncate_to_month("journal_date").alias("period"))
        .agg(
            F.count("*").alias("credit_notes"),
            *(total(c).alias(c) for c in ("gross", "tax", "net"))
        )
        .withColumn("tax_to_date", F.sum("tax").over(ytd_window).cast(TOTAL_AMOUNT))
    )
    agent_names = select_party_names(tables["parties"], "agent_id", "agent_name")
    return monthly_totals.join(agent_names, "agent_id", "left").select(
        "agent_id",
        "period",
        "agent_name",
        "credit_notes",
        "gross",
        "tax",
        "net",
        "tax_to_date",
    )


def commission_expense_rollup(
    gl_lines: DataFrame, config: PostingConfig = DEFAULTS
) -> DataFrame:
    """Aggregate commission, revenue and their ratio by year and cost centre, with subtotals and grand total."""
    is_expense = is_in_accounts(*config.expense_accounts)
    is_revenue = is_in_accounts(*config.revenue_accounts)
    signed_amount = F.when(is_debit(), F.col("amount_lc")).otherwise(
        -F.col("amount_lc")
    )
    cost_center = F.coalesce("cpc_id", F.lit(config.default_cost_center))
    expense_ratio = F.try_divide(
        F.col("commission").cast("double"), F.col("revenue").cast("double")
    )
    return (
        booked_lines(gl_lines.filter(is_expense | is_revenue))
        .groupBy(*alias_columns(fiscal_year=F.year("journal_date"), cpc_id=cost_center))
        .agg(
            *alias_columns(
                commission=total(signed_amount, is_expense),
                revenue=total(-signed_amount, is_revenue),
            )
        )
        .cube("fiscal_year", "cpc_id")
        .agg(*alias_columns(commission=total("commission"), revenue=total("revenue")))
        .withColumn("expense_ratio", expense_ratio)
    )
