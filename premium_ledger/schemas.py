"""Schemas for every table that the library reads or writes."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID = "bigint"
COUNT = "bigint"
CODE = "int"
TEXT = "string"
FLAG = "boolean"
DAY = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(18,5)"
# Currency conversion of a premium can overflow MONEY, and one such policy must not fail the whole run.
BOOKED_AMOUNT = "decimal(23,5)"
TOTAL_AMOUNT = "decimal(28,5)"
RATE = "decimal(14,8)"
PERCENT = "decimal(7,4)"
FRACTION = "decimal(7,6)"


class SchemaError(ValueError):
    """Raised when a table is missing columns that its schema requires."""


@dataclass(frozen=True)
class Table:
    """A table's column names, data types and key.

    ``key`` lists the columns that upserts and deletes match on, and ``fixed`` lists additional columns
    that upserts never change. ``optional`` columns are populated by this library's postings and default
    to null when missing from a source. ``lenient`` maps a column to its candidate source columns; the
    first non-null value that casts to the declared type is used.
    """

    required: dict[str, str]
    key: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    optional: dict[str, str] = field(default_factory=dict)
    lenient: dict[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return self.required | self.optional

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _array_of_structs(**fields: str) -> str:
    return (
        "array<struct<"
        + ",".join(f"{name}:{data_type}" for name, data_type in fields.items())
        + ">>"
    )


_QUEUE_COLUMNS = dict(
    id=ID,
    element_id=TEXT,
    policy_number=TEXT,
    created_at=TIMESTAMP,
    processed_flag=CODE,
    processed_at=TIMESTAMP,
    error_msg=TEXT,
    modified=FLAG,
    modified_date=TIMESTAMP,
)

BUSINESS_TABLES = {
    "desk_requests": Table(
        dict(
            id=ID,
            kind=TEXT,
            created_at=TIMESTAMP,
            source_filename=TEXT,
            content="binary",
            policy_number=TEXT,
            payment_date=DAY,
            collection_ref=TEXT,
        ),
    ),
    "staging": Table(_QUEUE_COLUMNS, key=("id",)),
    "accepted": Table(
        _QUEUE_COLUMNS | dict(collection_id=ID),
        key=("id",),
        fixed=("policy_number", "collection_id"),
        optional=dict(collection_serial=ID),
    ),
    "policies": Table(
        dict(
            id=ID,
            policy_number=TEXT,
            customer_id=ID,
            acc_customer_id=ID,
            agent_id=ID,
            currency=TEXT,
            net_premium=MONEY,
            payment_method=CODE,
            branch_id=ID,
            issue_date=TIMESTAMP,
            effective_date=TIMESTAMP,
            subjects=_array_of_structs(
                serial=CODE, description=TEXT, sum_insured=MONEY
            ),
        ),
        key=("id",),
        # Column aliases used by different exports of the policy register.
        lenient=dict(
            id=("id", "policy_id"),
            net_premium=("net_premium",),
            payment_method=("payment_method", "pay_method", "payment_method_id"),
        ),
    ),
    "parties": Table(
        dict(
            id=ID,
            name=TEXT,
            taxes=_array_of_structs(account_code=CODE, percentage=PERCENT),
        ),
        key=("id",),
    ),
    "vouchers": Table(
        dict(
            id=ID, installment_id=ID, policy_id=ID, trn_id=ID, share_roles="array<int>"
        ),
        key=("id",),
    ),
    "gl_transactions": Table(
        dict(
            id=ID,
            trt_code=CODE,
            journal_no=ID,
            segment_code=TEXT,
            journal_date=TIMESTAMP,
            created_at=TIMESTAMP,
            source=TEXT,
            total_amount=BOOKED_AMOUNT,
            branch_id=ID,
            collection_id=ID,
            notes=TEXT,
            due_amount_fc=MONEY,
            due_amount_lc=MONEY,
            due_details=_array_of_structs(due_amount_fc=MONEY, due_amount_lc=MONEY),
        ),
        key=("id",),
        optional=dict(
            sub_type=CODE,
            fiscal_year=CODE,
            fiscal_month=CODE,
            cashier_id=CODE,
            is_posted=CODE,
            created_by=TEXT,
        ),
    ),
    "gl_lines": Table(
        dict(
            trn_id=ID,
            serial=CODE,
            dr_cr=CODE,
            trt_code=CODE,
            account_code=CODE,
            cpc_id=ID,
            agent_id=ID,
            customer_id=ID,
            currency=TEXT,
            exrate=RATE,
            amount=BOOKED_AMOUNT,
            amount_lc=BOOKED_AMOUNT,
            journal_date=DAY,
            is_deleted=CODE,
        ),
        optional=dict(
            branch_id=ID,
            policy_number=TEXT,
            payment_method=CODE,
            payee=TEXT,
            tax_perc=FRACTION,
        ),
    ),
    "invoices": Table(
        dict(
            serial=ID,
            trn_id=ID,
            line_serial=CODE,
            customer_id=ID,
            trt_code=CODE,
            amount=BOOKED_AMOUNT,
            amount_lc=BOOKED_AMOUNT,
            exrate=RATE,
            due_amount=BOOKED_AMOUNT,
            due_amount_fc=MONEY,
            status=CODE,
            due_date=DAY,
            status_date=DAY,
        ),
        key=("serial",),
        fixed=("trn_id",),
    ),
    "collections": Table(
        dict(
            id=ID,
            serial=ID,
            policy_number=TEXT,
            customer_id=ID,
            branch_id=ID,
            status=CODE,
            status_date=TIMESTAMP,
            created_at=TIMESTAMP,
            total_debit=BOOKED_AMOUNT,
            collection_type=CODE,
            trn_id=ID,
            debit_trn_id=ID,
            invoice_serial=ID,
            payment_method=CODE,
            currency=TEXT,
            exrate=RATE,
            history=_array_of_structs(status=CODE, created_at=TIMESTAMP),
            quick_lines=_array_of_structs(
                line_num=CODE, debit_amount=BOOKED_AMOUNT, credit_amount=MONEY
            ),
            accruals=_array_of_structs(
                comm_type=CODE, comm_perc=FRACTION, amount=MONEY, tax_amount=MONEY
            ),
        ),
        key=("id",),
        optional=dict(
            total_credit=MONEY,
            trans_type=CODE,
            source=TEXT,
            cashier_id=CODE,
            calc_flag=CODE,
            notes=TEXT,
            created_by=TEXT,
        ),
    ),
    "commission_rules": Table(
        dict(
            cpc_id=ID,
            account_code=CODE,
            agent_id=ID,
            comm_type=CODE,
            from_day=CODE,
            to_day=CODE,
            percentage=PERCENT,
            is_taxable=CODE,
        ),
    ),
    "ledger_setup": Table(
        dict(
            kind=TEXT,
            currency=TEXT,
            rate_date=DAY,
            rate=RATE,
            branch_id=ID,
            trt_code=CODE,
            fiscal_year=CODE,
            journal_no=ID,
        ),
        key=("kind", "trt_code", "fiscal_year"),
    ),
}

# Child tables of a collection. Deleting a collection cascades to their rows.
COLLECTION_CHILDREN = {
    "collection_lines": Table(
        dict(
            collection_id=ID,
            debit_trn_id=ID,
            debit_line=CODE,
            invoice_serial=ID,
            amount=MONEY,
            due_amount=MONEY,
            paid_amount=MONEY,
            virtual_due_amount=MONEY,
            exrate=RATE,
        ),
        key=("collection_id",),
    ),
    "collection_payments": Table(
        dict(
            collection_id=ID,
            serial=CODE,
            payment_method=CODE,
            payee=TEXT,
            customer_id=ID,
            currency=TEXT,
            exrate=RATE,
            account_code=CODE,
            bank_code=CODE,
            bank_branch_code=CODE,
            amount=MONEY,
            amount_lc=TOTAL_AMOUNT,
            due_amount=MONEY,
            amount_after_exclusions=TOTAL_AMOUNT,
            created_at=TIMESTAMP,
        ),
        key=("collection_id",),
    ),
    "collection_summaries": Table(
        dict(
            collection_id=ID,
            dr_cr=CODE,
            account_code=CODE,
            customer_id=ID,
            agent_id=ID,
            debit_trn_id=ID,
            debit_line=CODE,
            invoice_serial=ID,
            currency=TEXT,
            exrate=RATE,
            amount=MONEY,
            amount_lc=TOTAL_AMOUNT,
            created_at=TIMESTAMP,
        ),
        key=("collection_id",),
    ),
    "accruals": Table(
        dict(
            credit_note_id=ID,
            collection_id=ID,
            comm_type=CODE,
            serial=CODE,
            debit_account=CODE,
            credit_account=CODE,
            parent_trn_id=ID,
            customer_id=ID,
            agent_id=ID,
            cpc_id=ID,
            comm_perc=FRACTION,
            amount=TOTAL_AMOUNT,
            amount_lc=TOTAL_AMOUNT,
            paid_amount=TOTAL_AMOUNT,
            currency=TEXT,
            exrate=RATE,
        ),
        key=("collection_id",),
    ),
    "accrual_details": Table(
        dict(
            credit_note_id=ID,
            collection_id=ID,
            serial=CODE,
            payment_method=CODE,
            amount=TOTAL_AMOUNT,
            tax_perc=FRACTION,
            tax_amount=TOTAL_AMOUNT,
            due_date=DAY,
        ),
        key=("collection_id",),
    ),
}

POSTING_TABLES = COLLECTION_CHILDREN | {
    "invoice_links": Table(
        dict(
            credit_note_id=ID,
            credit_invoice_serial=ID,
            policy_number=TEXT,
            debit_trn_id=ID,
            debit_invoice_serial=ID,
            created_at=TIMESTAMP,
        ),
    ),
    "nettings": Table(
        dict(
            netting_id=ID,
            debit_trn_id=ID,
            debit_line=CODE,
            invoice_serial=ID,
            receipt_trn_id=ID,
            receipt_line=CODE,
            amount=MONEY,
            amount_lc=MONEY,
            created_at=TIMESTAMP,
        ),
    ),
    "netting_log": Table(
        dict(netting_id=ID, collection_id=ID, receipt_trn_id=ID, created_at=TIMESTAMP)
    ),
    "transaction_log": Table(
        dict(
            trn_id=ID,
            collection_id=ID,
            collection_serial=ID,
            policy_number=TEXT,
            tran_type=TEXT,
            comm_type=CODE,
            journal_no=ID,
            segment_code=TEXT,
            amount=TOTAL_AMOUNT,
            created_at=TIMESTAMP,
        ),
    ),
    "posting_outcomes": Table(
        dict(
            request_id=ID,
            policy_number=TEXT,
            status=TEXT,
            error_code=TEXT,
            collection_id=ID,
            collection_serial=ID,
            request_kind=TEXT,
            requested_at=TIMESTAMP,
            processed_at=TIMESTAMP,
        ),
    ),
}

DESK_TABLES = {
    "series_marks": Table(dict(series=TEXT, mark=ID)),
    "upload_jobs": Table(
        dict(
            job_id=ID,
            source_filename=TEXT,
            status=TEXT,
            error_code=TEXT,
            error_message=TEXT,
            total_rows=COUNT,
            success_rows=COUNT,
            error_rows=COUNT,
            created_at=TIMESTAMP,
            finished_at=TIMESTAMP,
        ),
    ),
    "upload_report": Table(
        dict(
            job_id=ID,
            row_no=COUNT,
            created_at=TIMESTAMP,
            policy_number=TEXT,
            element_id=TEXT,
            status=TEXT,
            error_code=TEXT,
            retried=FLAG,
            collection_id=ID,
        ),
        key=("job_id", "row_no"),
        fixed=("policy_number",),
    ),
    "latest_uploads": Table(
        dict(
            number_digest=TEXT,
            policy_number=TEXT,
            created_at=TIMESTAMP,
            job_id=ID,
            row_no=COUNT,
        ),
        key=("number_digest",),
        fixed=("policy_number",),
    ),
    "refused_uploads": Table(
        dict(job_id=ID, source_filename=TEXT, error_code=TEXT, error_message=TEXT)
    ),
    "rejected_policies": Table(dict(policy_number=TEXT, error_code=TEXT)),
    "run_summaries": Table(
        dict(
            outcome=TEXT,
            queue_rows=COUNT,
            policy_numbers=COUNT,
            journals=COUNT,
            premium_lc=TOTAL_AMOUNT,
            processed_at=TIMESTAMP,
        ),
    ),
    "quick_outcomes": Table(
        dict(
            staging_id=ID,
            policy_number=TEXT,
            error_code=TEXT,
            collection_id=ID,
            collection_serial=ID,
            customer_id=ID,
            total_debit=TOTAL_AMOUNT,
            notes=TEXT,
        ),
    ),
    "deletions": Table(
        dict(
            request_id=ID,
            status=TEXT,
            collection_id=ID,
            child_rows=COUNT,
            affected_policies="array<string>",
            created_at=TIMESTAMP,
        ),
    ),
    "draft_numbers": Table(
        dict(trn_id=ID, status=TEXT, fiscal_year=CODE, journal_no=ID, segment_code=TEXT)
    ),
    "ledger_extract": Table(
        dict(
            trn_id=ID,
            serial=CODE,
            journal_date=DAY,
            has_header=FLAG,
            segment_code=TEXT,
            source=TEXT,
            account_code=CODE,
            dr_cr=CODE,
            currency=TEXT,
            amount=BOOKED_AMOUNT,
            amount_lc=BOOKED_AMOUNT,
            is_deleted=CODE,
        ),
    ),
}

LIVE_TABLES = {
    "commission_quotes": Table(
        dict(
            request_id=ID,
            policy_number=TEXT,
            payment_date=DAY,
            commission_rows=COUNT,
            amount=TOTAL_AMOUNT,
            amount_with_tax=TOTAL_AMOUNT,
        ),
    ),
    "latest_pending": Table(
        dict(
            policy_number=TEXT,
            staging_id=ID,
            element_id=TEXT,
            created_at=TIMESTAMP,
            pending_rows=COUNT,
            waiting_since=TIMESTAMP,
        ),
        key=("policy_number",),
    ),
    "branch_dashboard": Table(
        dict(
            report_date=DAY,
            branch_id=ID,
            total=COUNT,
            success=COUNT,
            errors=COUNT,
            netted=COUNT,
            last_created_at=TIMESTAMP,
        ),
        key=("report_date", "branch_id"),
    ),
    "customer_balances": Table(
        dict(
            customer_id=ID,
            currency=TEXT,
            line_count=COUNT,
            billed=TOTAL_AMOUNT,
            received=TOTAL_AMOUNT,
            balance=TOTAL_AMOUNT,
            last_journal_date=DAY,
        ),
        key=("customer_id", "currency"),
    ),
    "receipt_matches": Table(
        dict(
            collection_id=ID,
            status=TEXT,
            receipt_trn_id=ID,
            wait_seconds=COUNT,
            collected_at=TIMESTAMP,
            received_at=TIMESTAMP,
        ),
        key=("collection_id",),
    ),
    "waiting_receipts": Table(
        dict(collection_id=ID, receipt_trn_id=ID, received_at=TIMESTAMP),
        key=("collection_id",),
    ),
}

TABLES = BUSINESS_TABLES | POSTING_TABLES | DESK_TABLES | LIVE_TABLES


def conform_source(df: DataFrame, table_name: str) -> DataFrame:
    """Cast source data to the table's schema. Raise ``SchemaError`` if a required column is missing."""
    table = TABLES[table_name]
    input_columns = {column.lower() for column in df.columns}
    missing = [
        c for c in table.required if input_columns.isdisjoint(table.lenient.get(c, [c]))
    ]
    if missing:
        raise SchemaError(f"table {table_name} lacks the columns: {', '.join(missing)}")
    for column, aliases in table.lenient.items():
        candidates = (
            F.col(alias).try_cast(table.required[column])
            for alias in aliases
            if alias in input_columns
        )
        df = df.withColumn(column, F.coalesce(*candidates))
    # Don't widen amounts that arrive as MONEY: Spark is much faster with the lower-precision decimal.
    type_overrides = {
        column: data_type
        for column, data_type in df.dtypes
        if data_type == table.columns.get(column, "").replace(BOOKED_AMOUNT, MONEY)
    }
    return _cast_columns(df, table.columns | type_overrides)


def conform(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast exactly the columns in the table's schema, filling missing ones with null."""
    return _cast_columns(df, TABLES[table_name].columns)


def _cast_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    input_columns = {column.lower() for column in df.columns}
    return df.selectExpr(
        *(
            f"CAST({column if column in input_columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in column_types.items()
        )
    )


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer prunes from joins and unions."""
    return conform(spark.range(0).drop("id"), table_name).limit(0)
