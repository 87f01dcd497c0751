"""Builder for small ledger test datasets. All names and numbers are fictional."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from premium_ledger.schemas import BUSINESS_TABLES
from premium_ledger.sources.tables import Tables
from premium_ledger.sources.warehouse import Warehouse

COVER_START = datetime(2026, 1, 1)
RUN_TIME = datetime(2026, 3, 15, 10)
CUSTOMER, AGENT, REVENUE = 100, 200, 5001


class Books:
    """Test data builder seeded with one customer and one agent, whose commission is taxed at 21 percent."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self.rows = {name: [] for name in BUSINESS_TABLES}
        self.add("parties", id=CUSTOMER, name="Customer")
        self.add("parties", id=AGENT, name="Agent", taxes=[(REVENUE, Decimal(21))])

    def add(self, table: str, **row) -> None:
        self.rows[table].append(row)

    def policy(
        self,
        policy_id: int,
        installments: int = 1,
        line_agent: int | None = AGENT,
        **overrides,
    ) -> None:
        """Add policy ``P<policy_id>`` with a net premium of 1000 in cost centre ``policy_id``.

        Each installment gets a debit note, with ids starting at ``policy_id * 10 + 1``.
        """
        self.add(
            "policies",
            **dict(
                id=policy_id,
                policy_number=f"P{policy_id}",
                customer_id=CUSTOMER,
                agent_id=AGENT,
                net_premium=1000,
                effective_date=COVER_START,
                subjects=[(1, "Car", 1)],
            )
            | overrides,
        )
        for trn_id in range(policy_id * 10 + 1, policy_id * 10 + 1 + installments):
            self.add(
                "vouchers",
                id=trn_id,
                policy_id=policy_id,
                trn_id=trn_id,
                share_roles=[1, 2],
            )
            self.add(
                "gl_transactions",
                id=trn_id,
                trt_code=6,
                created_at=COVER_START,
                due_amount_fc=1000,
                due_amount_lc=1000,
                due_details=[(600, 600), (400, 400)],
            )
            line = dict(trn_id=trn_id, trt_code=6, is_deleted=0, amount_lc=1000)
            self.add(
                "gl_lines",
                **line,
                serial=1,
                dr_cr=1,
                account_code=4430,
                agent_id=line_agent,
            )
            self.add(
                "gl_lines",
                **line,
                serial=2,
                dr_cr=2,
                account_code=REVENUE,
                cpc_id=policy_id,
            )
            self.add(
                "invoices",
                serial=trn_id,
                trn_id=trn_id,
                customer_id=CUSTOMER,
                due_amount=1000,
            )

    def rule(
        self, cost_centre_id: int, band=(60, 90), percentage="3.5", **overrides
    ) -> None:
        """Add a taxable basic commission rule for the given cost centre."""
        self.add(
            "commission_rules",
            **dict(
                cpc_id=cost_centre_id,
                account_code=REVENUE,
                comm_type=6,
                from_day=band[0],
                to_day=band[1],
                percentage=Decimal(percentage),
                is_taxable=1,
            )
            | overrides,
        )

    def stage(self, *policy_numbers: str, flag: int = 1) -> None:
        for policy_number in policy_numbers:
            row_id = len(self.rows["staging"]) + 1
            self.add(
                "staging",
                id=row_id,
                policy_number=policy_number,
                element_id=f"E{row_id}",
                processed_flag=flag,
                created_at=COVER_START + timedelta(minutes=row_id),
            )

    def rate(self, currency: str, rate: int, rate_date: date = RUN_TIME.date()) -> None:
        self.add(
            "ledger_setup",
            kind="rate",
            currency=currency,
            rate_date=rate_date,
            rate=rate,
        )

    def counter(self, trt_code: int, year: int, journal_no: int) -> None:
        self.add(
            "ledger_setup",
            kind="counter",
            trt_code=trt_code,
            fiscal_year=year,
            journal_no=journal_no,
        )

    def upload(
        self, request_id: int, filename: str | None, content: bytes | None
    ) -> None:
        self.add(
            "desk_requests",
            id=request_id,
            kind="upload",
            source_filename=filename,
            content=content,
            created_at=COVER_START + timedelta(days=request_id),
        )

    def warehouse(self) -> Warehouse:
        for name, rows in self.rows.items():
            schema = to_arrow_schema(StructType.fromDDL(BUSINESS_TABLES[name].ddl))
            table = pa.Table.from_pylist(rows, schema).select(
                list(BUSINESS_TABLES[name].required)
            )
            pq.write_table(table, self.folder / f"{name}.parquet")
        return Warehouse(self.spark, str(self.folder))

    def tables(self) -> Tables:
        return self.warehouse().tables()
