"""Posting configuration: chart of accounts, default values and narration templates."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class CommissionType:
    code: int
    name: str
    accrual_serial: int
    debit_account: int
    credit_account: int
    sub_type: int


@dataclass(frozen=True)
class PostingConfig:
    """Accounting settings for one insurer. Use ``dataclasses.replace`` to override them."""

    # Code, name, accrual serial, expense account, accrual account and credit note sub-type.
    commission_types: tuple[CommissionType, ...] = (
        CommissionType(1, "Early", 2, 4617, 4508, 1),
        CommissionType(2, "Collection", 3, 4618, 4508, 13),
        CommissionType(6, "Basic", 1, 4616, 4507, 4),
    )
    # An installment is eligible for commission if any of its shares has one of these roles.
    commission_roles: tuple[int, ...] = (1, 2)

    # Ledger accounts.
    payment_account: int = 4374
    receivable_account: int = 4430
    commission_payable_account: int = 4508
    tax_account: int = 4522
    cash_account: int = 4825
    revenue_accounts: tuple[int, ...] = (5001, 5002, 5003)

    # Defaults for missing policy values.
    local_currency: str = "EGP"
    default_payment_method: int = 4
    default_branch: int = 1241
    default_cost_center: int = 0
    unknown_payee: str = "Unknown"

    # Posting user, cashiers and bank details.
    posting_user: str = "system"
    collection_cashier: int = 1923
    receipt_cashier: int = 1904
    bank_code: int = 142
    bank_branch_code: int = 182

    # Transaction type, source codes and journal code prefixes.
    collection_trans_type: int = 3
    collection_source: str = "COL"
    receipt_source: str = "RCT"
    credit_note_prefix: str = "CN-COL-01"
    receipt_prefix: str = "RV-RCT-01"

    # Narration templates, matching the ledger's spelling. The last placeholder is the collection serial.
    commission_narration: str = "%s الاعمولة الصادرة عن حافظة توريد رقم %d"
    receipt_narration: str = "سند القبض الناتج عن حافظة توريد رقم %d"
    voucher_narration: str = "سند القيد الناتج عن حافظة توريد رقم %d"
    quick_narration: str = "Collection - %s"
    duplicate_message: str = "Duplicate policy number"

    # Source of a receipt's agent: the latest credit note overall, or only the receipt's own credit notes.
    receipt_agent: Literal["latest", "own"] = "latest"

    @property
    def commission_codes(self) -> list[int]:
        return [commission_type.code for commission_type in self.commission_types]

    @property
    def expense_accounts(self) -> list[int]:
        return [
            commission_type.debit_account for commission_type in self.commission_types
        ]


DEFAULTS = PostingConfig()
