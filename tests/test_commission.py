"""Test commission quotes against hand-calculated values. Policy ``Pn`` uses the rules of cost centre ``n``."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from premium_ledger.operators.quotes import calculate_commissions
from tests.support.books import AGENT, COVER_START, Books

AGES = (0, 40, 50, 59, 60, 73, 90, 91)


@pytest.fixture(scope="module")
def quote(spark, tmp_path_factory):
    books = Books(spark, tmp_path_factory.mktemp("books"))
    for policy_id in (1, 3, 4, 5, 8):
        books.policy(policy_id)
    books.policy(2, effective_date=datetime(2026, 1, 1, 12))
    books.policy(6, installments=2)
    books.policy(7, net_premium=None)
    books.policy(9, policy_number="P1", net_premium=5)
    for cost_centre_id in (1, 4, 4, 5, 6, 7, 9):
        books.rule(cost_centre_id)
    books.rule(2, band=(-5, 100))
    books.rule(3, band=(0, 45), percentage="7.5", agent_id=AGENT)
    books.rule(3, band=(31, 60), percentage="2.5")
    books.rule(3, band=(0, 60), percentage="1", comm_type=2)
    books.rule(3, band=(0, 60), percentage="9", agent_id=AGENT + 1)
    books.rule(5, band=(70, 100), percentage="0.5")
    books.rule(8, is_taxable=None)
    books.rule(8, comm_type=3)
    for policy_number in (
        *(f"P{policy_id}" for policy_id in range(1, 9)),
        "P1",
        "unknown",
        None,
    ):
        for age in AGES:
            books.add(
                "desk_requests",
                policy_number=policy_number,
                payment_date=_date_at_age(age),
            )
    tables = books.tables()
    rows = calculate_commissions(tables["desk_requests"], tables).collect()

    def get_quote(policy_number: str, age: int, *columns: str) -> list:
        matches = (
            row
            for row in rows
            if (row.policy_number, row.payment_date)
            == (policy_number, _date_at_age(age))
        )
        return sorted(tuple(row[column] for column in columns) for row in matches)

    return get_quote


def _date_at_age(age: int) -> date:
    return COVER_START.date() + timedelta(days=age)


def test_commission_is_percentage_of_premium_plus_tax(quote):
    assert quote("P1", 73, "days", "amount", "amount_with_tax") == [
        (73, 35, Decimal("42.35"))
    ]


@pytest.mark.parametrize(
    "age, earns", [(59, False), (60, True), (90, True), (91, False)]
)
def test_band_bounds_are_inclusive(quote, age, earns):
    assert bool(quote("P1", age, "amount")) is earns


def test_policy_age_rounds_down_to_whole_days(quote):
    assert quote("P2", 73, "days") == [(72,)]
    assert quote("P2", 0, "days") == [(-1,)]


def test_agent_rule_overrides_default_only_for_its_type_and_band(quote):
    assert quote("P3", 40, "comm_type", "amount") == [(2, 10), (6, 75)]
    assert quote("P3", 50, "comm_type", "amount") == [(2, 10), (6, 25)]


def test_duplicate_rules_apply_once_but_overlapping_rules_both_apply(quote):
    assert quote("P4", 73, "amount") == [(35,)]
    assert quote("P5", 73, "amount") == [(5,), (35,)]


def test_each_installment_earns_commission_on_full_premium(quote):
    assert quote("P6", 73, "voucher_id", "amount") == [(61, 35), (62, 35)]


def test_null_premium_returns_null_amounts(quote):
    assert quote("P7", 73, "amount", "amount_with_tax") == [(None, None)]


def test_non_taxable_rules_add_no_tax_and_unknown_types_are_ignored(quote):
    assert quote("P8", 73, "comm_type", "tax_per", "amount_with_tax") == [(6, 0, 35)]


def test_unknown_policy_returns_no_quote(quote):
    assert quote("unknown", 73, "amount") == []
