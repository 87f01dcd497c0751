"""Exact decimal arithmetic. Amounts are stored with five decimal places and rounded half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from premium_ledger.schemas import FRACTION, TOTAL_AMOUNT

DECIMAL_PLACES = 5


def round_money(amount: Column | str) -> Column:
    return F.round(amount, DECIMAL_PLACES).cast(TOTAL_AMOUNT)


def to_local_currency(amount: str, rate: str) -> Column:
    """Convert an amount to local currency at the given exchange rate."""
    return round_money(F.col(amount) * F.col(rate))


def percent_to_fraction(percentage: str) -> Column:
    """Convert a percentage to a fraction (3.5 to 0.035). Multiplies because division would lose precision."""
    return (F.col(percentage) * F.lit(Decimal("0.01"))).cast(FRACTION)


def cast_to_total_type(*amounts: str) -> list[Column]:
    """Cast amount columns to the wider decimal type used for totals."""
    return [F.col(amount).cast(TOTAL_AMOUNT) for amount in amounts]


def coalesce_to_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_AMOUNT``."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_AMOUNT)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return coalesce_to_zero(F.sum(amount if where is None else F.when(where, amount)))


def sum_amounts(amounts: Column | str) -> Column:
    """Sum an array of amounts, treating null elements and a null array as 0."""
    array_sum = F.aggregate(
        amounts,
        F.lit(0).cast(TOTAL_AMOUNT),
        lambda acc, amount: (acc + coalesce_to_zero(amount)).cast(TOTAL_AMOUNT),
    )
    return coalesce_to_zero(array_sum)
