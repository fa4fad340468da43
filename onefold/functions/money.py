"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from onefold.functions.logic import any_of
from onefold.model import MONEY_SUM, Entity

# Amounts are considered equal if they differ by at most one cent.
TOLERANCE = Decimal("0.01")


def amounts_differ(left: Column, right: Column) -> Column:
    return F.abs(left - right) > TOLERANCE


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_SUM``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_SUM)


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum, or 0 for empty input."""
    return amount_or_zero(F.sum(amount))


def invalid_amount_conditions(entity: Entity) -> dict[str, str]:
    """Map each column to a SQL predicate for invalid values: a negative amount or a quantity below 1."""
    quantity_condition = (
        {"quantity": "quantity < 1"} if "quantity" in entity.raw else {}
    )
    return quantity_condition | {column: f"{column} < 0" for column in entity.amounts}


def has_invalid_amount(entity: Entity) -> Column:
    """Return true for rows matching any of the ``invalid_amount_conditions``."""
    return any_of(map(expr, invalid_amount_conditions(entity).values()))
