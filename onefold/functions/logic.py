"""Helpers for combining conditions and other column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum_columns(when(condition, 1).otherwise(0) for condition in conditions)


def first_matching_case(
    cases: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first true condition, or ``default`` if there is none."""
    return coalesce(
        *(when(condition, name) for name, condition in cases.items()), lit(default)
    )


def map_value(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the value in a small constant mapping; return null if it is not found."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), value
    )
