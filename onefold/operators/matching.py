"""Group cleaned records that refer to the same customer or product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    length,
    lit,
    upper,
    when,
)

from onefold.functions.contacts import MIN_FULL_PHONE_DIGITS
from onefold.operators.components import find_components_by_keys
from onefold.operators.frames import melt, alias_columns
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage

CONTACT_FIELDS = ["doc_no", "email", "phone"]
# Match key types, in descending order of priority.
KEY_TYPES = ("doc", "email", "phone")
MATCH_KEY_COLUMNS = ["key_type", "key_value"]


def match_key_columns(
    doc_no: Column, email: Column, phone: Column
) -> dict[str, Column]:
    """Map each key type to its expression over cleaned contact fields. Truncated phone numbers yield null."""
    return dict(
        zip(
            KEY_TYPES,
            (doc_no, email, when(length(phone) >= MIN_FULL_PHONE_DIGITS, phone)),
        )
    )


def extract_match_keys(customers: DataFrame, *id_columns: str) -> DataFrame:
    """Return ``(*id_columns, key_type, key_value)`` for each match key of the cleaned customers."""
    return melt(
        customers,
        list(id_columns),
        match_key_columns(*map(col, CONTACT_FIELDS)),
        *MATCH_KEY_COLUMNS,
    )


def product_key_columns() -> dict[str, Column]:
    """Return the only match key of a cleaned product: its uppercased code."""
    return {"code": upper("product_code")}


def extract_product_keys(products: DataFrame, *id_columns: str) -> DataFrame:
    """Return ``(*id_columns, key_type, key_value)`` for each match key of the cleaned products."""
    return melt(products, list(id_columns), product_key_columns(), *MATCH_KEY_COLUMNS)


def key_priority() -> Column:
    """Return the position of ``key_type`` in ``KEY_TYPES``; a lower value means a higher priority."""
    return array_position(lit(list(KEY_TYPES)), col("key_type"))


def find_shared_keys(customers: DataFrame) -> DataFrame:
    """Return the match keys shared by more than one customer."""
    return (
        extract_match_keys(customers, "customer_id")
        .groupBy(*MATCH_KEY_COLUMNS)
        .agg(
            count("*").alias("customers"),
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("customers > 1")
    )


def customer_components(customers: DataFrame) -> DataFrame:
    """Return ``(customer_id, component)`` for customers linked to others, directly or transitively, by match keys."""
    return find_components_by_keys(
        extract_match_keys(customers, "customer_id"), "customer_id", MATCH_KEY_COLUMNS
    )


def product_components(products: DataFrame) -> DataFrame:
    """Return ``(product_id, component)`` for products with a code. A single key needs no graph traversal."""
    return extract_product_keys(products, "product_id").selectExpr(
        "product_id", "key_value AS component"
    )


def add_group_stats(
    members: DataFrame, id_column: str, **aggregates: Column
) -> DataFrame:
    """Replace ``component`` with ``group_id`` (the lowest id), ``group_size`` and any extra aggregates.

    Singleton groups are dropped. The stats are aggregated and joined back because a window
    function would process an entire group in one task.
    """
    aggregates = {"group_id": F.min(id_column), "group_size": count("*"), **aggregates}
    groups = (
        members.groupBy("component")
        .agg(*alias_columns(aggregates))
        .filter("group_size > 1")
    )
    return lookup_join(members, groups, ["component"], "inner", by=id_column).drop(
        "component"
    )


def assign_groups(
    records: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add ``group_id`` and ``group_size`` to all records; a record without a component is a singleton group."""
    return records.join(
        add_group_stats(components, id_column), id_column, "left"
    ).withColumns(
        {
            "group_id": coalesce("group_id", id_column),
            "group_size": coalesce("group_size", lit(1)),
        }
    )


def customer_groups(customers: DataFrame) -> DataFrame:
    """Return ``(customer_id, group_id, group_size)`` for every cleaned customer."""
    return assign_groups(
        customers.select("customer_id"), customer_components(customers), "customer_id"
    )


def group_customers_with_key_limit(
    customers: DataFrame, max_key_frequency: int
) -> DataFrame:
    """Like ``customer_groups``, but ignore keys shared by more than ``max_key_frequency`` customers.

    Such keys are assumed to be placeholder values; ``ignored_keys`` counts them for each customer.
    """
    frequent_keys = (
        find_shared_keys(customers)
        .filter(col("customers") > max_key_frequency)
        .select(*MATCH_KEY_COLUMNS)
    )
    frequent_keys = stage(frequent_keys, "crowded-keys")
    keys = extract_match_keys(customers, "customer_id")
    valid_keys = lookup_join(
        keys, frequent_keys, MATCH_KEY_COLUMNS, "left_anti", by="customer_id"
    )
    ignored_counts = (
        lookup_join(
            keys, frequent_keys, MATCH_KEY_COLUMNS, "left_semi", by="customer_id"
        )
        .groupBy("customer_id")
        .agg(count("*").cast("int").alias("ignored_keys"))
    )
    components = find_components_by_keys(valid_keys, "customer_id", MATCH_KEY_COLUMNS)
    groups = assign_groups(customers.select("customer_id"), components, "customer_id")
    return groups.join(ignored_counts, "customer_id", "left").fillna(
        {"ignored_keys": 0}
    )
