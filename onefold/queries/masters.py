"""Queries for master records and the transaction history remapped to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.model import CUSTOMER_FEED, CUSTOMERS, INVOICES, LINES, PRODUCTS
from onefold.operators import distances
from onefold.operators.changes import apply_customer_feed
from onefold.operators.cleansing import clean
from onefold.operators.frames import stringify_source_ids
from onefold.operators.survivorship import resolve_duplicates
from onefold.queries.inputs import (
    resolve_customers_and_products,
    read_cleaned,
    raw,
    read_repointed_invoices,
    read_resolved,
)
from onefold.reports import merges
from onefold.session import run_in_parallel
from onefold.sources.tables import read_table


def customer_survivor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer with its survivor and its completeness rank within the group."""
    return read_resolved(spark, data_dir, CUSTOMERS).ranked_members()


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per customer group, filling the survivor's missing values from its duplicates."""
    return stringify_source_ids(read_resolved(spark, data_dir, CUSTOMERS).masters())


def golden_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per product code."""
    return stringify_source_ids(read_resolved(spark, data_dir, PRODUCTS).masters())


def remap_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoices, each remapped to its surviving customer."""
    return read_repointed_invoices(spark, data_dir)


def remap_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines, each remapped to its surviving product."""
    return read_resolved(spark, data_dir, PRODUCTS).repoint(
        clean(LINES, raw(spark, data_dir, LINES)), LINES.id
    )


def golden_field_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source record and the number of distinct values for each field of a merged customer."""
    return merges.trace_field_provenance(read_resolved(spark, data_dir, CUSTOMERS))


def group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups that likely contain different people, with their invoice totals."""
    return merges.find_group_conflicts(
        read_resolved(spark, data_dir, CUSTOMERS), raw(spark, data_dir, INVOICES)
    )


def merge_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each merge with the shortest path of shared keys from the duplicate customer to its survivor."""
    return distances.compute_merge_distances(
        read_resolved(spark, data_dir, CUSTOMERS).merged_members()
    )


def master_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each master customer's invoices across all of its source ids."""
    return merges.summarize_customer_history(
        read_resolved(spark, data_dir, CUSTOMERS),
        read_cleaned(spark, data_dir, INVOICES),
    )


def master_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct buyer counts per master product after deduplicating customers and products."""
    customers, products = resolve_customers_and_products(spark, data_dir).values()
    invoices = customers.repoint(raw(spark, data_dir, INVOICES), INVOICES.id)
    return merges.summarize_product_revenue(
        products, invoices, products.repoint(raw(spark, data_dir, LINES), LINES.id)
    )


def double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double-billed invoices after deduplicating customers."""
    return merges.find_double_billing(read_repointed_invoices(spark, data_dir))


def survivor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose master changes after applying the feed, with the number of invoices to remap."""
    customers = raw(spark, data_dir, CUSTOMERS)
    feed = read_table(spark, data_dir, CUSTOMER_FEED)
    before, after = run_in_parallel(
        spark,
        lambda: resolve_duplicates(CUSTOMERS, customers),
        lambda: resolve_duplicates(CUSTOMERS, apply_customer_feed(customers, feed)),
    )
    return merges.find_survivor_changes(before, after, raw(spark, data_dir, INVOICES))
