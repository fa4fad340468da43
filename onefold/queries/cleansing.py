"""Queries that clean and standardise the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.model import CUSTOMERS, INVOICES, LINES, PRODUCTS
from onefold.operators import cleansing, corruption
from onefold.operators.frames import repartition_small_input, union_all
from onefold.operators.matching import CONTACT_FIELDS
from onefold.queries.inputs import read_cleaned, raw
from onefold.sources.tables import read_table


def clean_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert names to title case and normalise whitespace in addresses and cities."""
    return read_cleaned(
        spark, data_dir, CUSTOMERS, ["first_name", "last_name", "address", "city"]
    )


def clean_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digits from document and phone numbers, lowercase e-mails and discard malformed ones."""
    return read_cleaned(spark, data_dir, CUSTOMERS, CONTACT_FIELDS)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all customer fields in preparation for matching."""
    return read_cleaned(spark, data_dir, CUSTOMERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise product text fields and statuses, leaving prices unchanged."""
    return read_cleaned(spark, data_dir, PRODUCTS)


def clean_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise invoice numbers and statuses and parse dates, leaving amounts unchanged."""
    return read_cleaned(spark, data_dir, INVOICES)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the invoice line columns that are migrated."""
    return cleansing.clean(LINES, raw(spark, data_dir, LINES))


def parse_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw birth, registration and issue date as parsed, missing or invalid."""
    return cleansing.parse_date_fields(
        raw(spark, data_dir, CUSTOMERS), raw(spark, data_dir, INVOICES)
    )


def cleansing_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning keeps, rewrites or discards for each customer field."""
    return cleansing.summarize_cleansing_impact(
        CUSTOMERS,
        repartition_small_input(raw(spark, data_dir, CUSTOMERS), CUSTOMERS.id),
    )


def corruption_match_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each target customer would still be matched after simulated data entry errors."""
    return corruption.evaluate_match_robustness(
        read_table(spark, data_dir, CUSTOMERS.target)
    )


def rehearsal_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a dirty source with known duplicates: each target customer plus a reformatted copy."""
    originals_df = corruption.to_source_rows(
        CUSTOMERS, read_table(spark, data_dir, CUSTOMERS.target)
    )
    return union_all(
        [
            originals_df,
            corruption.generate_reformatted_duplicates(CUSTOMERS, originals_df),
        ]
    )


def rebalanced_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each invoice's subtotal, VAT and total from its line quantities and prices."""
    invoices_df, _ = corruption.recompute_sales_totals(
        raw(spark, data_dir, INVOICES), raw(spark, data_dir, LINES)
    )
    return invoices_df.select(INVOICES.id, *INVOICES.amounts)
