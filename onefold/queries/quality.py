"""Queries for data quality validation and pre-load checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from onefold.model import (
    CUSTOMER_FEED,
    CUSTOMERS,
    INVOICES,
    LINES,
    PRODUCTS,
    QUALITY_ERRORS,
)
from onefold.operators import checks, validation
from onefold.operators.changes import apply_customer_feed
from onefold.operators.frames import repartition_small_input
from onefold.operators.upsert import upsert
from onefold.plans.load import with_action_column
from onefold.plans.transform import CHILD_BY_PARENT
from onefold.queries import AS_OF
from onefold.queries.inputs import resolve_customers_and_products, raw, read_resolved
from onefold.reports.source import unbalanced_invoices
from onefold.sources.scratch import new_scratch_folder
from onefold.sources.store import TableStore
from onefold.sources.tables import read_source, read_table, write_table


def validate_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or malformed emails, phone numbers and document numbers in the raw customers."""
    return validation.contact_errors(
        repartition_small_input(raw(spark, data_dir, CUSTOMERS), CUSTOMERS.id)
    )


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that lack a code or a valid price."""
    return validation.product_errors(raw(spark, data_dir, PRODUCTS))


def validate_master_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find implausible birth and registration dates in the master customers."""
    return validation.find_date_errors(
        read_resolved(spark, data_dir, CUSTOMERS).masters(), as_of
    )


def validate_invoice_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with an inconsistent total or negative amounts."""
    return validation.invoice_errors(raw(spark, data_dir, INVOICES))


def validate_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines with an invalid quantity, a negative price or an inconsistent total."""
    return validation.line_errors(raw(spark, data_dir, LINES))


def quality_error_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write all validation errors to a single table and return it."""
    masters = read_resolved(spark, data_dir, CUSTOMERS).masters()
    errors = validation.find_all_errors(read_source(spark, data_dir), masters, as_of)
    return write_table(
        errors, output_dir or new_scratch_folder(spark, "errors"), QUALITY_ERRORS
    )


def quality_error_profile(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize violations per validation rule to show where data quality is worst."""
    source = read_source(spark, data_dir)
    errors = validation.find_all_errors(
        source, read_resolved(spark, data_dir, CUSTOMERS).masters(), as_of
    )
    return validation.summarize_errors(errors, source)


def quality_error_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the contact errors found before and after applying the customer feed; return the stored table."""
    store = TableStore(spark, output_dir or new_scratch_folder(spark, "errors"))
    initial_customers = raw(spark, data_dir, CUSTOMERS)
    for customers in (
        initial_customers,
        apply_customer_feed(
            initial_customers, read_table(spark, data_dir, CUSTOMER_FEED)
        ),
    ):
        merged = upsert(
            store.read(QUALITY_ERRORS),
            validation.contact_errors(customers),
            QUALITY_ERRORS.key,
        )
        store.replace(with_action_column(QUALITY_ERRORS), merged)
        store.commit()
    return store.read(with_action_column(QUALITY_ERRORS))


def invoice_line_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose subtotal does not reconcile with their lines."""
    return unbalanced_invoices(
        raw(spark, data_dir, INVOICES), raw(spark, data_dir, LINES)
    )


def preload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven pre-load checks, which must all be ``ok`` before a migration loads any data."""
    source = read_source(spark, data_dir)
    # The checks only read ids and totals, so there is no need to build merged master records.
    tables = {}
    for parent, resolution in resolve_customers_and_products(spark, data_dir).items():
        child = CHILD_BY_PARENT[parent]
        tables[parent] = resolution.members().filter(f"{parent.id} = survivor_id")
        tables[child] = resolution.repoint(source[child], child.id)
    return checks.run_preload_checks(source, tables).table(spark).drop("description")
