"""Reporting and profiling queries over the current source and target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.model import CUSTOMERS, INVOICES, LOAD_LOG
from onefold.operators.checks import compute_foreign_key_stats
from onefold.operators.matching import CONTACT_FIELDS
from onefold.plans.health import write_health_report
from onefold.queries.inputs import read_cleaned, raw, read_resolved
from onefold.reports import profiling, source, target
from onefold.sources.scratch import new_scratch_folder
from onefold.sources.store import TableStore
from onefold.sources.tables import read_source, read_table, read_target


def source_validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the source health report and return its summary metrics."""
    return write_health_report(
        TableStore(spark, data_dir), output_dir or new_scratch_folder(spark, "reports")
    )


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source control totals: row counts, sales totals and failed loads."""
    return source.summary(
        read_source(spark, data_dir), read_table(spark, data_dir, LOAD_LOG)
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan rows and unreferenced parents for the source's three foreign keys."""
    return compute_foreign_key_stats(read_source(spark, data_dir))


def invoices_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each source invoice to its customer's raw identity and contact fields."""
    return source.invoices_with_customer(
        raw(spark, data_dir, INVOICES), raw(spark, data_dir, CUSTOMERS)
    )


def inconsistent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose raw email, phone, document number or dates are not in the expected format."""
    return source.inconsistent_customers(raw(spark, data_dir, CUSTOMERS))


def customer_drilldown(
    spark: SparkSession, data_dir: str, chosen: DataFrame | None = None
) -> DataFrame:
    """Return all invoices for the ``chosen`` customer ids (default: the three lowest), in invoice order."""
    customers = raw(spark, data_dir, CUSTOMERS)
    chosen = source.oldest_customers(customers) if chosen is None else chosen
    return source.drilldown(raw(spark, data_dir, INVOICES), customers, chosen)


def latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest successful loads and the ten latest failed loads."""
    return source.latest_loads(read_table(spark, data_dir, LOAD_LOG))


def source_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and invoice totals between source and target."""
    return target.comparison(read_source(spark, data_dir), read_target(spark, data_dir))


def table_previews(
    spark: SparkSession, data_dir: str, rows_per_table: int = 100
) -> DataFrame:
    """Return the first rows of each source and target table for display in a dashboard."""
    return target.previews(
        read_source(spark, data_dir), read_target(spark, data_dir), rows_per_table
    )


def uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate document numbers and emails after cleaning, after merging, and in the target."""
    customers = read_resolved(spark, data_dir, CUSTOMERS)
    target_customers = read_table(spark, data_dir, CUSTOMERS.target)
    return target.uniqueness(
        {
            "cleaned": customers.records,
            "golden": customers.masters(),
            "target": target_customers,
        }
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct document numbers, emails and phones per city to gauge the extent of duplication."""
    return profiling.key_cardinality(
        read_cleaned(spark, data_dir, CUSTOMERS, [*CONTACT_FIELDS, "city"])
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly quantiles of invoice totals in source and target."""
    target_invoices = read_table(spark, data_dir, INVOICES.target)
    return profiling.monthly_quantiles(
        {"source": read_cleaned(spark, data_dir, INVOICES), "target": target_invoices}
    )


def frequent_contact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency contact values that are likely placeholders and could cause false merges."""
    return profiling.frequent_values(
        read_cleaned(spark, data_dir, CUSTOMERS, CONTACT_FIELDS)
    )
