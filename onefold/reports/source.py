"""Reports on the source as it was typed, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, row_number

from onefold.functions.contacts import (
    is_mistyped_document,
    is_mistyped_email,
    is_mistyped_phone,
)
from onefold.functions.dates import parse_date
from onefold.functions.logic import any_of, first_matching_case
from onefold.functions.money import amounts_differ, amount_or_zero, sum_amounts
from onefold.functions.text import full_name
from onefold.model import INVOICES, LOAD_FAILED, LOAD_SUCCEEDED
from onefold.operators.frames import alias_columns, combine_aggregates, union_all
from onefold.operators.joins import lookup_join
from onefold.operators.numbering import add_row_number
from onefold.sources.scratch import stage
from onefold.sources.tables import EntityFrames

_INVOICE_DETAIL_COLUMNS = [
    "invoice_no",
    "issued_text",
    "status_text",
    "subtotal",
    "tax",
    "total",
]
_CUSTOMER_DETAIL_COLUMNS = ["customer_id", "doc_no", "customer_name", "email", "phone"]


def summary(source: EntityFrames, load_log: DataFrame) -> DataFrame:
    """One row of control totals: rows per table, the sums of the invoices, and failed loads."""
    counts = [
        rows.agg(F.count("*").alias(f"{entity.name}_count"))
        for entity, rows in source.items()
    ]
    sums = source[INVOICES].agg(
        *(sum_amounts(amount).alias(amount) for amount in INVOICES.amounts)
    )
    failures = load_log.agg(count_if(col("status") == LOAD_FAILED).alias("load_errors"))
    return combine_aggregates([*counts, sums, failures])


def invoices_with_customer(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Each invoice of a known customer, with that customer's identity and contacts as typed."""
    people = customers.withColumn(
        "customer_name", full_name(col("first_name"), col("last_name"))
    )
    joined = lookup_join(
        invoices,
        people.select(*_CUSTOMER_DETAIL_COLUMNS),
        ["customer_id"],
        "inner",
        by="invoice_id",
    )
    return joined.select(
        "invoice_id", *_INVOICE_DETAIL_COLUMNS, *_CUSTOMER_DETAIL_COLUMNS
    )


def drilldown(
    invoices: DataFrame, customers: DataFrame, chosen: DataFrame
) -> DataFrame:
    """``invoices_with_customer`` for the ``chosen (customer_id)``, numbered in invoice order."""
    # Once staged, the few chosen customers are known to be few, and the invoices need no shuffle to meet them.
    customers = stage(
        customers.join(chosen, "customer_id", "left_semi"), "chosen-customers"
    )
    listed = add_row_number(
        invoices_with_customer(invoices, customers), ["invoice_id"], "row_no"
    )
    return listed.select(
        "invoice_id", "row_no", *_INVOICE_DETAIL_COLUMNS, *_CUSTOMER_DETAIL_COLUMNS
    )


def oldest_customers(customers: DataFrame, count: int = 3) -> DataFrame:
    """The lowest customer ids, which the drill-down shows when nobody has chosen others."""
    return customers.select("customer_id").orderBy("customer_id").limit(count)


def inconsistent_customers(customers: DataFrame) -> DataFrame:
    """The customers with a contact or a date that is not typed the way it should be."""
    flags = {
        "bad_email": is_mistyped_email(col("email")),
        "bad_phone": is_mistyped_phone(col("phone")),
        "bad_doc": is_mistyped_document(col("doc_no")),
        "bad_birth": parse_date(col("birth_text")).isNull(),
        "bad_registered": parse_date(col("registered_text")).isNull(),
    }
    checked = [
        "customer_id",
        "doc_no",
        "email",
        "phone",
        "birth_text",
        "registered_text",
    ]
    return customers.select(*checked, *alias_columns(flags)).filter(
        any_of(map(col, flags))
    )


def unbalanced_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """The invoices that have no lines, or whose subtotal is not the sum of their lines."""
    sums = lines.groupBy("invoice_id").agg(
        F.count("*").alias("line_count"), F.sum("line_total").alias("sum")
    )
    subtotal = col("subtotal")
    line_sum = coalesce("sum", lit(0))
    problems = {
        "no_lines": col("line_count").isNull(),
        "mismatch": amounts_differ(subtotal, line_sum),
    }
    return (
        invoices.join(sums, "invoice_id", "left")
        .select(
            "invoice_id",
            first_matching_case(problems).alias("problem"),
            "subtotal",
            coalesce("line_count", lit(0)).alias("line_count"),
            amount_or_zero("sum").alias("line_sum"),
            amount_or_zero(subtotal - line_sum).alias("gap"),
        )
        .filter("problem IS NOT NULL")
    )


def latest_loads(load_log: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` latest successful loads and as many failed ones, numbered by ``recency``."""
    latest = union_all(
        load_log.filter(col("status") == status).orderBy(desc("load_id")).limit(count)
        for status in (LOAD_SUCCEEDED, LOAD_FAILED)
    )
    recency = row_number().over(Window.partitionBy("status").orderBy(desc("load_id")))
    details = [
        column for column in load_log.columns if column not in ("load_id", "status")
    ]
    return latest.select("load_id", "status", recency.alias("recency"), *details)
