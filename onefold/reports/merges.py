"""Reports on merge results: field provenance, anomalies and sales per master record."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from onefold.functions.logic import first_matching_case
from onefold.functions.money import amount_or_zero
from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join
from onefold.operators.survivorship import Resolution
from onefold.sources.scratch import stage

CANCELLED = "ANULADA"


def summarize_group_sizes(resolutions: Iterable[Resolution]) -> DataFrame:
    """Count groups, source rows and rows removed by deduplication, per entity and group size."""
    sizes = union_all(
        resolution.members().select(
            lit(resolution.entity.noun).alias("entity"), "group_size"
        )
        for resolution in resolutions
    )
    return (
        sizes.groupBy("entity", "group_size")
        .count()
        .selectExpr(
            "entity",
            "group_size",
            "count div group_size AS group_count",
            "count AS source_rows",
            "count - count div group_size AS absorbed_rows",
        )
    )


def trace_field_provenance(resolution: Resolution) -> DataFrame:
    """For each field of a merged master, return the member that supplied the value and the distinct value count."""
    id_col = resolution.entity.id
    fields = resolution.entity.clean
    stack_args = ", ".join(f"'{field}', string({field})" for field in fields)
    ranked_values = (
        resolution.merged_members()
        .selectExpr(
            "survivor_id",
            f"struct(-completeness, {id_col}) AS rank",
            f"stack({len(fields)}, {stack_args}) AS (field, value)",
        )
        .groupBy("survivor_id", "field", "value")
        .agg(F.min("rank").alias("rank"))
    )
    provenance = ranked_values.groupBy("survivor_id", "field").agg(
        F.min(when(col("value").isNotNull(), col("rank")))[id_col].alias("donor_id"),
        count("value").alias("distinct_values"),
    )
    return provenance.selectExpr(
        f"survivor_id AS {id_col}",
        "field",
        "donor_id",
        "coalesce(donor_id != survivor_id, false) AS was_filled",
        "distinct_values",
    )


def find_group_conflicts(customers: Resolution, invoices: DataFrame) -> DataFrame:
    """Find possible false merges (groups with multiple document numbers or birth dates) and their invoice totals."""
    invoice_stats = invoices.groupBy("customer_id").agg(
        count("*").alias("invoices"), F.sum("total").alias("total")
    )
    return (
        customers.merged_members()
        .join(invoice_stats, "customer_id", "left")
        .groupBy("group_id", "group_size")
        .agg(
            count_distinct("doc_no").alias("doc_count"),
            count_distinct("birth_date").alias("birth_date_count"),
            coalesce(F.sum("invoices"), lit(0)).alias("invoices"),
            amount_or_zero(F.sum("total")).alias("total"),
        )
        .filter("doc_count > 1 OR birth_date_count > 1")
    )


def summarize_customer_history(
    customers: Resolution, cleaned_invoices: DataFrame
) -> DataFrame:
    """Summarize invoices per master customer, pre-aggregating by group member before the join."""
    invoice_stats = cleaned_invoices.groupBy("customer_id").agg(
        count("*").alias("invoices"),
        F.sum("total").alias("total"),
        F.min("issued_date").alias("first_issued"),
        F.max("issued_date").alias("last_issued"),
    )
    return (
        customers.members()
        .join(invoice_stats, "customer_id", "left")
        .groupBy("survivor_id", "group_size")
        .agg(
            F.sum("invoices").alias("invoices"),
            expr(
                "sum(invoices) FILTER (WHERE customer_id != survivor_id) AS moved_invoices"
            ),
            amount_or_zero(F.sum("total")).alias("total"),
            F.min("first_issued").alias("first_issued"),
            F.max("last_issued").alias("last_issued"),
        )
        .fillna(0, ["invoices", "moved_invoices"])
        .withColumnRenamed("survivor_id", "customer_id")
    )


def summarize_product_revenue(
    products: Resolution, repointed_invoices: DataFrame, repointed_lines: DataFrame
) -> DataFrame:
    """Aggregate sales and count distinct master customers per master product."""
    invoice_customers = repointed_invoices.select("invoice_id", "customer_id")
    sales_by_customer = (
        lookup_join(repointed_lines, invoice_customers, ["invoice_id"], by="line_id")
        .groupBy("product_id", "customer_id")
        .agg(
            count("*").alias("line_count"),
            expr("count_if(product_id != source_product_id) AS moved_lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    sum_exprs = [
        F.sum(metric).alias(metric)
        for metric in ("line_count", "moved_lines", "units", "revenue")
    ]
    sales = sales_by_customer.groupBy("product_id").agg(
        *sum_exprs, count("customer_id").alias("buyers")
    )
    masters = products.masters().select("product_id")
    return (
        masters.join(sales, "product_id", "left")
        .withColumn("revenue", amount_or_zero("revenue"))
        .fillna(0)
    )


def find_double_billing(repointed_invoices: DataFrame) -> DataFrame:
    """Find groups of non-cancelled invoices with the same master customer, non-null issue date and total."""
    return (
        repointed_invoices.filter(
            col("issued_date").isNotNull() & (col("status") != CANCELLED)
        )
        .groupBy("customer_id", "issued_date", "total")
        .agg(
            count("*").alias("invoices"),
            F.min("invoice_id").alias("first_invoice_id"),
            count_distinct("invoice_no").alias("invoice_numbers"),
            count_distinct("source_customer_id").alias("source_customers"),
        )
        .filter("invoices > 1")
    )


def find_survivor_changes(
    before: Resolution, after: Resolution, invoices: DataFrame
) -> DataFrame:
    """Find customers that are new or whose survivor changed, with the kind of change and their own invoice count."""
    old_mapping = before.members().selectExpr(
        "customer_id", "survivor_id AS old_survivor_id"
    )
    new_mapping = after.members().selectExpr(
        "customer_id", "survivor_id AS new_survivor_id"
    )
    changed = new_mapping.join(old_mapping, "customer_id", "left").filter(
        "NOT old_survivor_id <=> new_survivor_id"
    )
    changed = stage(changed, "moved-customers")
    # Group customers by (old survivor, new survivor). If a group excludes the old survivor, it split
    # off. Otherwise, if it includes the new survivor, that was already a member and only the ranking changed.
    transition_keys = ["old_survivor_id", "new_survivor_id"]
    transition_flags = changed.groupBy(*transition_keys).agg(
        expr("any(customer_id = old_survivor_id) AS with_old"),
        expr("any(customer_id = new_survivor_id) AS with_new"),
    )
    change_conditions = {
        "new": col("old_survivor_id").isNull(),
        "split": ~col("with_old"),
        "reranked": col("with_new"),
    }
    invoice_counts = invoices.groupBy("customer_id").agg(count("*").alias("invoices"))
    return (
        lookup_join(changed, transition_flags, transition_keys, by="customer_id")
        .join(invoice_counts, "customer_id", "left")
        .select(
            "customer_id",
            *transition_keys,
            first_matching_case(change_conditions, "absorbed").alias("change_kind"),
            "invoices",
        )
        .fillna({"invoices": 0})
    )
