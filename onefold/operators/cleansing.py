"""Standardize the four source tables. Cleansing is a projection: no rows are dropped, merged or shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from onefold.functions.contacts import clean_email, digits
from onefold.functions.dates import parse_date, says_no_date
from onefold.functions.logic import first_matching_case
from onefold.functions.text import activity_status, invoice_status, person_name, tidy
from onefold.model import CUSTOMERS, INVOICES, LINES, MONEY, PRODUCTS, Entity
from onefold.operators.frames import aggregate_rows, union_all

# Maps each cleaned field to its raw source field and cleansing function.
# Unlisted fields pass through unchanged.
CLEANSING_RULES = {
    CUSTOMERS: {
        "doc_no": ("doc_no", digits),
        "first_name": ("first_name", person_name),
        "last_name": ("last_name", person_name),
        "email": ("email", clean_email),
        "phone": ("phone", digits),
        "address": ("address", tidy),
        "city": ("city", tidy),
        "birth_date": ("birth_text", parse_date),
        "registered_date": ("registered_text", parse_date),
        "status": ("status_text", activity_status),
    },
    PRODUCTS: {
        "product_code": ("product_code", tidy),
        "product_name": ("product_name", tidy),
        "category": ("category", tidy),
        "status": ("status_text", activity_status),
    },
    INVOICES: {
        "invoice_no": ("invoice_no", tidy),
        "issued_date": ("issued_text", parse_date),
        "status": ("status_text", invoice_status),
    },
    LINES: {},
}


def build_cleansing_expr(entity: Entity, field: str) -> Column:
    """Return the expression that computes a cleaned field from a raw row."""
    if field not in CLEANSING_RULES[entity]:
        return col(field)
    raw_field, rule = CLEANSING_RULES[entity][field]
    return rule(col(raw_field)).alias(field)


def clean(
    entity: Entity,
    raw_df: DataFrame,
    fields: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the id, the cleaned ``fields`` (all by default) and the pass-through columns in ``keep``.

    For invoice lines, a missing discount column defaults to zero.
    """
    if entity is LINES and "discount" not in raw_df.columns:
        raw_df = raw_df.withColumn("discount", lit(0).cast(MONEY))
    return raw_df.select(
        entity.id,
        *(build_cleansing_expr(entity, field) for field in fields or entity.clean),
        *keep,
    )


def parse_date_fields(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Parse every free-text date and label its outcome as parsed, missing or invalid."""
    unpivot_expr = (
        "stack(2, 'birth', birth_text, 'registered', registered_text) AS (field, text)"
    )
    dates_df = union_all(
        [
            customers.selectExpr("customer_id AS source_id", unpivot_expr),
            invoices.selectExpr(
                "invoice_id AS source_id", "'issued' AS field", "issued_text AS text"
            ),
        ]
    ).withColumn("parsed", parse_date(col("text")))
    outcomes = {
        "parsed": col("parsed").isNotNull(),
        "missing": says_no_date(col("text")),
    }
    return dates_df.select(
        "field",
        "source_id",
        "parsed",
        first_matching_case(outcomes, "invalid").alias("outcome"),
    )


def summarize_cleansing_impact(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Count the raw values that were null, discarded, unchanged or rewritten for each cleaned field."""
    rules = CLEANSING_RULES[entity]
    comparison_df = raw_df.select(
        *(
            col(raw_field).alias(f"raw_{field}")
            for field, (raw_field, _) in rules.items()
        ),
        *(build_cleansing_expr(entity, field) for field in rules),
    )
    agg_exprs = (f"""
        '{field}' AS field,
        count_if(raw_{field} IS NULL) AS was_null,
        count_if(raw_{field} IS NOT NULL AND {field} IS NULL) AS discarded,
        count_if(raw_{field} = string({field})) AS unchanged,
        count_if(raw_{field} != string({field})) AS rewritten
        """ for field in rules)
    return aggregate_rows(comparison_df, agg_exprs)
