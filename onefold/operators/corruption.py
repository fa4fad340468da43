"""Test data generation: inject realistic data entry errors to test cleansing and matching at any scale.

Defects are assigned solely by the divisibility of the record id, so the output is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    substring,
    upper,
    when,
)

from onefold.functions.contacts import clean_email, digits
from onefold.functions.logic import count_true
from onefold.model import CUSTOMERS, MONEY_SUM, PRODUCTS, Entity
from onefold.operators.cleansing import CLEANSING_RULES
from onefold.operators.frames import alias_columns, union_all
from onefold.operators.joins import lookup_join
from onefold.operators.matching import CONTACT_FIELDS, match_key_columns
from onefold.operators.numbering import add_row_number

VAT_RATE = Decimal("0.15")

Defect = Callable[[Column], Column]


def _replace_with(replacement: str | None) -> Defect:
    return lambda value: when(value.isNotNull(), lit(replacement).cast("string"))


def _pad_and_recase(case_fn: Defect, padding: int) -> Defect:
    return lambda value: concat(lit(" " * padding), case_fn(value), lit(" " * padding))


def _punctuate(layout: str) -> Defect:
    """Format a value with ``layout``, where ``$1``, ``$2`` and ``$3`` are characters 1-3, 4-6 and the rest."""
    return lambda value: regexp_replace(value, r"(?s)\A(.{0,3})(.{0,3})(.*)", layout)


# Defects per raw field, keyed by the id divisor that triggers them. The first match takes precedence.
DEFECTS: dict[Entity, dict[str, dict[int, Defect]]] = {
    CUSTOMERS: {
        "doc_no": {200: _replace_with(None), 19: _punctuate(" $1-$2-$3 ")},
        "first_name": {10: _pad_and_recase(upper, 2)},
        "last_name": {10: _pad_and_recase(upper, 1)},
        "email": {
            37: lambda value: replace(value, lit("@")),
            17: _pad_and_recase(upper, 2),
        },
        "phone": {
            29: lambda value: substring(value, 1, 6),
            13: _punctuate("($1) $2-$3"),
        },
        "city": {12: _pad_and_recase(upper, 1)},
        "birth_text": {
            41: _replace_with("31/02/1990"),
            9: lambda value: array_join(reverse(split(value, "-")), "/"),
        },
        "registered_text": {47: _replace_with("sin fecha")},
        "status_text": {7: lambda value: substring(value, 1, 1)},
    },
    PRODUCTS: {
        "product_code": {1: _pad_and_recase(lower, 1)},
        "product_name": {1: upper},
    },
}
# Formatting changes applied to duplicate records. All of them preserve the match keys.
FORMAT_VARIATIONS: dict[Entity, dict[str, Defect]] = {
    CUSTOMERS: {
        "doc_no": _punctuate(" $1-$2-$3 "),
        **dict.fromkeys(
            ("first_name", "last_name", "email"), _pad_and_recase(upper, 1)
        ),
        "phone": _punctuate("$1 $2 $3"),
        "city": lower,
        "status_text": lambda _: lit("1"),
    },
    PRODUCTS: {
        "product_code": _pad_and_recase(lower, 1),
        "product_name": upper,
        "status_text": lambda _: lit("A"),
    },
}


def build_corruption_exprs(entity: Entity) -> dict[str, Column]:
    """Return an expression per raw field that derives it from the clean record and applies its ``DEFECTS``."""
    exprs = {}
    for field in entity.clean:
        raw_field = (
            CLEANSING_RULES[entity][field][0]
            if field in CLEANSING_RULES[entity]
            else field
        )
        value = corrupted = col(field).cast(entity.raw[raw_field])
        for divisor, defect in reversed(
            DEFECTS.get(entity, {}).get(raw_field, {}).items()
        ):
            corrupted = when(col(entity.id) % divisor == 0, defect(value)).otherwise(
                corrupted
            )
        exprs[raw_field] = corrupted
    return exprs


def corrupt_records(entity: Entity, clean_df: DataFrame) -> DataFrame:
    """Convert clean records to source rows with injected defects."""
    return clean_df.select(entity.id, *alias_columns(build_corruption_exprs(entity)))


def to_source_rows(entity: Entity, target_df: DataFrame) -> DataFrame:
    """Convert target records to the source schema without injecting defects."""
    fields = (
        col(field).try_cast(dtype).alias(raw)
        for field, (raw, dtype) in zip(entity.clean, entity.raw.items())
    )
    return target_df.select(entity.id, *fields)


def generate_reformatted_duplicates(
    entity: Entity, source_df: DataFrame, *child_dfs: DataFrame
) -> DataFrame:
    """Return a duplicate of every source row, with ``FORMAT_VARIATIONS`` applied and its ``original_id``.

    New ids start after the highest id present in ``source_df`` or referenced by ``child_dfs``.
    """
    max_id = (
        union_all(df.select(entity.id) for df in (source_df, *child_dfs))
        .agg(F.max(entity.id))
        .first()[0]
        or 0
    )
    duplicates_df = source_df.withColumns(
        {
            field: reformat(col(field))
            for field, reformat in FORMAT_VARIATIONS[entity].items()
        }
    )
    return add_row_number(
        duplicates_df.withColumnRenamed(entity.id, "original_id"),
        ["original_id"],
        entity.id,
        max(max_id, 0),
    )


def repoint_children_to_duplicates(
    child: Entity, child_df: DataFrame, parent: Entity, duplicates_df: DataFrame
) -> DataFrame:
    """Point the foreign key of child rows with odd ids to their parent's duplicate, if one exists."""
    id_mapping_df = duplicates_df.selectExpr(
        f"original_id AS {parent.id}", f"{parent.id} AS copy_id"
    )
    foreign_key = coalesce(when(col(child.id) % 2 != 0, col("copy_id")), parent.id)
    return (
        lookup_join(child_df, id_mapping_df, [parent.id], by=child.id)
        .withColumn(parent.id, foreign_key)
        .drop("copy_id")
    )


def recompute_sales_totals(
    invoices: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Recompute invoice and line totals so that they satisfy every amount rule.

    Totals use the wider ``MONEY_SUM`` type, since valid quantities and prices can overflow the amount type when multiplied.
    """
    lines = lines.withColumn(
        "line_total", expr("quantity * unit_price - discount").cast(MONEY_SUM)
    )
    line_sums_df = lines.groupBy("invoice_id").agg(
        F.sum("line_total").alias("line_sum")
    )
    subtotal = coalesce("line_sum", lit(0))
    tax = (subtotal * VAT_RATE).cast(MONEY_SUM)
    amounts = {
        "subtotal": subtotal,
        "tax": tax,
        "total": (subtotal + tax).cast(MONEY_SUM),
    }
    return (
        invoices.join(line_sums_df, "invoice_id", "left")
        .withColumns(amounts)
        .drop("line_sum"),
        lines,
    )


def evaluate_match_robustness(customers: DataFrame) -> DataFrame:
    """Return each clean customer's corrupted contact fields and the number of match keys that still match."""

    def build_match_keys(doc_no: Column, email: Column, phone: Column) -> list[Column]:
        return list(
            match_key_columns(
                digits(doc_no), clean_email(email), digits(phone)
            ).values()
        )

    corruption_exprs = build_corruption_exprs(CUSTOMERS)
    dirty_cols = [f"dirty_{field}" for field in CONTACT_FIELDS]
    combined_df = customers.withColumns(
        {
            name: corruption_exprs[field]
            for name, field in zip(dirty_cols, CONTACT_FIELDS)
        }
    )
    key_pairs = zip(
        build_match_keys(*map(col, CONTACT_FIELDS)),
        build_match_keys(*map(col, dirty_cols)),
    )
    shared_key_count = count_true(
        clean_key == dirty_key for clean_key, dirty_key in key_pairs
    )
    return combined_df.select(
        "customer_id", *dirty_cols, shared_key_count.alias("shared_keys")
    ).withColumn("found", col("shared_keys") > 0)
