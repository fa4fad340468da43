"""Data quality rules. Violations are recorded for manual review; source rows are never dropped.

All rules for a table are evaluated in one scan. Field names and reasons are in Spanish because
consumers of the error table read and match on that wording.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from onefold.functions.contacts import clean_email, digit_count
from onefold.functions.logic import first_matching_case
from onefold.functions.money import amounts_differ
from onefold.functions.text import is_blank
from onefold.model import CUSTOMERS, INVOICES, LINES, PRODUCTS, Entity
from onefold.operators.frames import union_all
from onefold.sources.tables import EntityFrames

# Bounds for plausible values.
PHONE_DIGITS_RANGE = (7, 15)
MIN_DOCUMENT_DIGITS = 5
MAX_AGE_YEARS = 120


class Rule(NamedTuple):
    """A validation rule for one field; ``reason`` is null for rows that pass."""

    field: str
    value: Column
    reason: Column


def apply_rules(entity: Entity, df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate the rules on each row and return one error row per violation."""
    rule_results = [
        struct(
            lit(rule.field).alias("field"),
            rule.value.cast("string").alias("original_value"),
            rule.reason.alias("reason"),
        )
        for rule in rules
    ]
    return df.select(
        lit(entity.noun).alias("entity"),
        col(entity.id).alias("source_id"),
        inline(array(*rule_results)),
    ).filter("reason IS NOT NULL")


def _format_reason(template: str, *values: Column) -> Column:
    return format_string(template, *(value.cast("string") for value in values))


def build_contact_rules() -> dict[str, Rule]:
    """Build the validation rules for a raw customer's email, phone and document number."""
    email = col("email")
    phone = col("phone")
    doc = col("doc_no")
    phone_digits = digit_count(phone)
    doc_digits = digit_count(doc)
    email_reason = first_matching_case(
        {
            "correo vacio o nulo": is_blank(email),
            "formato de correo invalido": clean_email(email).isNull(),
        }
    )
    phone_reason = when(is_blank(phone), "telefono vacio o nulo").when(
        ~phone_digits.between(*PHONE_DIGITS_RANGE),
        _format_reason("cantidad de digitos fuera de rango (%s)", phone_digits),
    )
    doc_reason = when(is_blank(doc), "documento vacio o nulo").when(
        doc_digits < MIN_DOCUMENT_DIGITS,
        _format_reason("documento con muy pocos digitos (%s)", doc_digits),
    )
    return {
        "email": Rule("correo", email, email_reason),
        "phone": Rule("telefono", phone, phone_reason),
        "doc": Rule("documento", doc, doc_reason),
    }


def contact_errors(raw_customers: DataFrame) -> DataFrame:
    return apply_rules(CUSTOMERS, raw_customers, list(build_contact_rules().values()))


def product_errors(raw_products: DataFrame) -> DataFrame:
    """Return errors for missing product codes and invalid prices. The price column may be numeric or a string."""
    code = col("product_code")
    price = col("price")
    numeric_price = price.try_cast("double")
    price_checks = {
        "precio vacio o nulo": is_blank(price.cast("string")),
        "precio no es un numero valido": numeric_price.isNull(),
        "precio negativo": numeric_price < 0,
        "precio en cero": numeric_price == 0,
    }
    rules = [
        Rule(
            "codigo_producto",
            code,
            when(is_blank(code), "codigo de producto vacio o nulo"),
        ),
        Rule("precio", price, first_matching_case(price_checks)),
    ]
    return apply_rules(PRODUCTS, raw_products, rules)


def find_date_errors(master_customers: DataFrame, as_of: date) -> DataFrame:
    """Return errors for master customers whose birth or registration date is implausible on the ``as_of`` date."""
    birth_date = col("birth_date")
    registered_date = col("registered_date")
    birth_checks = {
        "fecha de nacimiento en el futuro": birth_date > as_of,
        f"edad implicita mayor a {MAX_AGE_YEARS} anios": birth_date
        < as_of - timedelta(days=365 * MAX_AGE_YEARS),
    }
    registration_checks = {
        "fecha de registro en el futuro": registered_date > as_of,
        "fecha de registro anterior a la fecha de nacimiento": registered_date
        < birth_date,
    }
    rules = [
        Rule("fecha_nacimiento", birth_date, first_matching_case(birth_checks))
    ] + [
        Rule("fecha_registro", registered_date, when(is_invalid, reason))
        for reason, is_invalid in registration_checks.items()
    ]
    return apply_rules(CUSTOMERS, master_customers, rules)


def _build_amount_rule(
    field: str, actual: Column, formula: str, expected: Column
) -> Rule:
    reason = _format_reason(
        f"{field} (%s) no coincide con {formula} (%s)", actual, expected
    )
    return Rule(field, actual, when(amounts_differ(actual, expected), reason))


def invoice_errors(invoices: DataFrame) -> DataFrame:
    subtotal, tax = col("subtotal"), col("tax")
    rules = [
        _build_amount_rule("total", col("total"), "subtotal + iva", subtotal + tax),
        Rule("subtotal", subtotal, when(subtotal < 0, "subtotal negativo")),
        Rule("iva", tax, when(tax < 0, "iva negativo")),
    ]
    return apply_rules(INVOICES, _filter_invalid_rows(invoices, rules), rules)


def line_errors(lines: DataFrame) -> DataFrame:
    quantity = col("quantity")
    price = col("unit_price")
    expected_total = quantity * price - coalesce("discount", lit(Decimal(0)))
    rules = [
        Rule(
            "cantidad", quantity, when(quantity <= 0, "cantidad debe ser mayor a cero")
        ),
        Rule("precio_unitario", price, when(price < 0, "precio unitario negativo")),
        _build_amount_rule(
            "total_linea",
            col("line_total"),
            "cantidad*precio-descuento",
            expected_total,
        ),
    ]
    return apply_rules(LINES, _filter_invalid_rows(lines, rules), rules)


def _filter_invalid_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Keep only rows that violate a rule, since checking amounts is much cheaper than casting them to strings."""
    return df.filter(coalesce(*(rule.reason for rule in rules)).isNotNull())


def find_source_errors(source: EntityFrames) -> DataFrame:
    """Return the validation errors in the four raw source tables."""
    validators = {
        CUSTOMERS: contact_errors,
        PRODUCTS: product_errors,
        INVOICES: invoice_errors,
        LINES: line_errors,
    }
    return union_all(
        validate(source[entity]) for entity, validate in validators.items()
    )


def find_all_errors(
    source: EntityFrames, master_customers: DataFrame, as_of: date
) -> DataFrame:
    """Return the source validation errors together with the date errors in the master customers."""
    return find_source_errors(source).unionByName(
        find_date_errors(master_customers, as_of)
    )


def summarize_errors(errors: DataFrame, source: EntityFrames) -> DataFrame:
    """Return the error count per rule and the error rate relative to the entity's source row count."""
    rule = regexp_replace("reason", r" \([^)]*\)", "").alias("rule")
    error_counts = errors.groupBy("entity", "field", rule).agg(
        count("*").alias("errors"), F.min("source_id").alias("first_source_id")
    )
    source_rows = union_all(
        df.select(lit(entity.noun).alias("entity")) for entity, df in source.items()
    )
    with_totals = error_counts.join(source_rows.groupBy("entity").count(), "entity")
    return with_totals.select(
        *error_counts.columns, (col("errors") / col("count")).alias("rate")
    )
