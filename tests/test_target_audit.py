"""Tests for the target constraint audit, with manually computed expected violations."""

from collections import Counter

import pytest

from onefold.model import LINES
from onefold.operators.checks import ChecksFailedError
from onefold.plans.target_audit import audit_target
from onefold.queries.loading import target_constraint_audit
from tests.support import OLD_TIMESTAMP, write_input_tables

MASTER_DEFAULTS = {"status": "ACTIVO", "source_ids": [1], "updated_at": OLD_TIMESTAMP}
INVOICE_DEFAULTS = {
    "customer_id": 1,
    "customer_key": 1,
    "status": "PAGADA",
    "subtotal": 0,
    "tax": 0,
    "total": 0,
}
LINE_DEFAULTS = dict.fromkeys(
    ("invoice_id", "invoice_key", "product_id", "product_key", *LINES.amounts), 1
)


def make_numbered_records(entity, defaults, *overrides):
    return [
        {
            f"{entity}_id": record_id,
            f"{entity}_key": record_id,
            "updated_at": OLD_TIMESTAMP,
        }
        | defaults
        | override
        for record_id, override in enumerate(overrides, 1)
    ]


def test_audit_counts_every_violation_type(spark, tmp_path):
    customers = [
        {"doc_no": "", "email": "a@x"},
        {"doc_no": "", "email": "A@x"},
        {"city": "é" * 100, "status": None},
    ]
    customers += [
        {"city": "x" * 101, "status": "activo"},
        {"customer_key": 1, "doc_no": ""},
    ]
    invoices = [{"invoice_no": "F"}, {"invoice_no": "F ", "customer_key": 5}]
    invoices += [{"status": "ACTIVO", "customer_key": None}]
    folder = write_input_tables(
        tmp_path,
        dst_customers=make_numbered_records("customer", MASTER_DEFAULTS, *customers),
        dst_products=make_numbered_records(
            "product",
            MASTER_DEFAULTS,
            {"product_code": "A", "price": 0},
            {"price": "-0.01"},
        ),
        dst_invoices=make_numbered_records("invoice", INVOICE_DEFAULTS, *invoices),
        dst_lines=make_numbered_records(
            "line",
            LINE_DEFAULTS,
            {"quantity": "0.01"},
            *[{"quantity": 0, "product_key": 9}] * 2,
        ),
    )
    paths_before = sorted(tmp_path.rglob("*"))

    audit = audit_target(spark, folder)

    assert sorted(audit.results.filter("violations > 0").collect()) == [
        ("clientes", "city", "width", 2, 1, 4),
        ("clientes", "customer_key", "unique", 5, 2, 1),
        ("clientes", "doc_no", "unique", 3, 3, 1),
        ("clientes", "status", "allowed", 4, 1, 4),
        ("clientes", "status", "not_null", 5, 1, 3),
        ("detalles", "product_key", "reference", 3, 2, 2),
        ("detalles", "quantity", "range", 3, 2, 2),
        ("facturas", "customer_key", "not_null", 3, 1, 3),
        ("facturas", "customer_key", "reference", 2, 1, 2),
        ("facturas", "invoice_no", "not_null", 3, 1, 3),
        ("facturas", "status", "allowed", 3, 1, 3),
        ("productos", "price", "range", 2, 1, 2),
        ("productos", "product_code", "not_null", 2, 1, 2),
    ]
    assert sorted(tmp_path.rglob("*")) == paths_before and len(audit.broken) == 13
    with pytest.raises(ChecksFailedError, match="clientes.doc_no unique"):
        audit.require()


def test_empty_target_satisfies_all_constraints(spark, tmp_path):
    results = target_constraint_audit(spark, write_input_tables(tmp_path)).collect()
    expected_rule_counts = {
        "not_null": 36,
        "unique": 12,
        "width": 11,
        "allowed": 3,
        "range": 8,
        "reference": 3,
    }
    assert Counter(row.rule for row in results) == expected_rule_counts
    assert {(row.rows_checked, row.violations, row.first_id) for row in results} == {
        (0, 0, None)
    }
