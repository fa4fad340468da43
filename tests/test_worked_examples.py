"""Tests for profiles and reports on a synthetic shop dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from onefold.queries import duplicates, quality, reporting
from tests.support import index_by, write_input_tables

PHONE = "0991234567"
CUSTOMERS = [
    {
        "customer_id": 2,
        "doc_no": "170-000-0001",
        "email": "ANA@x.example ",
        "phone": "099 123",
        "first_name": " ana",
    },
    {
        "customer_id": 3,
        "doc_no": "1700000001",
        "email": "no mail",
        "phone": PHONE,
        "last_name": "Paz",
    },
    {"customer_id": 5, "doc_no": None, "email": "ana@x.example", "phone": "099 123"},
    # A document number equal to another customer's phone number must not produce a match.
    {
        "customer_id": 8,
        "doc_no": PHONE,
        "email": "bo@x.example",
        "phone": "12",
        "first_name": "Bo",
        "last_name": "Li",
    },
    {
        "customer_id": 9,
        "doc_no": "1700000009",
        "email": "cy@x.example",
        "phone": "(099) 123-4567",
    },
]
PRODUCTS = [
    {"product_id": product_id, "product_code": code, "price": price}
    for product_id, code, price in [
        (1, "a-1", 5),
        (2, " A-1", 0),
        (3, None, 5),
        (4, " ", 5),
    ]
]
INVOICES = [
    {
        "invoice_id": invoice_id,
        "invoice_no": "F",
        "customer_id": customer_id,
        "subtotal": 10,
        "tax": 1,
        "total": total,
    }
    for invoice_id, customer_id, total in [
        (40, 2, 11),
        (10, 5, "11.01"),
        (20, 8, "11.50"),
        (30, 77, 11),
        (25, 2, 12),
    ]
]
LINES = [
    {"line_id": line_id, "invoice_id": invoice_id, "product_id": product_id}
    | {"quantity": 2, "unit_price": 5, "discount": 0, "line_total": 10}
    for line_id, invoice_id, product_id in [
        (1, 40, 1),
        (2, 30, 1),
        (3, 99, 66),
        (4, 99, 2),
    ]
]
STORED_CUSTOMERS = [
    {
        "customer_id": 2,
        "doc_no": "1",
        "email": "a@x.example",
        "source_ids": [2, 3, None],
    },
    {"customer_id": 3, "doc_no": "1", "email": "A@x.example", "source_ids": [3]},
    {"customer_id": 6, "doc_no": "1", "source_ids": [6]},
]
LOADS = [
    {"load_id": load_id, "status": "EXITOSO" if load_id % 7 else "FALLIDO"}
    for load_id in range(1, 16)
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        src_customers=CUSTOMERS,
        src_products=PRODUCTS,
        src_invoices=INVOICES,
        src_lines=LINES,
        dst_customers=STORED_CUSTOMERS,
        dst_invoices=[{"invoice_id": 40, "total": "60.00"}],
        load_log=[*LOADS, {"load_id": 16, "status": "exitoso"}],
    )


def test_error_profile(spark, shop):
    assert sorted(quality.quality_error_profile(spark, shop).collect()) == [
        ("cliente", "correo", "formato de correo invalido", 1, 3, 0.2),
        ("cliente", "documento", "documento vacio o nulo", 1, 5, 0.2),
        ("cliente", "telefono", "cantidad de digitos fuera de rango", 3, 2, 0.6),
        ("factura", "total", "total no coincide con subtotal + iva", 2, 20, 0.4),
        ("producto", "codigo_producto", "codigo de producto vacio o nulo", 2, 3, 0.5),
        ("producto", "precio", "precio en cero", 1, 2, 0.25),
    ]


def test_key_blocks(spark, shop):
    assert sorted(duplicates.customer_key_blocks(spark, shop).collect()) == [
        ("doc", "1700000001", 2, 2, 3),
        ("email", "ana@x.example", 2, 2, 5),
        ("phone", PHONE, 2, 3, 9),
    ]


def test_group_sizes(spark, shop):
    assert sorted(duplicates.group_size_profile(spark, shop).collect()) == [
        ("cliente", 1, 1, 1, 0),
        ("cliente", 4, 1, 4, 3),
        ("producto", 1, 2, 2, 0),
        ("producto", 2, 1, 2, 1),
    ]


def test_invoices_with_customer(spark, shop):
    invoices = index_by("invoice_id", reporting.invoices_with_customer(spark, shop))
    customer_names = {
        invoice_id: row["customer_name"] for invoice_id, row in invoices.items()
    }
    assert customer_names == {10: " ", 20: "Bo Li", 25: " ana ", 40: " ana "}
    assert (
        invoices[25].items()
        >= dict(
            doc_no="170-000-0001", email="ANA@x.example ", phone="099 123", total=12
        ).items()
    )


def test_referential_integrity(spark, shop):
    assert sorted(reporting.referential_integrity(spark, shop).collect()) == [
        ("invoice_customer", 5, 1, 2),
        ("line_invoice", 4, 2, 3),
        ("line_product", 4, 1, 2),
    ]


def test_drilldown(spark, shop):
    df = reporting.customer_drilldown(spark, shop).select(
        "row_no", "invoice_id", "customer_id"
    )
    assert sorted(df.collect()) == [(1, 10, 5), (2, 25, 2), (3, 40, 2)]


def test_latest_loads(spark, shop):
    rows = reporting.latest_loads(spark, shop).orderBy("status", "recency").collect()
    assert [row.load_id for row in rows] == [15, 13, 12, 11, 10, 9, 8, 6, 5, 4, 14, 7]
    assert [row.recency for row in rows] == [*range(1, 11), 1, 2]


def test_source_target_comparison(spark, shop):
    assert sorted(reporting.source_target_comparison(spark, shop).collect()) == [
        ("clientes", 5, 3, -2),
        ("detalles", 4, 0, -4),
        ("facturas", 5, 1, -4),
        ("grupos_consolidados", None, 1, None),
        ("mapeos", None, 3, None),
        ("productos", 4, 0, -4),
        ("total_facturado", Decimal("56.51"), 60, Decimal("3.49")),
    ]


def test_uniqueness(spark, shop):
    assert sorted(reporting.uniqueness_check(spark, shop).collect()) == [
        ("cleaned", "doc_no", 4, 1, 2),
        ("cleaned", "email", 4, 1, 2),
        ("golden", "doc_no", 2, 0, 0),
        ("golden", "email", 2, 0, 0),
        ("target", "doc_no", 3, 1, 3),
        ("target", "email", 2, 0, 0),
    ]
