"""Small test tables covering edge cases. All people, contact details and malformed values are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from onefold.model import CUSTOMERS, ENTITIES, INVOICES, LINES, PRODUCTS, Entity
from onefold.sources.deliveries import JSON_KEYS
from tests.support import Record, write_input_tables

BLANKS = [None, "", " ", "\t \n"]
NAMES = [
    *BLANKS,
    "ana",
    " ANA ",
    "Anna",
    "Ána",
    "Hanna",
    "de la  DE LA cruz",
    "o'neil-paz",
    "1x",
    "𐐨𐐨 y",
    "x" * 201,
]
DATES = [
    *BLANKS,
    "1990-04-07",
    "7/4/1990",
    "1990/4/07\n",
    "31/11/1990",
    "0001-01-01",
    "2999-1-1",
    "N/A",
    "90-04-07",
]
STATUSES = [*BLANKS, "a", " no\t", "0", "anulada", " Pagada ", "?"]
AMOUNTS = [
    "0.00",
    "1.00",
    "1.00",
    "1.01",
    "2.00",
    "2.02",
    "-0.05",
    "9999999999.99",
    "10000000000.00",
]
# Minimum and maximum 64-bit IDs, mixed with typical values.
IDS = [-(2**63), -7, 0, *range(1, 116), 70_000, 2**63 - 1]

# Synthetic shop data: three variants of one customer, two of one product, and no rows that violate target constraints.
BASE_TABLES = {
    "src_customers": [
        {"customer_id": 1, "doc_no": "170-000-0001", "first_name": "ana"},
        {
            "customer_id": 2,
            "doc_no": "1700000001",
            "email": "ANA@x.example ",
            "birth_text": "7/4/1990",
        },
        {"customer_id": 3, "email": "ana@x.example", "city": " Loja"},
        {"customer_id": 4, "email": "none", "birth_text": "2999-01-01"},
    ],
    "src_products": [
        {"product_id": 1, "product_code": "a-1"},
        {"product_id": 2, "product_code": "A-1", "price": 5},
    ],
    "src_invoices": [
        {
            "invoice_id": n,
            "invoice_no": f"F{n}",
            "customer_id": n,
            "subtotal": 5,
            "tax": "0.75",
            "total": "5.75",
        }
        for n in (1, 3, 4)
    ],
    "src_lines": [
        {
            "line_id": n,
            "invoice_id": n,
            "product_id": 1,
            "quantity": 1,
            "unit_price": 5,
            "discount": 0,
            "line_total": 5,
        }
        for n in (1, 3, 4)
    ],
}


def _record(entity: Entity, row_id: int, rng: random.Random) -> Record:
    def choose_contact(templates: list[str], edge_cases: list[str]) -> str | None:
        return (
            rng.choice([*BLANKS, *edge_cases, *templates, *templates])
            if rng.random() < 0.9
            else None
        )

    def fill_template(template: str | None) -> str | None:
        return template and template.format(rng.randrange(10, 45))

    def choose_parent_id() -> int:
        return rng.choice([1, 1, 1, 999, *rng.sample(IDS, 6)])

    choice = rng.choice
    fields_by_entity = {
        CUSTOMERS: {
            "doc_no": fill_template(
                choose_contact(
                    ["17000000{}", " 170-000.00{}", "CI {}"],
                    ["１２３４５", "S/D", "9" * 51],
                )
            ),
            "first_name": choice(NAMES),
            "last_name": choice(NAMES),
            "email": fill_template(
                choose_contact(
                    ["a{}@x.example", " A{} @X.example\t"],
                    ["a@b", "a@@b.c", "a@.c", "a\n@b.c"],
                )
            ),
            "phone": fill_template(
                choose_contact(
                    ["09900000{}", "(099) 000-00{}", "17000000{}"],
                    ["123", "0" * 10, "s/n"],
                )
            ),
            "address": choice(
                [
                    *BLANKS,
                    "Calle  Larga del Norte 12",
                    "calle larga del norte 13",
                    "y" * 301,
                ]
            ),
            "city": choice([*BLANKS, "Loja", "LOJA ", "Cañar"]),
            "birth_text": choice(DATES),
            "registered_text": choice(DATES),
            "status_text": choice(STATUSES),
        },
        PRODUCTS: {
            "product_code": fill_template(
                choice([*BLANKS, "ñ-{}", " Ñ-{} ", "Ñ-{}", "n {}", "c" * 51])
            ),
            "product_name": choice([*BLANKS, "Escoba 2 u", "JABÓN", "jabón", "7"]),
            "category": choice([*BLANKS, "Hogar", "HOGAR", "Baño"]),
            "price": choice([None, *AMOUNTS]),
            "status_text": choice(STATUSES),
        },
        INVOICES: {
            "invoice_no": fill_template(
                choice(["", " ", "F-{}", " F-{}", "f-{}", "G-{}"])
            ),
            "customer_id": choose_parent_id(),
            "issued_text": choice(DATES),
            "status_text": choice(STATUSES),
            **{column: choice(AMOUNTS) for column in INVOICES.amounts},
        },
        LINES: {
            "invoice_id": choose_parent_id(),
            "product_id": choose_parent_id(),
            "quantity": choice([1, 1, 1, 2, 0, -1, 1000]),
            **{column: choice(AMOUNTS) for column in LINES.amounts},
        },
    }
    return {entity.id: row_id, **fields_by_entity[entity]}


def _make_target_row(
    entity: Entity, row_id: int, surrogate_key: int, rng: random.Random
) -> Record:
    row = {
        column: value
        for column, value in _record(entity, row_id, rng).items()
        if column in entity.target.types
    }
    row |= {column: "1.00" for column in entity.amounts}
    row |= {parent.key: rng.randrange(45) for parent in entity.parents}
    row |= {
        column: f"{'Ñ' if entity.merged else 'F'}-{rng.randrange(10, 45)}"
        for column in entity.required[:1]
    }
    extra_fields = {
        "status": "ACTIVO",
        "quantity": "1.50",
        "source_ids": rng.choice(
            [[], [row_id], [row_id, None], [row_id, 5, 5], [6, row_id]]
        ),
        "issued_date": rng.choice([None, date(1990, 4, 7)]),
    }
    row |= {
        column: value
        for column, value in extra_fields.items()
        if column in entity.target.types
    }
    return row | {entity.key: surrogate_key, "updated_at": datetime(2023, 9, 1)}


def payload(**rows: list[Record]) -> str:
    """Serialize rows, keyed by plural entity name, into a JSON delivery payload."""
    records_by_label = {
        entity.label: [
            {JSON_KEYS[entity][column]: value for column, value in row.items()}
            for row in rows[entity.plural]
        ]
        for entity in ENTITIES
        if entity.plural in rows
    }
    return json.dumps(records_by_label)


def _file(batch_id: int, rng: random.Random) -> Record:
    ids = [1, 2, *range(200, 212)]
    rows = {}
    for entity in ENTITIES:
        records = [
            _record(entity, rng.choice(ids), rng)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        valid_amounts = {
            column: "1.00" for column in entity.amounts if rng.random() < 0.9
        }
        rows[entity.plural] = [
            row
            | valid_amounts
            | {parent.id: rng.choice(ids) for parent in entity.parents}
            for row in records
        ]
    payload_json = rng.choice([None, payload(**rows)[:-1], *[payload(**rows)] * 20])
    return {
        "batch_id": batch_id,
        "is_full": rng.random() < 0.1,
        "payload": payload_json,
    }


def write_edge_case_tables(directory: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        entity.source.name: [_record(entity, row_id, rng) for row_id in IDS]
        for entity in ENTITIES
    }
    for entity in ENTITIES:
        existing_ids = [998, *rng.sample(IDS, 40)]
        tables[entity.target.name] = [
            _make_target_row(entity, row_id, key, rng)
            for key, row_id in enumerate(existing_ids)
        ]
    # These timestamps span New York's daylight saving time transition, when clocks skip from 02:00 to 03:00.
    dst_timestamps = [
        datetime(2026, 3, 8) + timedelta(minutes=30 * step) for step in range(9)
    ]
    change_feed = [
        _record(CUSTOMERS, rng.choice([1, 1, 300, 301, *IDS[:30]]), rng)
        | {"change_id": change_id, "changed_at": rng.choice(dst_timestamps)}
        for change_id in range(60)
    ]
    reviews = [
        {
            "customer_a": rng.choice(IDS[:20]),
            "customer_b": rng.choice([999, *IDS[:20]]),
            "review_id": review_id,
        }
        | {
            "same_person": rng.choice([True, False, None]),
            "reviewed_at": rng.choice(dst_timestamps),
        }
        for review_id in range(150)
    ]
    loads = [
        {
            "load_id": load_id,
            "started_at": rng.choice(dst_timestamps),
            "status": rng.choice(["EXITOSO", "FALLIDO", "?"]),
        }
        for load_id in range(25)
    ]
    return write_input_tables(
        directory,
        **tables,
        batch_files=[
            _file(batch_id, rng) for batch_id in rng.sample(range(-5, 500), 120)
        ],
        customer_feed=change_feed + rng.sample(change_feed, 10),
        pair_reviews=reviews,
        load_log=loads,
    )
