"""Pure-Python reference implementations of the order-dependent jobs, processing one row or file at a time."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from onefold.model import (
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    LINES,
    PRODUCTS,
    RELATIONS,
    Entity,
)
from onefold.sources.deliveries import JSON_KEYS
from tests.support import Record, run_reference_sql, read_parquet_records

Tables = dict[Entity, dict[int, Record]]


def read_entity_tables(data_dir: str, prefix: str) -> Tables:
    return {
        e: {
            row[e.id]: row
            for row in read_parquet_records(data_dir, f"{prefix}_{e.plural}")
        }
        for e in ENTITIES
    }


def transformed(data_dir: str) -> dict[Entity, list[Record]]:
    """Return the load's input rows, computed from the reference SQL and sorted in load order."""
    query_names = (
        "golden_customers",
        "golden_products",
        "remap_invoices",
        "remap_lines",
    )
    result = {
        entity: run_reference_sql(data_dir, name)
        for entity, name in zip(ENTITIES, query_names)
    }
    for entity, rows in result.items():
        for row in rows if entity.merged else []:
            row["source_ids"] = [
                int(source_id) for source_id in row["source_ids"].split(",")
            ]
        rows.sort(key=lambda row: min(row.get("source_ids", [row[entity.id]])))
    return result


def load(
    incoming: dict[Entity, list[Record]], existing: Tables
) -> tuple[Tables, list[Record]]:
    """Upsert the incoming rows and return the resulting target tables and the rejected rows.

    Target rows include their load action but no surrogate keys.
    """
    max_lengths = {
        "doc_no": 50,
        "phone": 50,
        "product_code": 50,
        "invoice_no": 50,
        "city": 100,
        "category": 100,
    }
    max_lengths |= {
        "first_name": 200,
        "last_name": 200,
        "product_name": 200,
        "email": 200,
        "address": 300,
    }
    amount_limits = dict.fromkeys(
        ("price", "quantity", "unit_price", "discount"), 10**10
    )
    amount_limits |= dict.fromkeys(("subtotal", "tax", "total", "line_total"), 10**12)
    target, rejects = {}, []
    for entity, rows in incoming.items():
        columns = [entity.id, *entity.clean, *(["source_ids"] if entity.merged else [])]
        table = target[entity] = {
            row_id: {column: row[column] for column in columns} | {"action": "kept"}
            for row_id, row in existing.get(entity, {}).items()
        }
        unique_index = defaultdict(set)
        for row_id, row in table.items():
            for column in entity.unique:
                unique_index[column, row[column]].add(row_id)
        for row in rows:
            row_id, values = row[entity.id], {
                name: value for name, value in row.items() if value is not None
            }
            amounts = {
                name: value for name, value in values.items() if name in amount_limits
            }
            parents = {
                parent.id: target[parent].get(row[parent.id], {"action": "kept"})
                for parent in entity.parents
            }
            conflicts = {
                name: unique_index[name, values[name]] - {row_id}
                for name in entity.unique
                if name in values
            }
            errors = {
                "no_parent": [
                    name
                    for name, parent_row in parents.items()
                    if parent_row["action"] == "kept"
                ],
                "too_wide": [
                    name
                    for name, max_length in max_lengths.items()
                    if len(values.get(name, "")) > max_length
                ]
                + [
                    name
                    for name, amount in amounts.items()
                    if abs(amount) >= amount_limits[name]
                ],
                "missing": [
                    name
                    for name in ("product_code", "invoice_no")
                    if row.get(name, "") is None
                ],
                "bad_amount": [
                    name
                    for name, amount in amounts.items()
                    if amount < (1 if name == "quantity" else 0)
                ],
                "duplicate": [name for name in conflicts if conflicts[name]],
            }
            if reason := next((reason for reason in errors if errors[reason]), None):
                cause_column = min(errors[reason], key=columns.index)
                rejects.append(
                    {
                        "table_name": entity.label,
                        "source_id": row_id,
                        "reason": reason,
                        "cause_column": cause_column,
                    }
                    | {
                        "cause_value": (
                            str(values[cause_column])
                            if cause_column in values
                            else None
                        )
                    }
                    | {
                        "holder_id": (
                            min(conflicts[cause_column])
                            if reason == "duplicate"
                            else None
                        )
                    }
                )
                continue
            for column in entity.unique:
                unique_index[column, table.get(row_id, row)[column]].discard(row_id)
                unique_index[column, row[column]].add(row_id)
            action = "updated" if row_id in table else "inserted"
            table[row_id] = {column: row[column] for column in columns} | {
                "action": action
            }
    return target, rejects


def parse_file(payload: str | None) -> dict[Entity, list[Record]] | None:
    """Parse a JSON payload into typed records per entity, or return ``None`` if it is malformed."""
    try:
        document = json.loads(
            payload or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    arrays = {entity: document.get(entity.label) for entity in ENTITIES}
    return {
        entity: (
            [_parse_element(entity, element) for element in array]
            if isinstance(array, list)
            else []
        )
        for entity, array in arrays.items()
    }


def spellings(payload: str, entity: Entity) -> list[dict[str, str | None]]:
    """Return each element's non-null fields as a string column would read them. The payload must be well-formed."""
    array = json.loads(payload, parse_int=str, parse_float=str).get(entity.label)
    objects = (
        [element if isinstance(element, dict) else {} for element in array]
        if isinstance(array, list)
        else []
    )
    return [
        {key: _as_text(value) for key, value in element.items() if value is not None}
        for element in objects
    ]


def _as_text(value: object) -> str | None:
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


def _parse_element(entity: Entity, element: object) -> Record:
    row = {"unreadable": False}
    for column, key in JSON_KEYS[entity].items():
        value = element.get(key) if isinstance(element, dict) else None
        data_type = entity.source.types[column]
        text = _as_text(value)
        if value is None:
            row[column] = Decimal(0) if column == "discount" else None
        elif data_type == "string":
            row[column] = text
        else:
            row[column] = _parse_number(text or "", data_type)
            row["unreadable"] |= row[column] is None
    return row


def _parse_number(text: str, data_type: str) -> int | Decimal | None:
    if data_type in ("int", "bigint"):
        limit = 2 ** (31 if data_type == "int" else 63)
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
        return None
    in_range = abs(Decimal(text)) < Decimal("9999999999999999.995")
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None


def validate_file(rows: dict[Entity, list[Record]] | None) -> Record:
    nullable = {
        CUSTOMERS: CUSTOMERS.raw,
        PRODUCTS: PRODUCTS.raw,
        INVOICES: ("issued_text", "status_text"),
        LINES: (),
    }
    checks = {
        "malformed": rows is None,
        "bad_rows": 0,
        "repeated_ids": 0,
        "bad_amounts": 0,
    }
    for entity in ENTITIES:
        elements = rows[entity] if rows else []
        checks[f"{entity.plural}_read"] = len(elements)
        id_counts = Counter(
            row[entity.id] for row in elements if row[entity.id] is not None
        )
        checks["repeated_ids"] += sum(count > 1 for count in id_counts.values())
        for row in elements:
            missing = [
                column
                for column, value in row.items()
                if value is None and column not in nullable[entity]
            ]
            checks["bad_rows"] += bool(row["unreadable"] or missing)
            bad_quantity = row.get("quantity") is not None and row["quantity"] < 1
            checks["bad_amounts"] += bad_quantity or any(
                isinstance(v, Decimal) and v < 0 for v in row.values()
            )
    return checks


def apply_files(
    source: Tables, files: list[Record], min_customers: int = 1000
) -> list[Record]:
    """Apply the files to ``source`` in place, in batch order.

    Return each file's outcome and row counts. Entries for full loads also include the resulting
    table sizes and invoice total.
    """
    report = []
    for file in sorted(files, key=lambda file: file["batch_id"]):
        rows = parse_file(file["payload"])
        checks = validate_file(rows)
        conditions = {
            "malformed": checks["malformed"],
            "bad_row": checks["bad_rows"],
            "repeated_id": checks["repeated_ids"],
            "too_few_customers": file["is_full"]
            and checks["customers_read"] < min_customers,
            "no_products": not checks["products_read"],
        }
        for child, parent in RELATIONS.values() if rows else ():
            external_ids = {row[parent.id] for row in rows[child]} - {
                row[parent.id] for row in rows[parent]
            }
            existing = {} if file["is_full"] else source[parent]
            conditions[f"{child.name}_without_{parent.name}"] = any(
                key not in existing for key in external_ids
            )
        conditions |= {"bad_amount": checks["bad_amounts"], "accepted": True}
        outcome = next(name for name, applies in conditions.items() if applies)
        entry = {
            "batch_id": file["batch_id"],
            "outcome": outcome,
            "inserted": 0,
            "updated": 0,
        }
        for entity in ENTITIES if outcome == "accepted" else ():
            if file["is_full"]:
                source[entity].clear()
            for row in rows[entity]:
                previous = source[entity].get(row[entity.id], {})
                entry["updated" if previous else "inserted"] += 1
                lineage = {
                    "last_batch_id": file["batch_id"],
                    "versions": previous.get("versions", 0) + 1,
                }
                source[entity][row[entity.id]] = row | lineage
        if file["is_full"]:
            entry |= {
                f"{entity.plural}_after": len(source[entity]) for entity in ENTITIES
            }
            entry["total_after"] = sum(
                row["total"] for row in source[INVOICES].values()
            )
        report.append(entry)
    return report


def get_lineage_rows(source: Tables, entity: Entity) -> list[Record]:
    return [
        {
            column: row.get(column)
            for column in (entity.id, *entity.raw, "last_batch_id")
        }
        | {"versions": row.get("versions", 0)}
        for row in source[entity].values()
    ]


def apply_customer_feed(customers: list[Record], feed: list[Record]) -> list[Record]:
    versions = customers + sorted(
        feed, key=lambda change: (change["changed_at"], change["change_id"])
    )
    columns = ("customer_id", *CUSTOMERS.raw)
    return list(
        {
            row["customer_id"]: {column: row.get(column) for column in columns}
            for row in versions
        }.values()
    )


def select_columns(records: list[Record], *columns: str) -> list[Record]:
    return [{column: record[column] for column in columns} for record in records]
