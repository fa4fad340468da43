"""Tests for ingesting, validating and applying JSON files against a pure-Python reference implementation."""

import hashlib
from collections import Counter

import pytest

from onefold.model import ENTITIES, INVOICES, RELATIONS
from onefold.queries import deliveries as queries
from onefold.sources.deliveries import read_json_files
from tests import one_by_one
from tests.odd_data import payload
from tests.one_by_one import select_columns
from tests.support import (
    assert_same_records,
    index_by,
    read_parquet_records,
    collect_records,
)

# Synthetic payloads that are deliberately malformed or cover edge cases.
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},"a":1',
    ),
    *(
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": +1}',
        '{"a": 1,}',
        "{a: 1}",
        "{1: 2}",
        '{"a" 1}',
    ),
    *(
        '{"a": "\t"}',
        '{"a": "\\q"}',
        '{"a": tru}',
        '{"a": 1 /* x */}',
        '{"a": [1 2]}',
        " {}",
        '{"a":\f1}',
    ),
]
EDGE_CASE_PAYLOADS = [
    " {}\r\n",
    '{"clientes": null, "productos": {"a": 1}, "facturas": "[{}]", "detalles": 3, "Clientes": [{}]}',
    '{"clientes": [null, 1, "{\\"idClienteOrigen\\": 1}", [], [{"idClienteOrigen": 1}], {}, true], "corrupt": 1}',
    '{"clientes": [{"idClienteOrigen": "7", "documento": 1.50, "nombre": true, "apellido": {"a": 1}, "correo": [],'
    ' "telefono": 1E+2, "direccion": "[1]", "ciudad": "a\\", 2]\\\\", "estado": "=", "fechaRegistro": ""}]}',
    '{"\\u0063lientes": [{"n\\u006fmbre" : "\\u00e1\\ud801\\udc28\\n\\/  ", "Nombre": "x", "estado": "null"}]}',
    '{"clientes": [{"idClienteOrigen": 9223372036854775807}, {"idClienteOrigen": 9223372036854775808},'
    ' {"idClienteOrigen": 1.5}, {"idClienteOrigen": ""}, {"idClienteOrigen": false}, {"idClienteOrigen": [1]}]}',
    '{"productos": [{"precio": 19.635}, {"precio": "-19.635"}, {"precio": 1234567890123456.785}, {"precio": 1e2},'
    ' {"precio": 9999999999999999.995}, {"precio": "12,50"}, {"precio": 0.00499999999999999999}, {"precio": "NaN"}]}',
    '{"detalles": [{"cantidad": 2147483648, "descuento": null}, {"cantidad": "-3", "descuento": "x"}, {}]}',
    '{"productos": [{"nombre": "'
    + '\\"x' * 50_000
    + '"}], "padding": ['
    + "null, " * 50_000
    + "null]}",
]


def make_batch_files(payloads):
    return [
        {"batch_id": batch_id, "is_full": False, "payload": text}
        for batch_id, text in enumerate(payloads)
    ]


def expected_elements(files, entity):
    parsed = {
        file["batch_id"]: one_by_one.parse_file(file["payload"]) for file in files
    }
    return [
        {"batch_id": batch_id, "element_no": element_no, **row}
        for batch_id, rows in parsed.items()
        for element_no, row in enumerate(rows[entity] if rows else [])
    ]


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.plural)
def test_ingest(spark, any_dir, entity):
    df = getattr(queries, f"ingest_batch_{entity.plural}")(spark, any_dir)
    assert_same_records(
        df, expected_elements(read_parquet_records(any_dir, "batch_files"), entity)
    )


def test_file_checks(spark, any_dir):
    expected = [
        {
            "batch_id": file["batch_id"],
            **one_by_one.validate_file(one_by_one.parse_file(file["payload"])),
        }
        for file in read_parquet_records(any_dir, "batch_files")
    ]
    assert_same_records(queries.batch_file_checks(spark, any_dir), expected)


def test_fingerprints(spark, any_dir):
    first_seen, expected = {None: None}, []
    for file in sorted(
        read_parquet_records(any_dir, "batch_files"), key=lambda file: file["batch_id"]
    ):
        text, batch_id = file["payload"], file["batch_id"]
        first_id = first_seen.setdefault(text, batch_id)
        digest = (
            None
            if text is None
            else hashlib.sha256(text.encode("utf-16-le")).hexdigest()
        )
        expected.append(
            {
                "batch_id": batch_id,
                "file_name": file["file_name"],
                "payload_hash": digest,
                "first_batch_id": first_id,
            }
            | {"is_resend": first_id not in (None, batch_id)}
        )
    assert_same_records(queries.batch_fingerprints(spark, any_dir), expected)


def test_unresolved_references(spark, any_dir):
    source = one_by_one.read_entity_tables(any_dir, "src")
    first_batch_ids = {}
    unresolved_counts = Counter()
    for file in sorted(
        read_parquet_records(any_dir, "batch_files"), key=lambda file: file["batch_id"]
    ):
        rows = one_by_one.parse_file(file["payload"])
        for relation, (child, parent) in RELATIONS.items() if rows else ():
            file_parent_ids = {None, *(row[parent.id] for row in rows[parent])}
            for parent_id in () if file["is_full"] else file_parent_ids:
                first_batch_ids.setdefault((relation, parent_id), file["batch_id"])
            for foreign_key in (row[parent.id] for row in rows[child]):
                if foreign_key not in file_parent_ids and (
                    file["is_full"] or foreign_key not in source[parent]
                ):
                    unresolved_counts[file["batch_id"], relation, foreign_key] += 1
    expected = [
        {
            "batch_id": batch_id,
            "relation": relation,
            "parent_id": parent_id,
            "referrers": count,
        }
        | {"supplier_batch_id": first_batch_ids.get((relation, parent_id))}
        for (batch_id, relation, parent_id), count in unresolved_counts.items()
    ]
    assert_same_records(queries.batch_unresolved_references(spark, any_dir), expected)


def test_merged_invoices(spark, data_dir):
    source = one_by_one.read_entity_tables(data_dir, "src")
    original_ids = set(source[INVOICES])
    one_by_one.apply_files(
        source,
        [
            file
            for file in read_parquet_records(data_dir, "batch_files")
            if not file["is_full"]
        ],
    )
    expected = [
        row | {"is_new": row["invoice_id"] not in original_ids}
        for row in one_by_one.get_lineage_rows(source, INVOICES)
    ]
    assert_same_records(queries.source_merged_invoices(spark, data_dir), expected)


def test_batch_ids_are_assigned_in_file_name_order(spark, tmp_path):
    (tmp_path / "b.json").write_text('{"nombre": "Ána"}', encoding="utf-8-sig")
    (tmp_path / "a.json").write_bytes(b"\xff\xfe")
    files = collect_records(
        read_json_files(spark, str(tmp_path), is_full=False, after_batch_id=4).orderBy(
            "file_name"
        )
    )
    assert [(file["batch_id"], file["payload"]) for file in files] == [
        (5, None),
        (6, '{"nombre": "Ána"}'),
    ]
