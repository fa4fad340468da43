"""Tests that reading JSON files in chunks returns the same rows as parsing the full payloads."""

import gzip
import hashlib
import json

from onefold.model import CUSTOMERS
from onefold.session import settings
from onefold.sources import json_parts

CUSTOMER_JSON = '{"idClienteOrigen": 1}'
# Synthetic payloads with misleading split points, or with a syntax error exactly at a chunk boundary.
ADVERSARIAL_PAYLOADS = [
    f'{{"clientes": [{CUSTOMER_JSON}, {{"nombre": "}},{{"}}, {{"nombre": "\\"}}, {{\\\\"}}, {{"a": [{CUSTOMER_JSON}, {CUSTOMER_JSON}]}}, 7, {CUSTOMER_JSON}]}}',
    f'{{"x}}": [{CUSTOMER_JSON}, {CUSTOMER_JSON}], "clientes}}": [{CUSTOMER_JSON}, {CUSTOMER_JSON}], "\\u0063lientes" :\n[{CUSTOMER_JSON} ,\r\n{CUSTOMER_JSON}]}}',
    f'{{"meta": {{"clientes": [{CUSTOMER_JSON}, {CUSTOMER_JSON}], "b": {CUSTOMER_JSON}}}, "productos": [{{"nombre": "é漢🙂"}}, {{}}]}}\n',
    f'{{"clientes": [{CUSTOMER_JSON}, {CUSTOMER_JSON}, {CUSTOMER_JSON}], "clientes": [{{}}, {{}}]}}',
    f'{{"clientes": [{CUSTOMER_JSON}, {CUSTOMER_JSON}, {CUSTOMER_JSON}], "clientes": null}}',
    *(
        f'{{"clientes": [{CUSTOMER_JSON}, {CUSTOMER_JSON}{end}'
        for end in ("", "]", "]}}", ",]}", ",,{}]}", " {}]}", ",\f{}]}")
    ),
    *(
        f'{{"clientes": {{"a": {CUSTOMER_JSON}, {CUSTOMER_JSON}]}}',
        f"[[{CUSTOMER_JSON}, {CUSTOMER_JSON}]}}",
        f'{{"a": 1}}{{"clientes": [{CUSTOMER_JSON}, {CUSTOMER_JSON}]}}',
    ),
]


def test_large_file_is_split_across_tasks_in_bounded_chunks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_parts, "MAX_PART_BYTES", 20_000)
    customers = [
        {"idClienteOrigen": n, "nombre": '},{"' * (n % 3)} for n in range(4000)
    ]
    (tmp_path / "sound.json").write_text(json.dumps({"clientes": customers}, indent=1))
    (tmp_path / "stray.json").write_text(
        f'{{"clientes": [", {", ".join([CUSTOMER_JSON] * 2000)}]}}'
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30001"}):
        chunks_df = json_parts.read_chunks(spark, str(tmp_path), piece_bytes=2000)
    parts = (
        json_parts.build_standalone_documents(chunks_df, [CUSTOMERS.label])
        .orderBy("file_name", "part_no")
        .collect()
    )

    assert (
        chunks_df.select("split_start").distinct().count() > 5
        and max(len(part.payload) for part in parts) < 2500
    )
    assert [
        element
        for part in parts[:-1]
        for element in json.loads(part.payload)["clientes"]
    ] == customers
    assert parts[-1].file_name.endswith("stray.json") and not parts[-1].payload


def test_small_files_are_coalesced_into_one_task(spark, tmp_path):
    for n in range(200):
        (tmp_path / f"{n:03d}.json").write_text(f'{{"clientes": [{CUSTOMER_JSON}]}}')
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        chunks_df = json_parts.read_chunks(spark, str(tmp_path))
    assert chunks_df.count() == 200
    assert sum("json-pieces" in file for file in chunks_df.inputFiles()) == 1
