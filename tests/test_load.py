"""Tests for the load stage, compared with a reference implementation that upserts row by row."""

import json
import random
from functools import cache

import pytest

from onefold.model import CUSTOMERS, ENTITIES, INVOICES, LOAD_AUDIT, PRODUCTS, REJECTS
from onefold.operators.constraints import find_uniqueness_violations
from onefold.plans.load import Load
from onefold.queries import loading as queries
from onefold.sources.store import TableStore
from onefold.sources.tables import create_small_df
from tests import one_by_one
from tests.one_by_one import select_columns
from tests.support import assert_same_records, index_by, create_df, collect_records


@cache
def expected_load(data_dir):
    incoming = one_by_one.transformed(data_dir)
    stored = one_by_one.read_entity_tables(data_dir, "dst")
    return incoming, stored, *one_by_one.load(incoming, stored)


def test_load_matches_sequential_upsert(spark, any_dir, tmp_path):
    incoming, stored, expected, expected_rejects = expected_load(any_dir)

    checks = index_by(
        "check_name", queries.reconcile_target(spark, any_dir, str(tmp_path))
    )

    load = Load.latest(TableStore(spark, str(tmp_path)))
    rejects = collect_records(load.recorded(REJECTS))
    assert_same_records(select_columns(rejects, *expected_rejects[0]), expected_rejects)
    assert all(
        reject["source_id"] in json.loads(reject["record_json"]).values()
        for reject in rejects
    )
    written = {
        entity: index_by(entity.id, load.stored(entity.target)) for entity in ENTITIES
    }
    audit = index_by("table_name", load.recorded(LOAD_AUDIT))
    for entity, rows in written.items():
        assert_same_records(
            select_columns(rows.values(), *next(iter(expected[entity].values()))),
            expected[entity].values(),
        )
        assert len({row[entity.key] for row in rows.values()}) == len(rows)
        max_stored_key = max(row[entity.key] for row in stored[entity].values())
        for row_id, row in rows.items():
            stored_row = stored[entity].get(row_id)
            if row["action"] == "kept":
                assert row == stored_row | {"action": "kept"}
                continue
            assert all(
                row[parent.key] == written[parent][row[parent.id]][parent.key]
                for parent in entity.parents
            )
            if stored_row:
                assert (row[entity.key], row["loaded_at"]) == (
                    stored_row[entity.key],
                    stored_row["loaded_at"],
                )
                assert row["updated_at"] > stored_row["updated_at"]
            else:
                assert row[entity.key] > max_stored_key
        actions = [row["action"] for row in rows.values()]
        assert [
            audit[entity.label][metric]
            for metric in ("rows_read", "inserted", "updated")
        ] == [
            len(incoming[entity]),
            actions.count("inserted"),
            actions.count("updated"),
        ]
        count_check = checks[f"cantidad_{entity.label}"]
        assert (count_check["expected"], count_check["actual"]) == (
            len(incoming[entity]),
            len(rows),
        )
        for parent in entity.parents:
            parent_keys = {row[parent.key] for row in written[parent].values()}
            orphan_count = sum(
                row[parent.key] not in parent_keys for row in rows.values()
            )
            assert checks[f"{entity.label}_sin_{parent.noun}"]["actual"] == orphan_count
    assert checks["total_facturado"]["expected"] == sum(
        row["total"] for row in incoming[INVOICES]
    )
    assert checks["total_facturado"]["actual"] == sum(
        row["total"] for row in written[INVOICES].values()
    )
    assert len(checks) == 8 and not load.ok
    failed_checks = {
        name for name, row in checks.items() if row["expected"] != row["actual"]
    }
    assert set(load.progress.failed_checks) == failed_checks


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.plural)
def test_single_table_can_be_loaded_with_only_its_parents(spark, odd_dir, entity):
    expected = list(expected_load(odd_dir)[2][entity].values())
    if entity.merged:
        id_strings = [
            ",".join(
                str(source_id)
                for source_id in row["source_ids"]
                if source_id is not None
            )
            for row in expected
        ]
        expected = [
            row | {"source_ids": id_string}
            for row, id_string in zip(expected, id_strings)
        ]
    assert_same_records(
        getattr(queries, f"load_{entity.plural}")(spark, odd_dir).select(*expected[0]),
        expected,
    )


def test_child_tables_cannot_be_loaded_before_their_parents(spark, tmp_path):
    with pytest.raises(ValueError, match="Load customers before"):
        Load(TableStore(spark, str(tmp_path))).load_tables(
            {INVOICES: create_df(spark, INVOICES.transformed, [])}
        )


def test_lineage(spark, any_dir, tmp_path):
    _, stored, target, _ = expected_load(any_dir)
    previous_survivors = {
        source_id: master_id
        for master_id, row in sorted(stored[CUSTOMERS].items(), reverse=True)
        for source_id in row["source_ids"]
        if source_id is not None
    }
    accepted = {
        master_id: row
        for master_id, row in target[CUSTOMERS].items()
        if row["action"] != "kept"
    }
    upserted = {
        source_id: master_id
        for master_id, row in accepted.items()
        for source_id in row["source_ids"]
    }

    lineage_df = queries.customer_lineage_upsert(spark, any_dir, str(tmp_path))

    masters = index_by(
        "customer_id", TableStore(spark, str(tmp_path)).read(CUSTOMERS.target)
    )
    expected = [
        {
            "customer_id": source_id,
            "survivor_id": master_id,
            "customer_key": masters[master_id]["customer_key"],
            "is_survivor": source_id == master_id,
            "previous_survivor_id": previous_survivors.get(source_id),
            "action": (
                "kept"
                if source_id not in upserted
                else "updated" if source_id in previous_survivors else "inserted"
            ),
        }
        for source_id, master_id in (previous_survivors | upserted).items()
    ]
    assert_same_records(lineage_df, expected)


def test_consolidation_audit(spark, any_dir):
    masters = expected_load(any_dir)[2][CUSTOMERS]
    merged = {
        master_id: row
        for master_id, row in masters.items()
        if row["action"] != "kept" and row["source_ids"][1:]
    }
    audit = index_by("survivor_id", queries.consolidation_audit(spark, any_dir))
    assert merged and audit.keys() == merged.keys()
    for master_id, row in merged.items():
        audit_record = json.loads(audit[master_id]["master_json"]) | {
            "action": row["action"]
        }
        assert audit_record == json.loads(json.dumps(row, default=str))
        assert audit[master_id]["group_size"] == len(row["source_ids"])


def test_retiring_masters_preserves_all_invoices(spark, any_dir, tmp_path):
    remaps = index_by(
        "customer_key", queries.retire_absorbed_masters(spark, any_dir, str(tmp_path))
    )
    target = TableStore(spark, str(tmp_path))
    surviving_keys = {
        remap["new_customer_id"]: remap["new_customer_key"] for remap in remaps.values()
    }
    customers = index_by("customer_id", target.read(CUSTOMERS.target))
    assert {
        customer_id: row["customer_key"] for customer_id, row in customers.items()
    } == surviving_keys
    before = one_by_one.read_entity_tables(any_dir, "dst")[INVOICES]
    after = index_by("invoice_id", target.read(INVOICES.target))
    assert after.keys() == before.keys()
    for invoice_id, invoice in before.items():
        if remap := remaps.get(invoice["customer_key"]):
            assert after[invoice_id]["customer_key"] == remap["new_customer_key"]
            assert after[invoice_id]["customer_id"] == remap[
                "new_customer_id"
            ] or remap["action"] in ("current", "gone")


@pytest.mark.parametrize(
    "entity", [CUSTOMERS, PRODUCTS, INVOICES], ids=lambda entity: entity.plural
)
def test_uniqueness_violations_match_sequential_load(spark, as_on_a_cluster, entity):
    rng, size = random.Random(7), 600

    def generate_values(allow_duplicates):
        samples = (
            rng.choices(range(size), k=size)
            if allow_duplicates
            else rng.sample(range(size), size)
        )
        return [
            None if entity is CUSTOMERS and rng.random() < 0.4 else str(value)
            for value in samples
        ]

    def generate_rows(allow_duplicates):
        columns = {
            column: generate_values(allow_duplicates) for column in entity.unique
        }
        defaults = dict.fromkeys([*entity.clean, "source_ids"]) | {"customer_id": 0}
        return [
            defaults
            | {entity.id: row_id}
            | {column: values[row_id] for column, values in columns.items()}
            for row_id in rng.sample(range(size), size * 9 // 10)
        ]

    stored = generate_rows(allow_duplicates=True)
    incoming = [
        row | {"turn": position}
        for position, row in enumerate(
            generate_rows(allow_duplicates=not entity.merged)
        )
    ]
    parent_tables = {
        CUSTOMERS: [
            dict.fromkeys([*CUSTOMERS.clean, "source_ids"]) | {"customer_id": 0}
        ]
    }
    _, rejects = one_by_one.load(
        parent_tables | {entity: incoming},
        {entity: {row[entity.id]: row for row in stored}},
    )

    schema = ", ".join(
        [
            f"{entity.id} bigint",
            "turn bigint",
            *(f"{column} string" for column in entity.unique),
        ]
    )
    dfs = [create_small_df(spark, rows, schema) for rows in (incoming, stored)]
    violations_df = find_uniqueness_violations(*dfs, entity.id, list(entity.unique))
    assert 0 < len(rejects) < len(incoming)
    reject_columns = ("source_id", "cause_column", "cause_value", "holder_id")
    assert_same_records(
        violations_df.toDF(*reject_columns), select_columns(rejects, *reject_columns)
    )


def test_new_unique_value_is_assigned_to_first_incoming_row(spark, as_on_a_cluster):
    def create_invoices_df(*rows):
        records = (dict(zip(("invoice_id", "turn", "invoice_no"), row)) for row in rows)
        return create_small_df(
            spark, records, "invoice_id bigint, turn bigint, invoice_no string"
        )

    hot_key_rows = [(invoice_id, invoice_id, "0") for invoice_id in range(100, 400)]
    incoming_df = create_invoices_df(
        (1, 30, "A"),
        (2, 10, "A"),
        (3, 20, "A"),
        (4, 40, "B"),
        (5, 50, None),
        (6, 60, None),
        *hot_key_rows,
    )
    violations_df = find_uniqueness_violations(
        incoming_df,
        create_invoices_df((4, None, "B"), (7, None, "C")),
        "invoice_id",
        ["invoice_no"],
    )
    expected = [
        (1, "A", 2),
        (3, "A", 2),
        *((invoice_id, "0", 100) for invoice_id in range(101, 400)),
    ]
    assert (
        sorted(violations_df.select("invoice_id", "value", "holder_id").collect())
        == expected
    )
