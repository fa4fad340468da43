"""Tests that incremental reconciliation from per-range statistics matches a full recount."""

from decimal import Decimal

import pytest

from onefold.model import (
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    LINES,
    PRODUCTS,
    RECONCILIATIONS,
)
from onefold.operators.checks import compute_foreign_key_stats, reconcile, totals_of
from onefold.plans import reconciliation
from onefold.plans.load import Load, read_target_tables
from onefold.sources import ranges
from onefold.sources.store import TableStore
from tests.support import assert_same_records, create_df


def row(entity, row_id, **overrides):
    """Build a target row whose surrogate key is its id plus 100 and whose parents share its id."""
    entities = (entity, *entity.parents)
    values = {e.id: row_id for e in entities} | {e.key: row_id + 100 for e in entities}
    return values | ({"total": "2.50"} if entity is INVOICES else {}) | overrides


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a loader that bypasses validation and returns the orphan counts and the child ranges scanned."""
    monkeypatch.setattr(ranges, "RANGE_ROWS", 10)
    scanned_ranges = []

    def spy_scan(spark, table, parts):
        scanned_ranges.extend((table.name, part.start) for part in parts)
        return ranges.scan(spark, table, parts)

    def run_load(**rows):
        scanned_ranges.clear()
        load = Load(TableStore(spark, str(tmp_path)))

        def make_step(entity):
            incoming_df = create_df(spark, entity.target, rows[entity.plural])
            return lambda: load._upsert(entity.target, incoming_df, incoming_df) | {
                "rows_read": len(rows[entity.plural])
            }

        load._carry_out(
            {
                entity.label: make_step(entity)
                for entity in ENTITIES
                if entity.plural in rows
            }
        )
        tables = read_target_tables(load.target)
        totals = totals_of(tables)
        orphan_counts = dict(
            compute_foreign_key_stats(tables, by_surrogate_key=True)
            .select("relation", "orphans")
            .collect()
        )
        recorded_df = (
            load.finish(lambda: totals)
            .recorded(RECONCILIATIONS)
            .drop("run_id", "run_at")
        )
        assert_same_records(
            recorded_df, reconcile(totals, totals, orphan_counts).table(spark)
        )
        return list(orphan_counts.values()), set(scanned_ranges)

    monkeypatch.setattr(reconciliation, "scan", spy_scan)
    return run_load


def test_scans_only_affected_ranges_and_matches_full_recount(spark, tmp_path, run):
    initial_rows = {
        entity.plural: [row(entity, row_id) for row_id in range(30)]
        for entity in ENTITIES
    }
    initial_rows["invoices"][12] = row(INVOICES, 12, customer_key=777)
    assert run(**initial_rows)[0] == [1, 0, 0]

    # The orphan in an unchanged range is still counted, and a parent key is found even outside the range of the parent id.
    changed_lines = [row(LINES, 25, product_key=888), row(LINES, 26, invoice_key=101)]
    assert run(lines=changed_lines) == ([1, 0, 1], {("dst_lines", 20)})

    # Inserting a parent triggers a rescan of the range that contains the orphan.
    assert run(customers=[row(CUSTOMERS, 50, customer_key=777)]) == (
        [0, 0, 1],
        {("dst_invoices", 10)},
    )

    # An existing orphan is still detected after its range is split.
    new_lines = [
        row(LINES, 1, line_id=line_id, line_key=line_id)
        for line_id in range(1000, 1015)
    ]
    orphan_counts, scanned_ranges = run(
        lines=new_lines, invoices=[row(INVOICES, 3, total="9.99")]
    )
    assert orphan_counts == [0, 0, 1] and not scanned_ranges & {
        ("dst_lines", ranges.MIN_LONG),
        ("dst_lines", 10),
        ("dst_invoices", 10),
    }

    # Modifying a table outside a reconciled run invalidates the cached counts.
    target = TableStore(spark, str(tmp_path))
    assert target.totals(INVOICES.target) == (30, Decimal("82.49"))
    target.replace(
        PRODUCTS.target, target.read(PRODUCTS.target).filter("product_id != 4")
    )
    target.commit()
    assert run()[0] == [0, 0, 2]


def test_rows_in_unchanged_ranges_are_reported_as_kept(spark, tmp_path, run):
    run(customers=[row(CUSTOMERS, row_id) for row_id in range(30)])
    run(customers=[row(CUSTOMERS, 15), row(CUSTOMERS, 99)])
    load = Load.latest(TableStore(spark, str(tmp_path)))
    action_counts = dict(
        load.stored(CUSTOMERS.target).groupBy("action").count().collect()
    )
    assert action_counts == {"kept": 29, "updated": 1, "inserted": 1}
    assert sorted(load.accepted(CUSTOMERS.target).select("customer_id").collect()) == [
        (15,),
        (99,),
    ]
