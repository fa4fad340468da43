"""Tests for migration auditing: reject root causes and source-to-target reconciliation."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from onefold.model import ENTITIES
from onefold.queries import loading
from tests import one_by_one
from tests.support import assert_same_records, collect_records

FIRST_RUN = datetime(2026, 7, 1)
SECOND_RUN = datetime(2026, 7, 18)


def test_rejects_report_direct_and_root_causes(spark, any_dir):
    _, rejects = one_by_one.load(
        one_by_one.transformed(any_dir), one_by_one.read_entity_tables(any_dir, "dst")
    )
    id_columns = {entity.label: entity.id for entity in ENTITIES}
    root_causes = {}
    for row in rejects:
        direct_cause = {
            "root_table": row["table_name"],
            "root_id": row["source_id"],
            "root_reason": row["reason"],
        }
        root_cause = root_causes.get(
            (row["cause_column"], row["cause_value"]), direct_cause
        )
        root_causes[id_columns[row["table_name"]], str(row["source_id"])] = root_cause
        row |= root_cause
    actual = collect_records(loading.reject_root_causes(spark, any_dir))
    for row in actual:
        fields = {
            "no_parent": ["cause_value"],
            "duplicate": ["cause_value", "holder_id"],
        }.get(row["reason"], [])
        message = row.pop("message")
        assert all(str(row[field]) in message for field in ["cause_column", *fields])
    assert_same_records(actual, rejects)


def test_reconciliation_bridge_accounts_for_all_rows_and_amounts(spark, any_dir):
    source = one_by_one.read_entity_tables(any_dir, "src")
    target, rejects = one_by_one.load(
        one_by_one.transformed(any_dir), one_by_one.read_entity_tables(any_dir, "dst")
    )
    rejected_keys = {(row["table_name"], row["source_id"]) for row in rejects}
    totals_by_state = defaultdict(Counter)
    for entity in ENTITIES:
        for row_id in source[entity].keys() | target[entity].keys():
            sides = {
                "source": source[entity].get(row_id),
                "target": target[entity].get(row_id),
            }
            states = {
                "gone": not sides["source"],
                "loaded": sides["target"] and sides["target"]["action"] != "kept",
                "stale" if sides["target"] else "refused": (entity.label, row_id)
                in rejected_keys,
                "former_master" if sides["target"] else "absorbed": True,
            }
            totals = totals_by_state[
                entity, next(state for state in states if states[state])
            ]
            for side in filter(sides.get, sides):
                totals.update(
                    {
                        f"{side}_rows": 1,
                        f"{side}_amount": sides[side].get(entity.control_amount) or 0,
                    }
                )
    expected = [
        {"table_name": entity.label, "state": state}
        | {name: totals[name] for name in ("source_rows", "target_rows")}
        | {
            name: entity.control_amount and totals[name]
            for name in ("source_amount", "target_amount")
        }
        for (entity, state), totals in totals_by_state.items()
    ]
    assert_same_records(loading.reconciliation_bridge(spark, any_dir), expected)
