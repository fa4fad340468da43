"""Streaming results must not depend on arrival order, duplicate events, micro-batch sizes or restarts."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from onefold.model import CUSTOMER_FEED, CUSTOMERS, ENTITIES
from onefold.queries import masters, quality
from onefold.sources import ranges
from onefold.sources.store import TableStore
from onefold.sources.tables import stream_table
from onefold.streaming import customer_feed
from tests import one_by_one
from tests.odd_data import payload
from tests.support import (
    assert_same_records,
    run_reference_sql,
    read_parquet_records,
    write_parquet_records,
    write_input_tables,
)


def write_source_after_feed(data_dir, folder):
    customers = one_by_one.apply_customer_feed(
        read_parquet_records(data_dir, "src_customers"),
        read_parquet_records(data_dir, "customer_feed"),
    )
    return write_input_tables(folder, src_customers=customers)


def write_changes_as_customers(data_dir, folder):
    """Write a source dataset with one customer per change, using the change ID as the customer ID."""
    changes = {
        row["change_id"]: row for row in read_parquet_records(data_dir, "customer_feed")
    }
    rows = [row | {"customer_id": change_id} for change_id, row in changes.items()]
    return changes, write_input_tables(
        folder,
        src_customers=one_by_one.select_columns(rows, "customer_id", *CUSTOMERS.raw),
    )


def expected_survivors(data_dir):
    return {
        row["customer_id"]: row["survivor_id"]
        for row in run_reference_sql(data_dir, "customer_survivor_map")
    }


def expected_masters(data_dir, scratch_dir):
    return run_reference_sql(
        write_source_after_feed(data_dir, scratch_dir), "golden_customers"
    )


def expected_hourly_quality(data_dir, scratch_dir):
    changes, folder = write_changes_as_customers(data_dir, scratch_dir)
    invalid_fields = defaultdict(set)
    for error in run_reference_sql(folder, "validate_customer_contacts"):
        invalid_fields[error["source_id"]].add(error["field"])
    hourly_counts = defaultdict(Counter)
    for change_id, change in changes.items():
        fields = invalid_fields[change_id]
        hourly_counts[
            change["changed_at"].replace(minute=0, second=0, microsecond=0)
        ].update(
            changes=1,
            bad_email=int("correo" in fields),
            bad_phone=int("telefono" in fields),
            bad_doc=int("documento" in fields),
            any_bad=int(bool(fields)),
        )
    return [{"hour_start": hour, **counts} for hour, counts in hourly_counts.items()]


def expected_verdicts(data_dir, scratch_dir):
    changes, folder = write_changes_as_customers(data_dir, scratch_dir)
    survivors = expected_survivors(data_dir)
    matches = defaultdict(dict)
    survivor_by_key = {
        (key["key_type"], key["key_value"]): survivors[key["customer_id"]]
        for key in run_reference_sql(data_dir, "customer_match_keys")
    }
    for key in run_reference_sql(folder, "customer_match_keys"):
        if (key["key_type"], key["key_value"]) in survivor_by_key:
            matches[key["customer_id"]][key["key_type"]] = survivor_by_key[
                key["key_type"], key["key_value"]
            ]
    results = []
    for change_id, change in changes.items():
        master_count = len(set(matches[change_id].values()))
        matched_by = min(matches[change_id], default=None)
        results.append(
            {
                "change_id": change_id,
                "customer_id": change["customer_id"],
                "masters": master_count,
                "matched_by": matched_by,
            }
            | {
                "outcome": ("new", "matched", "bridge")[min(master_count, 2)],
                "survivor_id": matches[change_id].get(matched_by),
            }
        )
    return results


def create_inbox(data_dir, folder: Path) -> Path:
    """Copy the source tables into a landing folder where tests can add input files."""
    for entity in ENTITIES:
        write_parquet_records(
            folder / f"{entity.source.name}.parquet",
            entity.source,
            read_parquet_records(data_dir, entity.source.name),
        )
    return folder


@pytest.mark.parametrize("after_commit", [False, True])
def test_crash_before_or_after_commit_does_not_double_count(
    spark, odd_dir, tmp_path, monkeypatch, after_commit
):
    feed = read_parquet_records(odd_dir, "customer_feed")
    state_dir = str(tmp_path / "state")
    original_commit = TableStore.commit
    for i in range(3):
        write_parquet_records(
            tmp_path / "customer_feed.parquet" / f"{i}.parquet",
            CUSTOMER_FEED,
            feed[i::3],
        )

    def run_stream():
        stream_df = stream_table(
            spark, str(tmp_path), CUSTOMER_FEED, files_per_trigger=1
        )
        customer_feed.monitor_quality(stream_df, state_dir).awaitTermination()

    def crash_in_second_batch(self):
        should_crash = self.version == 1
        if after_commit or not should_crash:
            original_commit(self)
        if should_crash:
            raise ConnectionError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "commit", crash_in_second_batch)
        run_stream()
    run_stream()
    hourly_df = TableStore(spark, state_dir).read(customer_feed.HOURLY_QUALITY)
    assert_same_records(
        hourly_df, expected_hourly_quality(odd_dir, tmp_path / "expected")
    )


def test_survivor_changes(spark, any_dir, tmp_path):
    old_map = expected_survivors(any_dir)
    new_map = expected_survivors(write_source_after_feed(any_dir, tmp_path))
    invoice_counts = Counter(
        row["customer_id"] for row in read_parquet_records(any_dir, "src_invoices")
    )

    def classify_change(customer_id):
        if customer_id not in old_map:
            return "new"
        if new_map[old_map[customer_id]] != new_map[customer_id]:
            return "split"
        return (
            "reranked"
            if old_map.get(new_map[customer_id]) == old_map[customer_id]
            else "absorbed"
        )

    expected = [
        {
            "customer_id": customer_id,
            "old_survivor_id": old_map.get(customer_id),
            "new_survivor_id": survivor_id,
        }
        | {
            "change_kind": classify_change(customer_id),
            "invoices": invoice_counts[customer_id],
        }
        for customer_id, survivor_id in new_map.items()
        if survivor_id != old_map.get(customer_id)
    ]
    assert_same_records(masters.survivor_changes(spark, any_dir), expected)


def test_quality_errors_are_upserted_and_never_deleted(spark, any_dir, tmp_path):
    expected = {}
    for folder, initial_action in [
        (any_dir, "kept"),
        (write_source_after_feed(any_dir, tmp_path), "inserted"),
    ]:
        for error in run_reference_sql(folder, "validate_customer_contacts"):
            key = error["source_id"], error["field"], error["reason"]
            expected[key] = error | {
                "action": "updated" if key in expected else initial_action
            }
    assert_same_records(quality.quality_error_upsert(spark, any_dir), expected.values())
