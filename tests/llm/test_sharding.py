from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import lit, xxhash64

from onefold.llm import queries
from onefold.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.corpus import EDGE_CASE_DOCS, documents, collect_results
from tests.support import index_by, read_parquet_records, collect_records


def assert_shards_balanced_and_contiguous(rows, n_shards):
    shard_sizes = Counter(row["shard"] for row in rows)
    assert {shard_sizes[shard] for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        len(rows) // n_shards + 1,
    }
    assignments = sorted((row["shard"], row["slot"]) for row in rows)
    assert assignments == [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]


def test_assignments_match_reference_bounded_load_consistent_hashing(
    spark, as_on_a_cluster
):
    keys_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS key"
    )
    assigned_rows = collect_records(
        assign_shards(
            keys_df.withColumn("at", xxhash64("key")), 9, "key", virtual_nodes=4
        )
    )
    ring_positions, ring_shards = zip(*build_hash_ring(9, 4))
    pending = sorted(assigned_rows, key=lambda row: (row["at"], row["doc_id"]))
    loads = Counter()
    probe_offset = 0
    while pending:
        overflow = []
        for row in pending:
            shard = ring_shards[
                (bisect_left(ring_positions, row["at"]) + probe_offset)
                % len(ring_shards)
            ]
            if loads[shard] == 100:
                overflow.append(row)
            else:
                assert (row["shard"], row["slot"]) == (shard, loads[shard])
                loads[shard] += 1
        pending, probe_offset = overflow, probe_offset + 1
    assert_shards_balanced_and_contiguous(assigned_rows, 9)


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.12), (0.25, 0.04)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    df = spark.range(20_000)
    before, after = (
        index_by("id", assign_shards(df, n_shards, "id", "id", slack=slack))
        for n_shards in (40, 41)
    )
    assert sum(
        before[i]["shard"] != after[i]["shard"] for i in before
    ) <= most_moved * len(before)
    assert max(Counter(row["shard"] for row in before.values()).values()) <= 500 * (
        1 + slack
    )


@pytest.mark.parametrize(
    ("docs", "shards"), [(EDGE_CASE_DOCS, 4), (EDGE_CASE_DOCS, 40), ([], 4)]
)
def test_handles_edge_case_rows_and_empty_input(spark, docs, shards):
    assigned_rows = collect_results(
        assign_shards(
            documents(spark, docs).withColumn("slot", lit("old")), shards, "text"
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in assigned_rows) == Counter(
        docs
    )
    assert_shards_balanced_and_contiguous(assigned_rows, shards)


def test_query_shards_are_balanced_and_written_in_slot_order(spark, data_dir, tmp_path):
    result_df = queries.document_shards(spark, data_dir)
    rows_by_id = index_by("doc_id", result_df)
    assert_shards_balanced_and_contiguous(rows_by_id.values(), 40)
    for row in read_parquet_records(data_dir, "documents"):
        text_bytes = row["text"].encode()
        actual = rows_by_id[row["doc_id"]]
        assert (actual["size"], actual["text_crc32"]) == (
            len(text_bytes) + 16,
            crc32(text_bytes),
        )
    write_shards(result_df, str(tmp_path / "shards"))
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards" / "shard=7")).collect()
    ]
    assert slots == list(range(len(rows_by_id) // 40))
