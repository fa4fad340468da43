from __future__ import annotations

import re
from hashlib import sha256

import pyarrow as pa

from onefold.llm import queries, substring_dedup
from onefold.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_doc_rows_equal,
    run_reference_sql,
    documents,
    collect_results,
    generate_text,
    find_true_runs,
)
from tests.support import assert_same_records, read_parquet_records

PASSAGE = generate_text(1, 60)
DOCS = [
    *(
        (
            doc_id,
            f"{generate_text(doc_id, 30)}\n{PASSAGE}\t {generate_text(-doc_id - 500, 5)} ",
        )
        for doc_id in range(160, 100, -1)
    ),
    (200, " ".join(PASSAGE.split()[:19])),
    (201, "  " + "\n".join(PASSAGE.split()[7:27])),
    (202, PASSAGE.upper()),
    *EDGE_CASE_DOCS,
]


def reference_substring_dedup(docs, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        text_bytes = (text or "").encode()
        words = text_bytes.split()
        removed_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if tuple(words[start : start + window_size]) in seen:
                removed_mask[start : start + window_size] = [True] * window_size
            seen.add(tuple(words[start : start + window_size]))
        kept_tokens = (
            token
            for token, is_removed in zip(
                re.findall(rb"\S+\s*", text_bytes), removed_mask
            )
            if not is_removed
        )
        results[doc_id, text] = {
            "n_words": len(words),
            "n_removed": sum(removed_mask),
            "removed_spans": find_true_runs(removed_mask),
            "kept_text": (
                re.match(rb"\s*", text_bytes)[0] + b"".join(kept_tokens)
            ).decode(),
        }
    return [
        {"doc_id": doc_id, "text": text} | results[doc_id, text]
        for doc_id, text in docs
    ]


def test_removes_duplicates_across_blocks_and_shards(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 60_000)
    deduped_rows = collect_results(remove_repeated_windows(documents(spark, DOCS)))
    assert_doc_rows_equal(deduped_rows, reference_substring_dedup(DOCS, 20))
    removed_counts = {row["doc_id"]: row["n_removed"] for row in deduped_rows}
    assert [removed_counts[doc_id] for doc_id in (101, 200, 201, 202, 9007, 9009)] == [
        0,
        0,
        20,
        0,
        2999,
        0,
    ]


def test_skewed_windows_are_not_ranked_in_a_single_task(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 500)
    monkeypatch.setattr(substring_dedup, "CROWD_COUNT", 5)
    original_find_duplicates = substring_dedup._all_but_the_earliest
    max_group_sizes = {}

    def find_duplicates_spy(windows_df):
        max_group_sizes.update(
            windows_df.groupBy("crowded", "high", "low")
            .count()
            .groupBy("crowded")
            .max("count")
            .collect()
        )
        return original_find_duplicates(windows_df)

    monkeypatch.setattr(substring_dedup, "_all_but_the_earliest", find_duplicates_spy)
    # The earliest document containing the passage appears twice and must not be deduplicated against itself.
    docs = [*DOCS, DOCS[59]]
    assert_doc_rows_equal(
        collect_results(remove_repeated_windows(documents(spark, docs))),
        reference_substring_dedup(docs, 20),
    )
    assert max_group_sizes[False] <= 5 and max_group_sizes[True] > 50


def test_tree_aggregation_bounds_shard_fan_in_without_changing_results(
    spark, monkeypatch
):
    for name, value in {
        "BLOCK_BYTES": 500,
        "SHARD_BYTES": 4000,
        "FAN_IN": 5,
        "CROWD_COUNT": 20,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    original_find_candidates = substring_dedup._suspects
    original_find_duplicates = substring_dedup._all_but_the_earliest
    max_fan_ins = []
    max_group_sizes = {}

    def find_candidates_spy(sketches_df, span):
        max_fan_ins.append(
            sketches_df.groupBy("shard").count().groupBy().max("count").first()[0]
        )
        return original_find_candidates(sketches_df, span)

    def find_duplicates_spy(windows_df):
        max_group_sizes.update(
            windows_df.groupBy("crowded", "high", "low")
            .count()
            .groupBy("crowded")
            .max("count")
            .collect()
        )
        return original_find_duplicates(windows_df)

    monkeypatch.setattr(substring_dedup, "_suspects", find_candidates_spy)
    monkeypatch.setattr(substring_dedup, "_all_but_the_earliest", find_duplicates_spy)
    assert_doc_rows_equal(
        collect_results(remove_repeated_windows(documents(spark, DOCS))),
        reference_substring_dedup(DOCS, 20),
    )
    assert len(max_fan_ins) == 3 and max_fan_ins[0] > 50 and max_fan_ins[-1] <= 5
    assert max_group_sizes[False] <= 20 and max_group_sizes[True] > 50


def test_single_word_windows(spark):
    docs = [(2, "a b c"), (1, "c c d"), (3, "a"), (4, "b e")]
    assert_doc_rows_equal(
        collect_results(remove_repeated_windows(documents(spark, docs), window=1)),
        reference_substring_dedup(docs, 1),
    )


def test_sketch_flags_duplicates_with_few_false_positives():
    texts = [generate_text(seed, 20_000) for seed in range(8)] + [generate_text(0, 119)]
    batch = pa.record_batch(
        {"doc": range(len(texts)), "version": range(len(texts)), "text": texts}
    )
    indexed_blocks = enumerate(substring_dedup._pack_blocks(100_000, iter([batch])))
    blocks = (
        block.append_column("block", [block_id]) for block_id, block in indexed_blocks
    )
    estimates = substring_dedup._estimate_repeats(
        pa.Table.from_batches(substring_dedup._sketch(20, 1, blocks))
    )
    assert (
        2 * 100
        <= sum(map(len, estimates["addresses"].to_pylist())) // 4
        <= 2 * 100 + 50
    )


def test_empty_input_and_documents_without_windows(spark):
    assert collect_results(remove_repeated_windows(documents(spark, []))) == []
    assert_doc_rows_equal(
        collect_results(remove_repeated_windows(documents(spark, EDGE_CASE_DOCS[:2]))),
        reference_substring_dedup(EDGE_CASE_DOCS[:2], 20),
    )


def test_query_matches_sql_and_python_references(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(data_dir, "documents")
    ]
    expected = [
        {name: row[name] for name in ("doc_id", "n_words", "n_removed")}
        | {
            "kept_sha256": sha256(
                b" ".join(row["kept_text"].encode().split())
            ).hexdigest()
        }
        for row in reference_substring_dedup(docs, 20)
    ]
    assert_same_records(queries.substring_dedup(spark, data_dir), expected)
    assert_same_records(run_reference_sql(data_dir, "substring_dedup"), expected)
