from __future__ import annotations

import re
from collections import Counter
from hashlib import md5, sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm import queries, suffix_dedup
from onefold.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_doc_rows_equal,
    documents,
    collect_results,
    generate_text,
    find_true_runs,
)
from tests.support import assert_same_records, read_parquet_records

PASSAGE = generate_text(1, 200)


def reference_repeated_passages(docs, window_size):
    """Yield the word spans covered by repeated windows in each document."""
    words_by_doc = [(text or "").encode().split() for _, text in docs]
    hashes_by_doc = [
        [
            hash(tuple(words[i : i + window_size]))
            for i in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    for words, hashes in zip(words_by_doc, hashes_by_doc):
        repeated_mask = np.zeros(len(words), bool)
        for start in (
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            repeated_mask[start : start + window_size] = True
        yield find_true_runs(repeated_mask.tolist())


def reference_suffix_dedup(docs, min_bytes, min_words=None):
    def hash_substrings(text_bytes):
        return [
            md5(text_bytes[start : start + min_bytes]).digest()
            for start in range(len(text_bytes) - min_bytes + 1)
        ]

    encoded_texts = [(text or "").encode() for _, text in docs]
    digests_by_doc = [hash_substrings(text_bytes) for text_bytes in encoded_texts]
    counts = Counter(digest for digests in digests_by_doc for digest in digests)
    passages = (
        reference_repeated_passages(docs, min_words) if min_words else [[]] * len(docs)
    )
    for (doc_id, text), text_bytes, digests, word_spans in zip(
        docs, encoded_texts, digests_by_doc, passages
    ):
        removed_mask = np.zeros(len(text_bytes), bool)
        word_matches = word_spans and list(re.finditer(rb"\S+", text_bytes))
        for span in word_spans:
            removed_mask[
                word_matches[span["start"]]
                .start() : word_matches[span["end"] - 1]
                .end()
            ] = True
        for start in (
            start for start, digest in enumerate(digests) if counts[digest] > 1
        ):
            removed_mask[start : start + min_bytes] = True
        stats = {
            "n_bytes": len(text_bytes),
            "n_removed": int(removed_mask.sum()),
            "removed_spans": find_true_runs(removed_mask.tolist()),
        }
        yield {
            "doc_id": doc_id,
            "text": text,
            "kept_bytes": np.frombuffer(text_bytes, np.uint8)[~removed_mask].tobytes(),
        } | stats


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab" * 9, b"\0" * 11, b"\xff", b"abc" * 20]), min_size=1
    ),
    st.integers(1, 90),
)
def test_sorts_suffixes_to_given_depth(chunks, depth):
    data = b"".join(chunks)
    suffix_array, bucket_pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    assert len(set(zip(bucket_pointers[suffix_array], prefixes))) == len(
        set(bucket_pointers[suffix_array])
    )


def test_removed_bytes_match_reference(spark):
    docs = [
        (1, f"<{PASSAGE}>"),
        (2, f"[{PASSAGE[:399]}]"),
        (3, f"({PASSAGE[500:900]})"),
        (4, PASSAGE[950:1150]),
        (5, f"é{generate_text(2, 100)}é"),
        (6, f"©{generate_text(2, 100)}è"),
        (7, "ab" * 200 + "a"),
        (8, "cd" * 201),
        *EDGE_CASE_DOCS,
    ]
    deduped_rows = collect_results(remove_repeated_bytes(documents(spark, docs)))
    assert_doc_rows_equal(deduped_rows, list(reference_suffix_dedup(docs, 400)))
    rows_by_id = {row["doc_id"]: row for row in deduped_rows}
    assert [rows_by_id[doc_id]["n_removed"] for doc_id in (1, 2, 3, 7, 8)] == [
        400,
        0,
        400,
        0,
        402,
    ]
    assert (
        rows_by_id[3]["kept_text"],
        rows_by_id[5]["kept_bytes"],
        rows_by_id[5]["kept_text"],
    ) == ("()", "é".encode(), "")
    assert rows_by_id[9009]["kept_text"] == ""


def test_splitting_skewed_minimizers_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD_SEGMENTS", 3)
    monkeypatch.setattr(suffix_dedup, "SCAN_BYTES", 500)
    monkeypatch.setattr(suffix_dedup, "REFINE_SUFFIXES", 50)
    docs = [
        (
            seed,
            generate_text(seed, 20, "a b")
            + PASSAGE[: 20 + seed]
            + generate_text(-seed - 1, 20, "a b"),
        )
        for seed in range(90)
    ]
    deduped_df = remove_repeated_bytes(documents(spark, docs), min_bytes=30)
    assert_doc_rows_equal(
        collect_results(deduped_df), list(reference_suffix_dedup(docs, 30))
    )


def test_word_level_passages_match_reference(spark):
    docs = [
        (seed, generate_text(seed, 60, "a é")) for seed in range(40)
    ] + EDGE_CASE_DOCS
    docs += [
        (
            100 + seed,
            f"<{seed}>\n" + docs[seed][1][seed : seed + 45].replace(" ", "\t "),
        )
        for seed in range(20)
    ]
    deduped_rows = collect_results(
        remove_repeated_bytes(documents(spark, docs), min_bytes=60, min_words=10)
    )
    expected = [
        row | {"passages": passages}
        for row, passages in zip(
            reference_suffix_dedup(docs, 60, 10), reference_repeated_passages(docs, 10)
        )
    ]
    assert 10 < sum(bool(row["passages"]) for row in expected[:40]) < 40
    assert_doc_rows_equal(deduped_rows, expected)


def test_empty_input(spark):
    assert collect_results(remove_repeated_bytes(documents(spark, []))) == []


def test_query_matches_reference(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(data_dir, "documents")
    ]
    expected = [
        {name: row[name] for name in ("doc_id", "n_bytes", "n_removed")}
        | {
            "n_spans": len(row["removed_spans"]),
            "kept_sha256": sha256(row["kept_bytes"]).hexdigest(),
        }
        | {"n_passage_words": sum(span["end"] - span["start"] for span in passages)}
        for row, passages in zip(
            reference_suffix_dedup(docs, 400), reference_repeated_passages(docs, 51)
        )
    ]
    assert_same_records(queries.suffix_dedup(spark, data_dir), expected)
