from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import product

import pytest

from onefold.llm import decontamination, queries, rows
from onefold.llm.decontamination import build_index, decontaminate, find_phrases
from onefold.sources.tables import create_small_df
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

LEAKED_TEXT = generate_text(1, 30)
BENCHMARK_ITEMS = [
    (10, LEAKED_TEXT),
    (9, " ".join(LEAKED_TEXT.split()[5:20])),
    (9, " ".join(LEAKED_TEXT.split()[5:20])),
    (3, "Short, ODD item"),
    (4, "ÉL"),
    (5, "again " * 12),
    (6, "?!"),
    (7, None),
    (8, "words that no document has"),
    (None, "nameless item"),
]
DOCS = [
    (
        1,
        f"{generate_text(2, 40)} {LEAKED_TEXT.upper().replace(' ', '_-')}. {generate_text(3, 5)}",
    ),
    (2, " ".join(LEAKED_TEXT.split()[:9])),
    (3, " ".join(LEAKED_TEXT.split()[:10] + ["break"] + LEAKED_TEXT.split()[10:19])),
    (4, "a short odd item; short odd; SHORT odd Item and a nameless item"),
    (5, "él Él"),
    *EDGE_CASE_DOCS,
]


def create_benchmark_df(spark, items):
    return create_small_df(
        spark,
        ({"item_id": i, "text": text} for i, text in items),
        "item_id long, text string",
    )


def reference_contamination(docs, items):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 9, bool(tokenize(text)))):
            ngram_index.setdefault(
                tuple(tokenize(text)[start : start + 10]), set()
            ).add(item_id)
    for doc_id, text in docs:
        words, matched_ids = tokenize(text), set()
        hit_mask = [False] * len(words)
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_mask[start : start + width] = [True] * width
                    matched_ids |= item_ids
        metrics = {
            "n_words": len(words),
            "n_hit": sum(hit_mask),
            "hit_spans": find_true_runs(hit_mask),
            "contaminated": any(hit_mask),
        }
        yield {
            "doc_id": doc_id,
            "text": text,
            "items": sorted(matched_ids - {None}),
        } | metrics


@pytest.mark.parametrize("broadcast_rows", [rows.BROADCAST_ROWS, 0])
def test_index_lookup_matches_full_scan(
    spark, as_on_a_cluster, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", broadcast_rows)
    actual = collect_results(
        decontaminate(
            documents(spark, DOCS), create_benchmark_df(spark, BENCHMARK_ITEMS)
        )
    )
    assert_doc_rows_equal(actual, list(reference_contamination(DOCS, BENCHMARK_ITEMS)))
    assert {row["doc_id"]: row["n_hit"] for row in actual if row["n_hit"]} == {
        1: 30,
        3: 10,
        4: 8,
        5: 1,
        9007: 3000,
    }


def test_proximity_search_matches_within_slop(spark):
    texts = [
        "the quick brown fox",
        "so the very quick brown old fox",
        "the quick fox",
        "the a b c quick a b brown fox",
    ]
    phrases_df = spark.sql(
        "SELECT 1 AS phrase_id, array('the', 'quick', 'brown', 'fox') AS terms"
    )
    index = build_index(documents(spark, enumerate(texts)))
    matches_df = find_phrases(index, phrases_df, slop=1).select(
        "doc", "start", "end", "exact"
    )
    assert sorted(matches_df.collect()) == [(0, 0, 4, True), (1, 1, 7, False)]


def reference_proximity(texts, phrases, slop):
    """Yield proximity matches by brute force, trying all term positions around each occurrence of the rarest term."""
    counts = Counter(word for words in texts for word in words)
    for (doc, words), (phrase_id, terms) in product(
        enumerate(texts), enumerate(phrases)
    ):
        rarest_offset = min(range(len(terms)), key=lambda offset: counts[terms[offset]])
        for phrase_start in (
            pos - rarest_offset
            for pos, word in enumerate(words)
            if word == terms[rarest_offset]
        ):
            windows = (
                (phrase_start + offset, slop * (offset != rarest_offset))
                for offset in range(len(terms))
            )
            candidates = [
                [
                    pos
                    for pos, word in enumerate(words)
                    if word == term and abs(pos - expected_pos) <= tolerance
                ]
                for term, (expected_pos, tolerance) in zip(terms, windows)
            ]
            if alignments := [
                positions
                for positions in product(*candidates)
                if len(set(positions)) == len(terms)
            ]:
                exact = (
                    exact_positions := tuple(
                        range(phrase_start, phrase_start + len(terms))
                    )
                ) in alignments
                positions = exact_positions if exact else alignments[0]
                yield {
                    "phrase_id": phrase_id,
                    "doc": doc,
                    "start": min(positions),
                    "end": max(positions) + 1,
                    "exact": exact,
                }


def test_proximity_search_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [
        ["bye", "now"],
        ["bye", "so", "bye", "now"],
        *(rng.choices("abcdef", k=40) for _ in range(20)),
    ]
    phrases = [
        ["bye", "bye", "now"],
        *(rng.choices("abcde", k=1 + i % 5) for i in range(25)),
    ]
    index = build_index(documents(spark, enumerate(map(" ".join, texts))))
    matches_df = find_phrases(
        index,
        spark.createDataFrame(enumerate(phrases), "phrase_id int, terms array<string>"),
        2,
    )
    expected = list(reference_proximity(texts, phrases, 2))
    assert [match["doc"] for match in expected if match["phrase_id"] == 0] == [1]
    assert_same_records(matches_df.drop("version"), expected)


def test_common_word_items_do_not_explode_staged_row_counts(spark, monkeypatch):
    rng = random.Random(4)
    common_words = generate_text(1, 25).split()
    staged_counts = {}
    original_stage = decontamination.stage

    def stage_spy(df, purpose):
        staged_counts[purpose] = (df := original_stage(df, purpose)).count()
        return df

    monkeypatch.setattr(decontamination, "stage", stage_spy)
    docs_df = documents(
        spark,
        [
            (i, " ".join(rng.choices(common_words + ["other"] * 50, k=200)))
            for i in range(100)
        ],
    )
    benchmark_df = create_benchmark_df(
        spark, [(i, " ".join(rng.choices(common_words, k=30))) for i in range(100)]
    )
    assert decontaminate(docs_df, benchmark_df).filter("contaminated").isEmpty()
    assert staged_counts.pop("postings") > 2 * max(staged_counts.values())


@pytest.mark.parametrize(("docs", "items"), [([], BENCHMARK_ITEMS), (DOCS[:2], [])])
def test_empty_tables(spark, docs, items):
    actual = collect_results(
        decontaminate(documents(spark, docs), create_benchmark_df(spark, items))
    )
    assert_doc_rows_equal(actual, list(reference_contamination(docs, items)))


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(data_dir, "benchmark_contamination")
    assert any(row["contaminated"] for row in expected)
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert_same_records(result_df.drop("n_near"), expected)
    assert result_df.filter("n_near < n_hit").isEmpty()

    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(data_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_records(data_dir, "benchmark")
    ]
    item_ids_by_doc = {
        row["doc_id"]: ",".join(sorted(map(str, row["items"])))
        for row in reference_contamination(docs, items)
    }
    assert all(
        row["items_sha256"]
        == sha256(item_ids_by_doc[row["doc_id"]].encode()).hexdigest()
        for row in expected
    )
