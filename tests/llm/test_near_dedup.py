from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold.llm import near_dedup, queries
from onefold.llm.alignment import within_edit_distance
from onefold.llm.batches import to_struct_array
from onefold.llm.near_dedup import OrderMinHash, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    replace_every_nth_word,
    collect_results,
    generate_text,
)
from tests.support import index_by, read_parquet_records


def edit_distance(left, right):
    offsets = np.arange(len(right) + 1)
    row, right = offsets, np.array(right)
    for i, token in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right != token)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.integers(0, 2), max_size=25),
    st.lists(st.integers(0, 2), max_size=25),
    st.integers(0, 30),
)
def test_banded_alignment_matches_full_edit_distance(left, right, limit):
    arrays = np.array(left, np.uint32), np.array(right, np.uint32)
    distance = edit_distance(left, right)
    for threshold in (limit, distance, max(distance - 1, 0)):
        assert within_edit_distance(*arrays, threshold) == (distance <= threshold)


def test_clusters_near_duplicates(spark, as_on_a_cluster):
    base_words = generate_text(1, 100).split()
    other_words = generate_text(2, 100).split()
    passage = generate_text(3, 60)
    docs = [
        (1, " ".join(base_words)),
        (2, "\n".join(base_words).upper()),
        (3, " ".join(base_words[:80] + ["p"] * 20)),
        (4, " ".join(["q"] * 20 + base_words[20:80] + ["p"] * 20)),
        (10, " ".join(other_words)),
        (11, " ".join(other_words[:79] + ["r"] * 21)),
        (12, " ".join(other_words[50:] + other_words[:50])),
        *(
            (doc_id, replace_every_nth_word(generate_text(4, 300), 25, f"v{doc_id}."))
            for doc_id in range(100, 160)
        ),
        *(
            (doc_id, f"{passage} {generate_text(doc_id, 40)}")
            for doc_id in range(200, 260)
        ),
        *EDGE_CASE_DOCS,
    ]
    clusters = defaultdict(list)
    rows = collect_results(find_near_duplicates(documents(spark, docs)))
    for row in rows:
        clusters[row["class_id"]].append(row["doc_id"])
    assert {
        cluster_id: sorted(doc_ids, key=str)
        for cluster_id, doc_ids in clusters.items()
        if len(doc_ids) > 1
    } == {
        1: [1, 2, 3, 4],
        100: list(range(100, 160)),
        9001: [9001, 9002, 9003, None],
        9009: [9009, 9009],
        9010: [9010, 9010],
        -(2**63): [-(2**63), None],
    }
    assert len(rows) == len(docs)
    assert all(row["is_first"] == (row["doc_id"] == row["class_id"]) for row in rows)
    assert all(
        row["class_size"] == len(clusters[row["class_id"]])
        for row in rows
        if row["doc_id"] != 9010
    )


def test_finds_pairs_in_bucket_with_dissimilar_hub(spark):
    """With one sketch, most texts hash to the same bucket as the standalone passage, which matches none of them."""
    passage = generate_text(1, 150)
    docs = [(0, passage)]
    for doc_id in range(10, 70, 2):
        docs += [
            (doc_id, f"{passage} {generate_text(doc_id, 60)}"),
            (doc_id + 1, f"{passage} {generate_text(doc_id, 60)} more"),
        ]
    rows_by_id = index_by(
        "doc_id",
        find_near_duplicates(
            documents(spark, docs), OrderMinHash(sampled=1, sketches=1)
        ),
    )
    assert {doc_id: row["class_id"] for doc_id, row in rows_by_id.items()} == {
        i: i - i % 2 for i, _ in docs
    }


def assert_clusters_match_brute_force(spark, texts, minhash):
    """Assert that the clusters match an all-pairs edit distance comparison, and return each text's cluster ID."""
    words, cluster_ids = [text.split() for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * edit_distance(words[a], words[b]) <= max(len(words[a]), len(words[b])):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    rows_by_id = index_by(
        "doc_id", find_near_duplicates(documents(spark, enumerate(texts)), minhash)
    )
    assert [
        rows_by_id[doc_id]["class_id"] for doc_id in range(len(texts))
    ] == cluster_ids
    return cluster_ids


def test_clusters_texts_with_scattered_edits_after_shared_prefix(spark):
    # Synthetic data: a pair and a large group, each edited so that its texts share no k-mer outside their common passage.
    texts = []
    for seed, group_size in ((1, 2), (3, 30)):
        passage, suffix = generate_text(seed, 75), generate_text(seed + 1, 25).split()
        edited_suffixes = (
            [word if i % 5 else f"v{copy_id}.{i}" for i, word in enumerate(suffix)]
            for copy_id in range(group_size)
        )
        texts += [
            passage,
            *(" ".join([passage, *edited_suffix]) for edited_suffix in edited_suffixes),
        ]
    assert (
        assert_clusters_match_brute_force(spark, texts, OrderMinHash())
        == [0, 1, 1, 3] + [4] * 30
    )


def test_bucket_splitting_preserves_matches_at_threshold(
    spark, monkeypatch, as_on_a_cluster
):
    original_sketch = near_dedup._sketch

    def sketch_into_single_bucket(minhash, texts):
        digest, length, _ = original_sketch(minhash, texts).flatten()
        return to_struct_array(
            digest=digest, length=length, buckets=pa.array([[0]] * len(texts))
        )

    monkeypatch.setattr(near_dedup, "_sketch", sketch_into_single_bucket)
    # Synthetic data: pairs with evenly spaced edits, either at the edit distance threshold or one edit over it.
    texts = ["", "hub"]
    for seed, (n_words, edit_type, extra_edits) in enumerate(
        product((5, 9, 20, 60), (0, 1, 2), (0, 1))
    ):
        words = generate_text(seed, n_words).split()
        edited = [
            ([], ["x"], [word, "x"])[edit_type] if i % 5 == 2 else [word]
            for i, word in enumerate(words)
        ]
        texts += [" ".join(words), " ".join(sum(edited, ["y"] * extra_edits))]
    rng = np.random.default_rng(1)
    texts += [
        " ".join(rng.choice(["a", "b", "c"], rng.integers(4, 12))) for _ in range(150)
    ]
    assert (
        50
        < len(set(assert_clusters_match_brute_force(spark, texts, OrderMinHash())))
        < len(set(texts)) - 10
    )


def test_recall_at_threshold(spark, data_dir):
    """Pair each original with a synthetic copy that has 20% of its words replaced, whether or not any k-mers survive."""
    rng = random.Random(1)
    passage = generate_text(0, 140).split()
    corpus_docs = dict.fromkeys(
        tuple(row["text"].split()[:200])
        for row in read_parquet_records(data_dir, "documents")
    )
    corpus_docs = [list(words) for words in corpus_docs if len(words) == 200]
    prefixed_docs = [
        passage + generate_text(seed, 60).split() for seed in range(1, 301)
    ]
    cases = {
        "random": (corpus_docs[:150], lambda: rng.sample(range(200), 40)),
        "even": (corpus_docs[150:300], lambda: range(2, 200, 5)),
        "random behind a passage": (
            prefixed_docs[:150],
            lambda: rng.sample(range(200), 40),
        ),
        "even behind a passage": (
            prefixed_docs[150:],
            lambda: range(rng.randrange(5), 200, 5),
        ),
    }
    texts, original_ids = [" ".join(passage)], defaultdict(list)
    for name, (originals, choose_positions) in cases.items():
        for words, edit_positions in (
            (words, set(choose_positions())) for words in originals
        ):
            original_ids[name].append(len(texts))
            edited = (
                f"v{len(texts)}.{i}" if i in edit_positions else word
                for i, word in enumerate(words)
            )
            texts += [" ".join(words), " ".join(edited)]
    rows_by_id = index_by(
        "doc_id", find_near_duplicates(documents(spark, enumerate(texts)))
    )
    cluster_ids = np.array(
        [rows_by_id[doc_id]["class_id"] for doc_id in range(len(texts))]
    )
    recall = {
        name: np.mean(cluster_ids[doc_ids] == cluster_ids[1:][doc_ids])
        for name, doc_ids in original_ids.items()
    }
    assert min(recall.values()) >= 0.9, recall


def test_candidate_pairs_scale_subquadratically_with_shared_passage(spark, monkeypatch):
    rng = random.Random(2)
    passage = generate_text(1, 70)
    vocabulary = [f"w{i}" for i in range(30)]
    original_with_words = near_dedup._with_words
    pair_counts = []

    def with_words_spy(pairs_df, words_df):
        pair_counts[-1] += pairs_df.count()
        return original_with_words(pairs_df, words_df)

    monkeypatch.setattr(near_dedup, "_with_words", with_words_spy)
    for n_docs in (400, 1600):
        pair_counts.append(0)
        texts = (
            " ".join([passage, *rng.sample(vocabulary, 30)]) for _ in range(n_docs)
        )
        assert (
            find_near_duplicates(documents(spark, enumerate(texts))).count() == n_docs
        )
        assert pair_counts[-1] < 64 * n_docs
    # An all-pairs comparison would grow 16x.
    assert pair_counts[1] < 7 * pair_counts[0]


def test_detects_very_long_near_duplicate(spark):
    text = generate_text(1, 120_000)
    result_df = find_near_duplicates(
        documents(
            spark,
            [
                (1, text),
                (2, replace_every_nth_word(text, 12)),
                (3, generate_text(2, 120_000)),
            ],
        )
    )
    assert sorted(result_df.select("doc_id", "class_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_empty_input(spark):
    assert collect_results(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_brute_force_on_pairs_sharing_a_kmer(spark, data_dir):
    words = {
        row["doc_id"]: row["text"].encode().lower().split()
        for row in read_parquet_records(data_dir, "documents")
    }
    kmers = {
        doc_id: {
            hash(tuple(doc_words[i : i + 5])) for i in range(max(len(doc_words) - 4, 1))
        }
        for doc_id, doc_words in words.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in words}
    for a, b in combinations(words, 2):
        min_len, max_len = sorted((len(words[a]), len(words[b])))
        if (
            5 * min_len >= 4 * max_len
            and kmers[a] & kmers[b]
            and 5 * edit_distance(words[a], words[b]) <= max_len
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    rows_by_id = index_by("doc_id", queries.near_duplicate_classes(spark, data_dir))
    assert {
        doc_id: row["class_id"] for doc_id, row in rows_by_id.items()
    } == cluster_ids
