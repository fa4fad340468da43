"""Tests for duplicate grouping, merging and fuzzy matching on handcrafted cases. All personal data is synthetic."""

import random

import numpy as np
import pytest

from onefold.model import CUSTOMERS, LINES
from onefold.operators import distances, fuzzy, survivorship
from onefold.operators.cleansing import clean
from onefold.operators.survivorship import resolve_duplicates
from onefold.operators.validation import product_errors
from onefold.queries import cleansing, duplicates, masters
from tests.support import (
    assert_same_records,
    index_by,
    run_reference_sql,
    create_df,
    collect_records,
    write_input_tables,
)


def test_matches_transitively_but_not_on_truncated_phones_or_across_key_types(spark):
    customers = [
        {"customer_id": 1, "doc_no": "17-01", "city": "Loja"},
        {
            "customer_id": 2,
            "doc_no": "1701",
            "email": "A@x.example",
            "first_name": "ana",
            "city": "Quito",
        },
        {"customer_id": 3, "email": "a@x.example", "phone": "099 000 0001"},
        {"customer_id": 4, "phone": "099000"},
        {"customer_id": 5, "phone": "099000", "doc_no": "0990000001"},
    ]
    merged = index_by(
        "customer_id",
        resolve_duplicates(
            CUSTOMERS, create_df(spark, CUSTOMERS.source, customers)
        ).masters(),
    )
    assert {master_id: row["source_ids"] for master_id, row in merged.items()} == {
        2: [2, 1, 3],
        4: [4],
        5: [5],
    }
    assert (merged[2]["city"], merged[2]["phone"]) == ("Quito", "0990000001")


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write skewed input: a third of the customers share one phone, and a chain of others matches transitively."""
    skewed = [
        {
            "customer_id": n,
            "phone": "0" * 10,
            "first_name": f"b{'cdlmr'[n % 5]}",
            "email": f"{n % 7}@x.example",
        }
        for n in range(100)
    ]
    chain = [
        {"customer_id": n, "doc_no": str(n // 2), "email": f"{(n - 87) // 2}@x.example"}
        for n in range(100, 107)
    ]
    others = [{"customer_id": n, "doc_no": str(n // 3)} for n in range(200, 400)]
    return write_input_tables(
        tmp_path_factory.mktemp("crowd"), src_customers=skewed + chain + others
    )


@pytest.mark.parametrize(
    "query",
    [
        masters.golden_customers,
        masters.customer_survivor_map,
        masters.merge_distances,
        duplicates.implicated_customers,
        duplicates.confident_pair_groups,
    ],
)
def test_skewed_group_spanning_many_tasks(
    spark, crowd_dir, as_on_a_cluster, monkeypatch, query
):
    monkeypatch.setattr(survivorship, "ID_RUN_BITS", 3)
    monkeypatch.setattr(distances, "SLICE_LINKS", 6)
    assert_same_records(
        query(spark, crowd_dir), run_reference_sql(crowd_dir, query.__name__)
    )


@pytest.mark.parametrize("comparisons_per_row", [3, fuzzy.COMPARISONS_PER_ROW])
def test_finds_all_names_within_edit_distance(
    spark, tmp_path, monkeypatch, comparisons_per_row
):
    monkeypatch.setattr(fuzzy, "COMPARISONS_PER_ROW", comparisons_per_row)
    rng = random.Random(11)

    def random_name():
        return "".join(rng.choices("aabcdñ𐐨", k=rng.randint(1, 4)))

    customers = [
        {
            "customer_id": n,
            "first_name": random_name(),
            "last_name": random_name(),
            "doc_no": str(rng.randrange(250)),
        }
        | {"birth_text": rng.choice(["1900-01-01", "1900-01-01", "1990-04-07"])}
        for n in range(400)
    ]
    copies = [
        row | {"customer_id": -1 - n}
        for n, row in enumerate(rng.choices(customers, k=100))
    ]
    input_dir = write_input_tables(tmp_path, src_customers=customers + copies)
    expected = run_reference_sql(input_dir, "missed_duplicate_pairs")
    assert {pair["edits"] for pair in expected} == {0, 1, 2}
    assert_same_records(duplicates.missed_duplicate_pairs(spark, input_dir), expected)


def brute_force_jaccard(texts, at_least):
    trigram_sets = [
        {text[i : i + 3] for i in range(len(text) - 2)} for text in texts.values()
    ]
    vocabulary = {
        trigram: column for column, trigram in enumerate(set().union(*trigram_sets))
    }
    matrix = np.zeros((len(trigram_sets), len(vocabulary)), np.float32)
    for row, trigrams in enumerate(trigram_sets):
        matrix[row, [vocabulary[trigram] for trigram in trigrams]] = 1
    intersection = (matrix @ matrix.T).astype(float)
    similarity = intersection / (
        intersection.diagonal()[:, None] + intersection.diagonal() - intersection
    )
    ids = list(texts)
    return {
        (ids[a], ids[b]): similarity[a, b]
        for a, b in np.argwhere(similarity >= at_least)
        if a < b
    }


def test_similar_pairs_have_no_false_positives_and_high_recall(spark, any_dir):
    fields_by_id = {
        row["customer_id"]: (row["first_name"], row["last_name"], row["address"])
        for row in run_reference_sql(any_dir, "clean_customer_names")
    }
    texts = {
        row_id: " ".join(fields).lower()
        for row_id, fields in sorted(fields_by_id.items())
        if all(fields)
    }
    expected = brute_force_jaccard(texts, at_least=0.8)

    rows = duplicates.similar_customer_pairs(spark, any_dir).collect()

    actual = {(row.id_a, row.id_b): row.similarity for row in rows}
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    fuzzy_pairs = {(a, b) for a, b in expected if texts[a] != texts[b]}
    assert expected.keys() - fuzzy_pairs <= actual.keys()
    assert len(fuzzy_pairs & actual.keys()) >= 0.98 * len(fuzzy_pairs) > 0


@pytest.mark.parametrize("shard_texts", [1000, 40], ids=["one shard", "many shards"])
def test_singleton_lsh_buckets_are_pruned_before_pairing(
    spark, monkeypatch, shard_texts
):
    rng = random.Random(1)
    bucket_row_counts = []
    pairs_in_blocks = fuzzy.pairs_in_blocks

    def spy_pairs_in_blocks(df, block, row_id):
        if row_id == "original_id":
            bucket_row_counts.append(df.count())
        return pairs_in_blocks(df, block, row_id)

    monkeypatch.setattr(fuzzy, "pairs_in_blocks", spy_pairs_in_blocks)
    monkeypatch.setattr(fuzzy, "SHARD_TEXTS", shard_texts)
    rows = [
        (
            n,
            *(
                "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20))
                for _ in range(3)
            ),
        )
        for n in range(200)
    ]
    near_duplicates = {-(2**63): 7, 2**63 - 1: 150}
    rows += [
        (new_id, *rows[base_id][1:3], rows[base_id][3] + "x")
        for new_id, base_id in near_duplicates.items()
    ]
    customers_df = spark.createDataFrame(
        rows, "customer_id long, first_name string, last_name string, address string"
    )

    pairs = fuzzy.find_similar_pairs(customers_df).select("id_a", "id_b").collect()

    assert sorted(pairs) == [(-(2**63), 7), (150, 2**63 - 1)]
    assert 0 < sum(bucket_row_counts) <= 4 * fuzzy.BANDS


def test_reports_match_keys_retained_by_corrupted_copies(spark, tmp_path):
    contacts = {"doc_no": "1700000001", "email": "a@x.example", "phone": "0990000001"}
    existing = [{"customer_id": n, **contacts} for n in (1, 13 * 17 * 19, -200, 0)] + [
        {"customer_id": 247, "phone": "1"}
    ]
    rows = cleansing.corruption_match_test(
        spark, write_input_tables(tmp_path, dst_customers=existing)
    ).collect()
    assert sorted(rows) == [
        (-200, None, "a@x.example", "0990000001", 2, True),
        (0, None, "ax.example", "099000", 0, False),
        (1, "1700000001", "a@x.example", "0990000001", 3, True),
        (247, None, None, "(1) -", 0, False),
        (4199, " 170-000-0001 ", "  A@X.EXAMPLE  ", "(099) 000-0001", 3, True),
    ]


def test_synthetic_duplicates_differ_from_originals_and_are_merged(spark, data_dir):
    source_df = cleansing.rehearsal_customers(spark, data_dir)
    rows = {row.pop("customer_id"): row for row in collect_records(source_df)}
    pairs = {
        (original_id, copy_id)
        for copy_id, row in rows.items()
        if (original_id := row.pop("original_id")) is not None
    }
    assert 2 * len(pairs) == len(rows) and all(
        rows[original_id] != rows[copy_id] for original_id, copy_id in pairs
    )
    keyless_ids = {
        i
        for i, row in rows.items()
        if not (row["doc_no"] or row["email"] or len(row["phone"] or "") >= 10)
    }
    merged = collect_records(
        resolve_duplicates(CUSTOMERS, source_df).masters().filter("group_size > 1")
    )
    assert {tuple(master["source_ids"]) for master in merged} == {
        pair for pair in pairs if pair[0] not in keyless_ids
    }


def test_validates_string_typed_prices(spark):
    rows = [
        (1, "A", "1.5"),
        (2, "B", " "),
        (3, "C", "ask"),
        (4, "D", "-1"),
        (5, "E", "0.0"),
    ]
    errors_df = product_errors(
        spark.createDataFrame(
            rows, "product_id long, product_code string, price string"
        )
    )
    assert [row.reason for row in errors_df.orderBy("source_id").collect()] == [
        "precio vacio o nulo",
        "precio no es un numero valido",
        "precio negativo",
        "precio en cero",
    ]


def test_missing_discount_column_defaults_to_zero_but_nulls_are_preserved(spark):
    lines_df = create_df(spark, LINES.source, [{"line_id": 1}])
    assert clean(LINES, lines_df).first().discount is None
    assert clean(LINES, lines_df.drop("discount")).first().discount == 0
