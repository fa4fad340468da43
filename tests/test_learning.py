"""Tests for the ML models: held-out accuracy, determinism, and absence of test label leakage."""

from math import log2

import pytest

from onefold.learning.weights import FIELDS
from onefold.queries import models
from tests.support import (
    assert_same_records,
    index_by,
    run_reference_sql,
    read_parquet_records,
    collect_records,
    write_input_tables,
)


def read_labels(data_dir):
    customer_ids = {
        row["customer_id"] for row in read_parquet_records(data_dir, "src_customers")
    }
    reviews = sorted(
        read_parquet_records(data_dir, "pair_reviews"),
        key=lambda row: (row["reviewed_at"], row["review_id"]),
    )
    pairs = (
        ({row["customer_a"], row["customer_b"]}, row["same_person"]) for row in reviews
    )
    return {
        tuple(sorted(pair)): is_match
        for pair, is_match in pairs
        if is_match is not None and len(pair & customer_ids) == 2
    }


def held_out_accuracy(data_dir, predict_match):
    correct = [
        predict_match(a, b) == is_match
        for (a, b), is_match in read_labels(data_dir).items()
        if b % 5 == 0
    ]
    return sum(correct) / len(correct)


@pytest.fixture(scope="module")
def flipped_dir(spark, data_dir, tmp_path_factory):
    """Return an input directory with the customers in reverse order and every held-out label inverted."""
    reviews = read_parquet_records(data_dir, "pair_reviews")
    for review in reviews:
        if (
            max(review["customer_a"], review["customer_b"]) % 5 == 0
            and review["same_person"] is not None
        ):
            review["same_person"] = not review["same_person"]
    customers = read_parquet_records(data_dir, "src_customers")[::-1]
    return write_input_tables(
        tmp_path_factory.mktemp("flipped"),
        src_customers=customers,
        pair_reviews=reviews,
    )


def test_match_weights(spark, any_dir):
    customers = {
        row["customer_id"]: row for row in run_reference_sql(any_dir, "clean_customers")
    }
    labels, expected = read_labels(any_dir), []
    for field in FIELDS:
        agreements = {True: [], False: []}
        for pair, is_match in labels.items():
            a, b = (customers[customer_id][field] for customer_id in pair)
            if a is not None and b is not None:
                agreements[is_match].append(str(a).lower() == str(b).lower())
        m, u = (
            (sum(outcomes) + 1) / (len(outcomes) + 2)
            for outcomes in agreements.values()
        )
        expected.append(
            {
                "field": field,
                "same_pairs": len(agreements[True]),
                "other_pairs": len(agreements[False]),
                "m": m,
                "u": u,
            }
            | {"agree_weight": log2(m / u), "disagree_weight": log2((1 - m) / (1 - u))}
        )
    assert_same_records(models.learned_match_weights(spark, any_dir), expected)


def test_classifier_outperforms_rule_baseline_without_label_leakage(
    spark, data_dir, flipped_dir
):
    predictions_df = models.learned_pair_classifier(spark, data_dir)
    predicted = {
        (row["id_a"], row["id_b"]): row["predicted"]
        for row in collect_records(predictions_df)
    }
    scores = {
        (row["id_a"], row["id_b"]): row["score"]
        for row in run_reference_sql(data_dir, "duplicate_pair_scores")
    }
    baseline_accuracy = held_out_accuracy(
        data_dir, lambda *pair: scores.get(pair, 0) >= 70
    )
    assert held_out_accuracy(data_dir, lambda *pair: predicted[pair]) > max(
        baseline_accuracy, 0.93
    )
    assert_same_records(
        models.learned_pair_classifier(spark, flipped_dir).drop("label"),
        predictions_df.drop("label"),
    )


def test_classifier_scores_every_pair_despite_missing_values(spark, odd_dir):
    labels = read_labels(odd_dir)
    rows = models.learned_pair_classifier(spark, odd_dir).collect()
    candidates = {
        (row["id_a"], row["id_b"])
        for row in run_reference_sql(odd_dir, "duplicate_candidate_pairs")
    }
    assert sorted((row.id_a, row.id_b) for row in rows) == sorted(
        candidates | labels.keys()
    )
    for row in rows:
        assert 0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        assert row.label == labels.get((row.id_a, row.id_b))
        assert row.fold == (
            "unlabelled" if row.label is None else "train" if row.id_b % 5 else "test"
        )


def test_learned_groups_outperform_match_keys_without_label_leakage(
    spark, data_dir, flipped_dir
):
    groups = index_by("customer_id", models.learned_customer_groups(spark, data_dir))
    rule_groups = {
        row["customer_id"]: row["group_id"]
        for row in run_reference_sql(data_dir, "customer_groups")
    }
    assert {
        customer_id: row["rule_group_id"] for customer_id, row in groups.items()
    } == rule_groups
    accuracy = held_out_accuracy(
        data_dir, lambda a, b: groups[a]["group_id"] == groups[b]["group_id"]
    )
    assert accuracy > max(
        held_out_accuracy(data_dir, lambda a, b: rule_groups[a] == rule_groups[b]), 0.9
    )
    assert_same_records(
        models.learned_customer_groups(spark, flipped_dir), groups.values()
    )


def test_category_model_meets_held_out_accuracy_threshold(spark, large_data_dir):
    test_rows = (
        models.learned_product_category(spark, large_data_dir)
        .filter("fold = 'test'")
        .collect()
    )
    assert sum(row.predicted == row.label for row in test_rows) >= 0.8 * len(test_rows)


def test_category_model_predicts_majority_category_despite_noisy_labels(
    spark, tmp_path
):
    samples = (
        [("escoba", "hogar")] * 400
        + [("leche", "lacteos")] * 600
        + [("escoba", f"typo{n}") for n in range(200)]
    )
    products = [
        {"product_id": n, "product_name": name, "category": label}
        for n, (name, label) in enumerate(samples)
    ]
    predictions_df = models.learned_product_category(
        spark, write_input_tables(tmp_path, src_products=products), str(tmp_path)
    )
    assert {
        (samples[row.product_id][0], row.predicted) for row in predictions_df.collect()
    } == {samples[0], samples[400]}
    assert read_parquet_records(str(tmp_path), "test_accuracy") == [
        {"method": "model", "accuracy": pytest.approx(1000 / 1200)}
    ]


def test_shared_office_phone_groups_duplicates_but_not_colleagues(spark, tmp_path):
    def make_customer(customer_id, first_name, phone):
        return {
            "customer_id": customer_id,
            "first_name": first_name,
            "last_name": "Mora",
            "phone": f"{phone:010d}",
        }

    customers = [
        make_customer(900 + n, f"Colega{letter}", 1)
        for n, letter in enumerate("aabcdefghijklmno")
    ]
    reviews = []
    for base_id in range(10, 90, 10):
        customers += [
            make_customer(base_id, "Elena", base_id),
            make_customer(base_id + 1, "Elena", base_id),
            make_customer(base_id + 2, "Elvira", base_id),
        ]
        reviews += [
            {
                "review_id": base_id + n,
                "customer_a": base_id,
                "customer_b": base_id + n,
                "same_person": n == 1,
            }
            for n in (1, 2)
        ]
    input_dir = write_input_tables(
        tmp_path, src_customers=customers, pair_reviews=reviews
    )
    groups_df = models.learned_customer_groups(spark, input_dir, str(tmp_path)).filter(
        "customer_id >= 900 AND group_size > 1"
    )
    assert sorted((row.customer_id, row.group_id) for row in groups_df.collect()) == [
        (900, 900),
        (901, 900),
    ]
    assert [
        row["method"] for row in read_parquet_records(str(tmp_path), "test_accuracy")
    ] == ["model", "fixed_rule"]


def test_every_named_product_gets_a_category_from_the_training_set(spark, odd_dir):
    names = {
        row["product_id"]: row["product_name"]
        for row in run_reference_sql(odd_dir, "golden_products")
    }
    rows = models.learned_product_category(spark, odd_dir).collect()
    assert {row.product_id for row in rows} == {
        product_id for product_id, name in names.items() if name
    }
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.fold == "train"
    }
    predictions = {(names[row.product_id].lower(), row.predicted) for row in rows}
    assert len(predictions) == len(dict(predictions))
