from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from onefold.llm import quality, queries
from onefold.llm.quality import Rule, estimate_accuracies, score_quality
from onefold.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_doc_rows_equal,
    documents,
    collect_results,
    generate_text,
)
from tests.support import index_by, read_parquet_records


def reference_text_stats(text):
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(byte in b"#*$%&|<>" for byte in text_bytes),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for i in range(5)
            }
        ),
    }


def test_computes_text_stats_and_quality_scores(spark):
    # Synthetic data: two kinds of spam mixed with regular prose.
    spam = [
        (1, generate_text(1, 80).replace(" ", "$$$ ")),
        (2, generate_text(2, 80).upper().replace(" ", "!! ")),
    ]
    docs = [
        *spam,
        (3, "a b\n\n \n \na b\na b \na b"),
        *((i, generate_text(i, 80)) for i in range(10, 50)),
        *EDGE_CASE_DOCS,
    ]
    scored_rows = collect_results(score_quality(documents(spark, docs)))
    assert_doc_rows_equal(
        scored_rows,
        [
            {"doc_id": doc_id, "text": text} | reference_text_stats(text)
            for doc_id, text in docs
        ],
    )
    scores = {row["doc_id"]: row["quality"] for row in scored_rows}
    assert all(scores[doc_id] > 0.9 for doc_id in [*range(10, 50), 9008, 9009])
    assert all(scores[doc_id] < 0.1 for doc_id in (1, 2, 9004, 9006, 9007))
    assert scores[9001] == scores[9002] == scores[9003] == 0


def test_recovers_rule_accuracies_and_downweights_noisy_rule(spark):
    rng = np.random.default_rng(1)
    flag_rates = np.array([[0.01, 0.02, 0.03, 0.4], [0.9, 0.8, 0.7, 0.5]])
    is_bad = (rng.random(20_000) < 0.3).astype(int)
    votes = np.where(rng.random((20_000, 4)) < flag_rates[is_bad], -1, 1) * (
        rng.random((20_000, 4)) < 0.8
    )
    votes_df = create_small_df(
        spark, ({"votes": row} for row in votes.tolist()), "votes array<int>"
    )
    model = estimate_accuracies(
        votes_df, [Rule(name, "junk", "0", 0, 0) for name in "abcd"]
    )
    assert model.alarms == pytest.approx(
        flag_rates, abs=0.03
    ) and model.shares == pytest.approx([0.7, 0.3], abs=0.02)
    cases_df = spark.sql(
        "SELECT explode(array(array(1, 1, 0, -1), array(-1, -1, 0, 1))) AS votes"
    )
    good_doc_posterior, bad_doc_posterior = (
        row[0] for row in cases_df.select(model.posterior("votes")).collect()
    )
    assert good_doc_posterior > 0.95 and bad_doc_posterior < 0.05


def reference_posteriors(doc_votes):
    """Return each document's posterior probability of being good, using expectation-maximisation over votes keyed by rule name."""
    rules = quality.RULES
    prior_weight = quality.PRIOR_TEXTS
    labels = ["good", *{rule.defect for rule in rules}]
    posteriors = [dict.fromkeys(labels, 0.0) for _ in doc_votes]
    for _ in range(60):
        joint_probs = [{} for _ in doc_votes]
        for label in labels:
            prior = (
                quality.PRIOR_GOOD_SHARE
                if label == "good"
                else (1 - quality.PRIOR_GOOD_SHARE) / (len(labels) - 1)
            )
            class_weight, likelihoods = (
                sum(posterior[label] for posterior in posteriors)
                + prior_weight * prior,
                {},
            )
            for rule in rules:
                vote_counts = Counter()
                targets_label = rule.defect == label
                for votes, posterior in zip(doc_votes, posteriors):
                    vote_counts[votes[rule.name]] += posterior[label]
                flag_count = vote_counts[-1] + prior_weight * (
                    quality.PRIOR_DETECTION
                    if targets_label
                    else quality.PRIOR_FALSE_ALARM
                )
                flag_rate = max(
                    flag_count / (vote_counts[-1] + vote_counts[1] + prior_weight),
                    targets_label * quality.MIN_DETECTION,
                )
                likelihoods |= {
                    (rule.name, -1): flag_rate,
                    (rule.name, 0): 1,
                    (rule.name, 1): 1 - flag_rate,
                }
            for votes, joint in zip(doc_votes, joint_probs):
                joint[label] = class_weight * math.prod(
                    likelihoods[vote] for vote in votes.items()
                )
        posteriors = [
            {label: joint[label] / sum(joint.values()) for label in labels}
            for joint in joint_probs
        ]
    return [posterior["good"] for posterior in posteriors]


def test_posteriors_and_kept_flags_match_reference(spark, data_dir):
    vote_rows = (
        score_quality(queries.read(spark, data_dir, "documents"))
        .select("doc_id", "votes")
        .collect()
    )
    rows_by_id = index_by("doc_id", queries.document_quality(spark, data_dir))
    for row, posterior in zip(
        vote_rows, reference_posteriors([row.votes for row in vote_rows])
    ):
        actual = rows_by_id[row.doc_id]
        assert actual["quality"] == pytest.approx(
            posterior * (actual["n_words"] > 0), abs=1e-3
        )
        assert actual["kept"] == (posterior >= 0.5 and not actual["base_failed"])


def test_empty_input(spark):
    assert collect_results(score_quality(documents(spark, []))) == []


def test_query_matches_reference_stats_and_held_out_labels(spark, data_dir):
    rows_by_id = index_by("doc_id", queries.document_quality(spark, data_dir))
    for row in read_parquet_records(data_dir, "documents"):
        assert (
            reference_text_stats(row["text"]).items()
            <= rows_by_id[row["doc_id"]].items()
        )
    labels = [
        row
        for row in read_parquet_records(data_dir, "labels")
        if not rows_by_id[row["doc_id"]]["base_failed"]
    ]
    assert sum(
        rows_by_id[row["doc_id"]]["kept"] == row["quality"] for row in labels
    ) >= 0.98 * len(labels)
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
