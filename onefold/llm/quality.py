"""Quality filtering by weak supervision.

Each rule evaluates one text metric and votes good, votes bad or abstains. No labels are
needed: expectation-maximisation estimates each rule's accuracy from the agreement between rules
(Dawid and Skene, 1979). A text is then scored by its posterior probability of being good, so an
unreliable rule cannot veto it.

Texts have different kinds of defect, and each rule detects only one. A single bad class would be
dominated by the most common defect, making the rules for all others look unreliable. The latent
label is therefore either "good" or one of the rules' defects.

Texts pass through Python once. The model is fitted on all rows, aggregated into counts per vote pattern.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, map_from_arrays, when

from onefold.llm.batches import (
    Words,
    to_struct_array,
    batch_udf,
    byte_lookup_table,
    factorize_by_row,
    span_coverage_mask,
    mix64,
    offsets_to_row_indices,
    sum_by_row,
    window_hashes,
    window_starts,
)
from onefold.llm.rows import (
    DOC_KEY,
    join_results,
    conclude,
    to_keyed_texts,
    text_or_empty,
    add_struct_fields,
)

REPEAT_WINDOW = 5
# There are at most 3 ** MAX_RULES vote patterns, which bounds the rows collected to the driver.
MAX_RULES = 12
# Priors for a rule's rate of bad votes on texts with its defect, its rate on all other texts, and
# the fraction of good texts. Each prior has a pseudo-count of ``PRIOR_TEXTS`` texts.
PRIOR_DETECTION = 0.8
PRIOR_FALSE_ALARM = 0.005
PRIOR_GOOD_SHARE = 0.8
PRIOR_TEXTS = 20
# Lower bound on estimated detection rates, so that a defect label cannot drift to represent clean texts.
MIN_DETECTION = 0.25

# Metrics that count the characters in a given set.
CHARACTER_SETS = {
    "n_symbols": "#*$%&|<>",
    "n_marks": string.punctuation,
    "n_shouts": "!?",
    "n_digits": string.digits,
    "n_capitals": string.ascii_uppercase,
}
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    *CHARACTER_SETS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
]


@dataclass(frozen=True)
class Rule:
    """Votes good if the SQL expression ``figure`` is at most ``good``, bad if it exceeds ``bad``, else abstains."""

    name: str
    defect: str
    figure: str
    good: float
    bad: float

    def vote(self) -> Column:
        metric = expr(self.figure)
        return when(metric <= self.good, 1).when(metric > self.bad, -1).otherwise(0)


RULES = (
    Rule("few_words", "not_prose", "-n_words", good=-50, bad=-10),
    Rule(
        "odd_word_length",
        "not_prose",
        "abs(try_divide(word_chars, n_words) - 6)",
        good=3,
        bad=4,
    ),
    Rule("digits", "not_prose", "try_divide(n_digits, word_chars)", good=0.1, bad=0.3),
    Rule("symbols", "markup", "try_divide(n_symbols, n_words)", good=0.05, bad=0.1),
    Rule("punctuation", "markup", "try_divide(n_marks, n_words)", good=0.4, bad=0.6),
    Rule(
        "exclamations", "shouting", "try_divide(n_shouts, n_words)", good=0.05, bad=0.2
    ),
    Rule(
        "capitals", "shouting", "try_divide(n_capitals, word_chars)", good=0.15, bad=0.3
    ),
    Rule(
        "repeated_lines",
        "repetition",
        "try_divide(n_dup_lines, n_lines)",
        good=0.1,
        bad=0.3,
    ),
    Rule(
        "repeated_phrases",
        "repetition",
        "try_divide(n_repeat_words, n_words)",
        good=0.1,
        bad=0.2,
    ),
    Rule(
        "stutter", "repetition", "try_divide(n_stutters, n_words)", good=0.05, bad=0.15
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The probability of each latent label ("good" first), and of each rule voting bad given that label."""

    labels: list[str]
    shares: np.ndarray
    alarms: np.ndarray

    def posterior(self, votes_col: str) -> Column:
        """Return the posterior probability that a text is good, given the array column ``votes_col``."""
        joint_terms = []
        for class_prob, bad_vote_probs in zip(
            self.shares.tolist(), self.alarms.tolist()
        ):
            factors = (
                f"array({p_bad}D, 1D, {1 - p_bad}D)[{votes_col}[{rule_index}] + 1]"
                for rule_index, p_bad in enumerate(bad_vote_probs)
            )
            joint_terms.append(" * ".join([f"{class_prob}D", *factors]))
        return expr(f"{joint_terms[0]} / ({' + '.join(joint_terms)})")


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the metrics from ``add_text_metrics``, the ``votes`` per rule (1, 0 or -1) and the posterior ``quality``.

    A rule abstains when its metric is undefined. A text without words has quality 0. Duplicate rows
    are each counted when fitting the model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
    metrics_df = conclude(
        docs.sparkSession,
        "text-figures",
        lambda: add_text_metrics(to_keyed_texts(docs, id_col, text_col)).drop("text"),
    )
    votes_df = metrics_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    model = estimate_accuracies(votes_df, rules)
    result_columns = {
        "quality": when(votes_df.n_words > 0, model.posterior("votes")).otherwise(0.0),
        "votes": map_from_arrays(lit([rule.name for rule in rules]), "votes"),
    }
    return join_results(
        docs,
        votes_df.dropDuplicates(DOC_KEY).withColumns(result_columns),
        id_col,
        text_col,
    )


def estimate_accuracies(
    votes_df: DataFrame,
    rules: Sequence[Rule],
    max_steps: int = 500,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the label model to the ``votes`` array column. Empty input returns the prior."""
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([pattern for pattern, _ in patterns], int).reshape(-1, len(rules))
    pattern_counts = np.array([count for _, count in patterns], float)
    labels = ["good", *dict.fromkeys(rule.defect for rule in rules)]
    targets_label = np.array(
        [[rule.defect == label for rule in rules] for label in labels]
    )
    prior_bad_vote_probs = np.where(targets_label, PRIOR_DETECTION, PRIOR_FALSE_ALARM)
    prior_class_probs = np.where(
        targets_label.any(axis=1),
        (1 - PRIOR_GOOD_SHARE) / (len(labels) - 1),
        PRIOR_GOOD_SHARE,
    )

    def smooth_rate(
        count: np.ndarray, total: np.ndarray, prior: np.ndarray
    ) -> np.ndarray:
        return (count + PRIOR_TEXTS * prior) / (total + PRIOR_TEXTS)

    # Expected number of texts for each (label, vote pattern) pair.
    expected = np.zeros((len(labels), len(pattern_counts)))
    for _ in range(max_steps):
        class_probs = smooth_rate(
            expected.sum(axis=1), expected.sum(), prior_class_probs
        )
        bad_vote_probs = np.maximum(
            smooth_rate(
                expected @ (votes < 0), expected @ (votes != 0), prior_bad_vote_probs
            ),
            targets_label * MIN_DETECTION,
        )
        joint = class_probs[:, None] * np.exp(
            np.log(bad_vote_probs) @ (votes < 0).T
            + np.log1p(-bad_vote_probs) @ (votes > 0).T
        )
        previous = expected
        expected = pattern_counts * joint / joint.sum(axis=0)
        if np.abs(expected - previous).sum() <= tolerance * pattern_counts.sum():
            break
    return LabelModel(labels, class_probs, bad_vote_probs)


def add_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``METRIC_COLUMNS``, computed over each full text. All are 0 for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words in five-word windows that occur more than once in the text, and ``n_stutters``
    the words that repeat the previous word.
    """
    metrics_udf = batch_udf(
        _compute_text_metrics, ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    )
    return add_struct_fields(docs, metrics_udf(text_or_empty(text_col)))


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    _, codes = words.encoded()
    starts = window_starts(words.bounds, REPEAT_WINDOW)
    hashes = window_hashes(mix64(codes.astype(np.uint64) + 1), REPEAT_WINDOW)
    window_codes = factorize_by_row(
        hashes[starts], offsets_to_row_indices(words.bounds)[starts]
    )
    repeat_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    bigram_starts = window_starts(words.bounds, 2)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    ]

    def count_per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(offsets))

    def count_matching_bytes(byte_set: bytes) -> np.ndarray:
        return count_per_text(
            np.flatnonzero(byte_lookup_table(byte_set).take(words.data)), words.offsets
        )

    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=sum_by_row(words.ends - words.starts, words.bounds)
        - count_matching_bytes(bytes(range(0x80, 0xC0))),
        **{
            name: count_matching_bytes(chars.encode())
            for name, chars in CHARACTER_SETS.items()
        },
        n_lines=np.array([len(lines) for lines in lines_by_text]),
        n_dup_lines=np.array([len(lines) - len(set(lines)) for lines in lines_by_text]),
        n_repeat_words=sum_by_row(
            span_coverage_mask(
                repeat_starts, repeat_starts + REPEAT_WINDOW, len(codes)
            ),
            words.bounds,
        ),
        n_stutters=count_per_text(
            bigram_starts[codes[bigram_starts] == codes[bigram_starts + 1]],
            words.bounds,
        ),
    )
