"""Logistic regression classifier that predicts whether two customer records are the same person.

Each field of a pair is reduced to an agreement level. Training then needs only the pair count
per combination of levels, so the training table is bounded regardless of the number of pairs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, struct

from onefold.functions.text import fold_accents
from onefold.learning.labels import TRAIN, fold, held_out_accuracy, join_pair_records
from onefold.operators.frames import union_all
from onefold.operators.matching import KEY_TYPES
from onefold.operators.screening import (
    generate_candidate_pairs,
    is_confident,
    score_pairs,
)
from onefold.sources.scratch import stage
from onefold.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Fields to compare, each with the maximum edit distance that still counts as a typo.
MAX_EDITS_BY_FIELD = {
    "doc_no": 1,
    "first_name": 1,
    "last_name": 1,
    "email": 0,
    "phone": 1,
    "address": 0,
    "city": 0,
    "birth_date": 2,
}
# Agreement levels. The level is null if the field is missing from either record.
EQUAL, CLOSE, DIFFERENT = LEVELS = (0, 1, 2)
REGULARISATION = 0.002


@dataclass(frozen=True)
class PairModel:
    """Model coefficients: the log odds added to ``intercept`` for each field and agreement level."""

    intercept: float
    weights: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the match probability for a row produced by ``compare_pairs``."""
        terms = [
            f"coalesce(get(array({', '.join(f'{weight!r}D' for weight in weights)}), {field}), 0)"
            for field, weights in self.weights.items()
        ]
        return 1 / (1 + exp(-(expr(" + ".join(terms)) + self.intercept)))


def normalize_match_fields(customers: DataFrame) -> DataFrame:
    """Select the match fields of cleaned customers as lowercase strings without accents."""
    return customers.select(
        "customer_id",
        *(
            fold_accents(col(field).cast("string")).alias(field)
            for field in MAX_EDITS_BY_FIELD
        ),
    )


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Replace the ``normalize_match_fields`` records ``a`` and ``b`` of each pair with per-field agreement levels."""

    def agreement_level_sql(field: str) -> str:
        a, b = f"a.{field}", f"b.{field}"
        is_abbreviation = (
            f"startswith({a}, rtrim('.', {b})) OR startswith({b}, rtrim('.', {a}))"
        )
        return f"""CASE
            WHEN {a} = {b} THEN {EQUAL}
            WHEN {is_abbreviation} OR levenshtein({a}, {b}, {MAX_EDITS_BY_FIELD[field]}) >= 0 THEN {CLOSE}
            WHEN {a} != {b} THEN {DIFFERENT}
        END AS {field}"""

    return pairs.selectExpr(
        *pairs.drop("a", "b").columns, *map(agreement_level_sql, MAX_EDITS_BY_FIELD)
    )


def train_pair_model(comparisons: DataFrame) -> PairModel:
    """Fit the model on labelled output of ``compare_pairs``.

    Two synthetic examples are added, one with all fields equal and one with all fields different,
    so that the model is usable even if the labels do not cover both classes.
    """
    patterns = comparisons.groupBy(*MAX_EDITS_BY_FIELD, "label").count()
    synthetic_rows = [
        dict.fromkeys(MAX_EDITS_BY_FIELD, level) | {"label": level == EQUAL, "count": 1}
        for level in (EQUAL, DIFFERENT)
    ]
    patterns = patterns.unionByName(
        create_small_df(
            comparisons.sparkSession, synthetic_rows, patterns.schema.toDDL()
        )
    )
    indicators = expr(
        f"array({', '.join(f'double({field} <=> {level})' for field in MAX_EDITS_BY_FIELD for level in LEVELS)})"
    )
    # There are at most 2 * 4 ** 8 patterns. A single sorted partition keeps floating-point sums deterministic.
    sorted_patterns = patterns.repartition(1).sortWithinPartitions(*patterns.columns)
    examples = stage(
        sorted_patterns.select(
            indicators.alias("features"), col("label").cast("double"), "count"
        ),
        "patterns",
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, standardization=False, tol=1e-4
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    weights = (
        model.coefficients.toArray()
        .reshape(len(MAX_EDITS_BY_FIELD), len(LEVELS))
        .tolist()
    )
    return PairModel(model.intercept, dict(zip(MAX_EDITS_BY_FIELD, weights)))


def classify_pairs(
    profiles: DataFrame, labelled_pairs: DataFrame, customers: DataFrame
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return match probabilities for candidate and labelled pairs, and the model and fixed-rule test accuracy.

    The model is trained first. Candidate pairs far outnumber customers, so the join that generates
    them also outputs both records, and the pairs are scored inline.
    """
    records = normalize_match_fields(customers).select(
        "customer_id", struct(*MAX_EDITS_BY_FIELD).alias("record")
    )
    enriched_profiles = stage(profiles.join(records, "customer_id"), "comparable")

    def build_comparisons(pairs: DataFrame, *extra_cols: str | Column) -> DataFrame:
        return compare_pairs(
            pairs.select(
                "id_a",
                "id_b",
                *extra_cols,
                col("a.record").alias("a"),
                col("b.record").alias("b"),
            )
        )

    is_candidate = expr(" OR ".join(f"same_{key}" for key in KEY_TYPES)).alias(
        "is_candidate"
    )
    reviewed = score_pairs(join_pair_records(labelled_pairs, enriched_profiles))
    reviewed = stage(
        build_comparisons(
            reviewed, "label", "fold", is_candidate, is_confident().alias("by_rule")
        ),
        "reviewed",
    )
    model = train_pair_model(reviewed.filter(col("fold") == TRAIN))
    accuracy = held_out_accuracy(
        reviewed, model=model.probability() >= 0.5, fixed_rule=col("by_rule")
    )
    log.info("Accuracy on held-out pairs: %s", accuracy)

    pairs = union_all(
        [
            build_comparisons(generate_candidate_pairs(enriched_profiles)),
            reviewed.filter("NOT is_candidate"),
        ]
    )
    scored = pairs.select("id_a", "id_b", model.probability().alias("probability"))
    scored = scored.join(labelled_pairs.drop("fold"), ["id_a", "id_b"], "left")
    predicted = (col("probability") >= 0.5).alias("predicted")
    return (
        scored.select("id_a", "id_b", fold("id_b"), "label", "probability", predicted),
        accuracy,
    )
