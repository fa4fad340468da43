"""Match weights: how strongly agreement on a field indicates that two records are the same person.

See Fellegi and Sunter, "A theory for record linkage", 1969.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from onefold.learning.labels import join_pair_records
from onefold.operators.frames import aggregate_rows

FIELDS = (
    "doc_no",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "birth_date",
)


def compute_match_weights(labelled_pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute per-field smoothed agreement rates for matches (m) and non-matches (u), and their log2 weights."""

    def agreement_counts_sql(field: str) -> str:
        is_equal = f"lower(string(a.{field})) = lower(string(b.{field}))"
        return f"""
            '{field}' AS field,
            count({is_equal}) FILTER (WHERE label) AS same_pairs,
            count({is_equal}) FILTER (WHERE NOT label) AS other_pairs,
            count_if({is_equal} AND label) AS same_agreeing,
            count_if({is_equal} AND NOT label) AS other_agreeing
        """

    counts = aggregate_rows(
        join_pair_records(labelled_pairs, customers), map(agreement_counts_sql, FIELDS)
    )
    rates = counts.selectExpr(
        "field",
        "same_pairs",
        "other_pairs",
        "(same_agreeing + 1) / (same_pairs + 2) AS m",
        "(other_agreeing + 1) / (other_pairs + 2) AS u",
    )
    return rates.selectExpr(
        "*", "log2(m / u) AS agree_weight", "log2((1 - m) / (1 - u)) AS disagree_weight"
    )
