"""Training and test data built from manual review labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, greatest, least, max_by, struct

from onefold.functions.logic import first_matching_case
from onefold.operators.joins import lookup_join

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# One in every FOLDS labelled rows is held out for testing.
FOLDS = 5


def fold(id_col: str) -> Column:
    """Assign each row to the train, test or unlabelled split based on its id and ``label`` column."""
    fold_conditions = {
        UNLABELLED: col("label").isNull(),
        TEST: col(id_col) % FOLDS == 0,
    }
    return first_matching_case(fold_conditions, TRAIN).alias("fold")


def build_labelled_pairs(reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Return ``(id_a, id_b, label, fold)`` with the latest non-null label for each pair of known customers."""
    pair_key = [
        least("customer_a", "customer_b").alias("id_a"),
        greatest("customer_a", "customer_b").alias("id_b"),
    ]
    latest_labels = (
        reviews.filter("same_person IS NOT NULL AND customer_a != customer_b")
        .groupBy(*pair_key)
        .agg(max_by("same_person", struct("reviewed_at", "review_id")).alias("label"))
    )
    return join_pair_records(latest_labels, customers.select("customer_id")).select(
        "id_a", "id_b", "label", fold("id_b")
    )


def join_pair_records(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Join both customer records to each pair as the structs ``a`` and ``b``."""
    joined = pairs
    for side, other_side in ("ab", "ba"):
        records = customers.selectExpr(
            f"customer_id AS id_{side}", f"struct(*) AS {side}"
        )
        joined = lookup_join(
            joined,
            records,
            [f"id_{side}"],
            "inner",
            by=f"id_{other_side}",
            keys_like=pairs,
        )
    return joined


def held_out_accuracy(df: DataFrame, **predictions: Column) -> dict[str, float | None]:
    """Return each named prediction's accuracy against ``label`` on the test split (``None`` if it is empty)."""
    accuracy_cols = [
        avg(prediction.eqNullSafe(col("label")).cast("int")).alias(name)
        for name, prediction in predictions.items()
    ]
    return df.filter(col("fold") == TEST).agg(*accuracy_cols).first().asDict()
