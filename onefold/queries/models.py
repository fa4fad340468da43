"""Queries that use trained models to match customers and categorize products.

Each model's accuracy on held-out labels is written to ``output_dir`` as the report ``test_accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.learning import categories, classifier, grouping, weights
from onefold.learning.labels import build_labelled_pairs
from onefold.model import CUSTOMERS, PAIR_REVIEWS, PRODUCTS
from onefold.operators import screening
from onefold.operators.cleansing import clean
from onefold.queries.inputs import read_cleaned, raw, read_resolved
from onefold.session import run_in_parallel
from onefold.sources.scratch import new_scratch_folder, stage
from onefold.sources.tables import read_table, create_small_df, write_report


def _stage_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        build_labelled_pairs(
            read_table(spark, data_dir, PAIR_REVIEWS), raw(spark, data_dir, CUSTOMERS)
        ),
        "labels",
    )


def _stage_training_data(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Stage and return the labelled pairs and the cleaned customers."""
    return run_in_parallel(
        spark,
        lambda: _stage_labels(spark, data_dir),
        lambda: stage(
            read_cleaned(spark, data_dir, CUSTOMERS, weights.FIELDS), "customers"
        ),
    )


def _report_accuracy(
    output_dir: str | None, result: DataFrame, accuracy: dict[str, float | None]
) -> DataFrame:
    spark = result.sparkSession
    rows = ({"method": method, "accuracy": score} for method, score in accuracy.items())
    report = create_small_df(spark, rows, "method string, accuracy double").coalesce(1)
    write_report(
        report, output_dir or new_scratch_folder(spark, "reports"), "test_accuracy"
    )
    return result


def learned_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from manually reviewed pairs how strongly agreement on each field indicates a match."""
    labelled_pairs = _stage_labels(spark, data_dir)
    reviewed_ids = labelled_pairs.selectExpr(
        "stack(2, id_a, id_b) AS customer_id"
    ).distinct()
    reviewed_customers = raw(spark, data_dir, CUSTOMERS).join(
        reviewed_ids, CUSTOMERS.id, "left_semi"
    )
    return weights.compute_match_weights(
        labelled_pairs,
        stage(clean(CUSTOMERS, reviewed_customers, weights.FIELDS), "customers"),
    )


def learned_pair_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the match probability for each candidate or reviewed pair."""
    profiles, training_data = run_in_parallel(
        spark,
        lambda: screening.build_profiles(raw(spark, data_dir, CUSTOMERS)),
        lambda: _stage_training_data(spark, data_dir),
    )
    return _report_accuracy(
        output_dir, *classifier.classify_pairs(profiles, *training_data)
    )


def learned_customer_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group customers using learned rules that avoid merging relatives or customers sharing a placeholder value."""
    return _report_accuracy(
        output_dir,
        *grouping.learn_customer_groups(*_stage_training_data(spark, data_dir)),
    )


def learned_product_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a category for each master product from its name."""
    return _report_accuracy(
        output_dir,
        *categories.suggest_categories(
            read_resolved(spark, data_dir, PRODUCTS).masters()
        ),
    )
