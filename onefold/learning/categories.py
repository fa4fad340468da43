"""Naive Bayes prediction of a product's category from the words in its name.

The model is a DataFrame with one row per word and category, so it never has to fit on one machine.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
)

from onefold.functions.text import fold_accents
from onefold.learning.labels import TRAIN, fold, held_out_accuracy
from onefold.operators.joins import lookup_join, tiled_join
from onefold.sources.scratch import stage, stage_measured

log = logging.getLogger(__name__)

# Additive smoothing: the pseudo-count per word, distributed across categories in proportion to their size.
SMOOTHING = 4.0


def suggest_categories(
    products: DataFrame,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return ``(product_id, fold, label, predicted)`` for products with a name, and the held-out accuracy."""
    named_products = products.filter("product_name IS NOT NULL").select(
        "product_id",
        fold_accents(col("product_name")).alias("name"),
        lower("category").alias("label"),
    )
    named_products = stage(
        named_products.withColumn("fold", fold("product_id")), "named-products"
    )
    word = explode(array_distinct(regexp_extract_all("name", lit(r"\p{L}+"), 0))).alias(
        "word"
    )
    training = named_products.filter(col("fold") == TRAIN)
    category_sizes, metrics = stage_measured(
        training.groupBy("label").agg(count("*").alias("size")),
        "categories",
        products=coalesce(F.sum("size"), lit(1)),
        commonest=min_by("label", struct(-col("size"), "label")),
    )
    log_odds = _compute_word_log_odds(
        training.select("label", word), category_sizes, metrics["products"]
    )
    predictions = _predict_categories(
        stage(
            named_products.select("name").distinct().select("name", word), "name-words"
        ),
        log_odds,
    )
    predicted = coalesce("best", lit(metrics["commonest"])).alias("predicted")
    result = lookup_join(named_products, predictions, ["name"], by="product_id").select(
        "product_id", "fold", "label", predicted
    )
    result = stage(result, "suggested")
    accuracy = held_out_accuracy(result, model=col("predicted"))
    log.info("Accuracy on held-out products: %s", accuracy)
    return result, accuracy


def _compute_word_log_odds(
    labelled_words: DataFrame, category_sizes: DataFrame, num_products: int
) -> DataFrame:
    """Compute the category's log prior and the word's log-odds contribution for each observed (word, category)."""
    counts = labelled_words.groupBy("word", "label").count()
    counts = lookup_join(
        counts, category_sizes, ["label"], "inner", by="word", keys_like=labelled_words
    )
    category_share = col("size") / num_products
    # Use decimals for deterministic sums; floating-point addition is order-dependent.
    prior = F.log(category_share).cast("decimal(18,9)")
    lift = log1p(col("count") / (SMOOTHING * category_share)).cast("decimal(18,9)")
    return stage(
        counts.select("word", "label", prior.alias("prior"), lift.alias("lift")),
        "word-evidence",
    )


def _predict_categories(words: DataFrame, log_odds: DataFrame) -> DataFrame:
    """Return the top-scoring category per distinct name. Common words skew both sides of the join."""
    word_scores = tiled_join(words, log_odds, ["word"])
    scores = word_scores.groupBy("name", "label").agg(
        (F.max("prior") + F.sum("lift")).alias("score")
    )
    return scores.groupBy("name").agg(
        min_by("label", struct(-col("score"), "label")).alias("best")
    )
