"""Data profiling with sketches, whose memory use and shuffle size do not grow with the row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    lower,
    percentile_approx,
    pmod,
    substring,
)

from onefold.functions.money import sum_amounts
from onefold.model import MONEY
from onefold.operators.frames import melt, union_all
from onefold.operators.matching import CONTACT_FIELDS, extract_match_keys
from onefold.sources.scratch import stage

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
HLL_BITS = 15
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Amounts beyond this magnitude can lose precision when cast to double and back.
MAX_DOUBLE_SAFE_AMOUNT = 10**13
NUM_HASH_BUCKETS = 2**17


def key_cardinality(customers: DataFrame) -> DataFrame:
    """Count cleaned customers with a match key and estimate the distinct keys, per city and key type."""
    normalized = customers.withColumn("city", coalesce(lower("city"), lit("")))
    estimate = hll_sketch_estimate(hll_sketch_agg("key_value", HLL_BITS))
    return (
        extract_match_keys(normalized, "city")
        .groupBy("city", "key_type")
        .agg(
            count("*").alias("holders"),
            least(estimate, count("*")).alias("distinct_keys"),
        )
    )


def monthly_quantiles(invoices_by_side: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count, sum and approximate quantiles per table and month; each quantile is an actual invoice total."""
    month = coalesce(substring(col("issued_date").cast("string"), 1, 7), lit("unknown"))
    group_cols = ["side", "issue_month"]
    totals = union_all(
        invoices.select(lit(side).alias("side"), month.alias("issue_month"), "total")
        for side, invoices in invoices_by_side.items()
    )
    total_as_double = col("total").cast("double")
    result = totals.groupBy(*group_cols).agg(
        count("*").alias("invoices"),
        sum_amounts("total").alias("total"),
        percentile_approx(
            total_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    # The sketch uses doubles, so join back to recover exact values for the few amounts that lose precision.
    large_totals = totals.filter(
        ~col("total").between(-MAX_DOUBLE_SAFE_AMOUNT, MAX_DOUBLE_SAFE_AMOUNT)
    )
    exact_totals = large_totals.groupBy(
        *group_cols, total_as_double.alias("estimate")
    ).agg(F.min("total").alias("exact"))
    for index, name in enumerate(QUANTILES):
        result = (
            result.withColumn("estimate", col("estimates")[index])
            .join(exact_totals, [*group_cols, "estimate"], "left")
            .withColumn(name, coalesce("exact", col("estimate").try_cast(MONEY)))
            .drop("estimate", "exact")
        )
    return result.drop("estimates")


def frequent_values(
    contacts: DataFrame, support_denominator: int = 10_000, min_count: int = 5
) -> DataFrame:
    """Find values that occur at least ``min_count`` times and in at least ``1 / support_denominator`` of a field's non-null rows.

    The first pass counts values in a fixed number of hash buckets. At most ``support_denominator`` buckets
    per field can reach the threshold, and the second pass computes exact counts only for their values.
    """
    values = melt(
        contacts,
        [],
        {field: col(field) for field in CONTACT_FIELDS},
        "field",
        "field_value",
    )
    values = values.withColumn(
        "counter", pmod(F.hash("field_value"), lit(NUM_HASH_BUCKETS))
    )
    bucket_counts = stage(values.groupBy("field", "counter").count(), "counters")
    thresholds = bucket_counts.groupBy("field").agg(
        greatest(F.sum("count") / support_denominator, lit(min_count)).alias(
            "threshold"
        )
    )
    candidate_buckets = (
        bucket_counts.join(thresholds, "field")
        .filter("count >= threshold")
        .drop("count")
    )
    return (
        values.join(broadcast(candidate_buckets), ["field", "counter"])
        .groupBy("field", "field_value", "threshold")
        .agg(count("*").alias("holders"))
        .filter("holders >= threshold")
        .drop("threshold")
    )
