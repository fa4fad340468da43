"""Queries that detect duplicate customers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.model import CUSTOMERS, PRODUCTS
from onefold.operators import fuzzy, matching, screening
from onefold.queries.inputs import (
    resolve_customers_and_products,
    read_cleaned,
    raw,
    read_resolved,
)
from onefold.reports import merges
from onefold.sources.scratch import new_scratch_folder, stage
from onefold.sources.tables import write_ranked_report


def _read_cleaned_contacts(
    spark: SparkSession, data_dir: str, *more_fields: str
) -> DataFrame:
    return read_cleaned(
        spark, data_dir, CUSTOMERS, [*matching.CONTACT_FIELDS, *more_fields]
    )


def _read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.build_profiles(raw(spark, data_dir, CUSTOMERS))


def customer_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's match keys: document number, email and full phone number."""
    return matching.extract_match_keys(
        _read_cleaned_contacts(spark, data_dir), CUSTOMERS.id
    )


def customer_key_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match keys shared by multiple customers, which are the basis for merging."""
    return matching.find_shared_keys(_read_cleaned_contacts(spark, data_dir))


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components linked by shared match keys."""
    return matching.customer_groups(
        stage(_read_cleaned_contacts(spark, data_dir), "contacts")
    )


def customer_groups_guarded(
    spark: SparkSession, data_dir: str, max_holders: int = 10
) -> DataFrame:
    """Group customers, ignoring placeholder and office keys shared by more than ``max_holders`` customers."""
    return matching.group_customers_with_key_limit(
        stage(_read_cleaned_contacts(spark, data_dir), "contacts"), max_holders
    )


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's group and survivor, matching case-insensitively on product code."""
    return (
        read_resolved(spark, data_dir, PRODUCTS)
        .members()
        .select(PRODUCTS.id, "group_id", "group_size", "survivor_id")
    )


def group_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group size distribution and the number of rows removed by deduplication."""
    return merges.summarize_group_sizes(
        resolve_customers_and_products(spark, data_dir).values()
    )


def duplicate_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of raw customers that share a document number, email or phone under the screening rules."""
    pairs = screening.score_candidate_pairs(_read_profiles(spark, data_dir))
    return pairs.select("id_a", "id_b", "same_doc", "same_email", "same_phone")


def duplicate_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score candidate pairs on shared keys and phonetic name similarity; classify as exact, probable or manual."""
    pairs = screening.score_candidate_pairs(_read_profiles(spark, data_dir))
    return pairs.select("id_a", "id_b", "name_similarity", "score", "pair_class")


def duplicate_review_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a report of all suspected duplicates, strongest match first."""
    report = screening.build_review_report(
        screening.score_candidate_pairs(_read_profiles(spark, data_dir))
    )
    return write_ranked_report(
        report,
        output_dir or new_scratch_folder(spark, "reports"),
        "duplicate_review_report",
        "report_rank",
    )


def implicated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and best match for each customer in a suspected duplicate pair."""
    return screening.summarize_customer_matches(_read_profiles(spark, data_dir))


def confident_pair_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers using only exact and probable pairs, so one shared contact alone cannot cause a merge."""
    return screening.build_confident_groups(_read_profiles(spark, data_dir))


def missed_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs in different groups with the same birth date and a name edit distance of at most 2."""
    customers = stage(
        _read_cleaned_contacts(
            spark, data_dir, "first_name", "last_name", "birth_date"
        ),
        "customers",
    )
    members = matching.assign_groups(
        customers, matching.customer_components(customers), CUSTOMERS.id
    )
    return fuzzy.find_near_name_pairs(members)


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match customers on name and address, regardless of their match keys."""
    return fuzzy.find_similar_pairs(
        read_cleaned(spark, data_dir, CUSTOMERS, ["first_name", "last_name", "address"])
    )
