"""Customer grouping with match rules learned from manual review labels.

A rule is a set of features on which two records must be equal, such as phone and given name. Each
learned rule becomes an additional match key, so grouping needs no pairwise comparison and its cost
stays linear even for a placeholder value shared by millions of rows.
"""

from __future__ import annotations

import logging
from collections import Counter
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    isnull,
    lit,
    regexp_substr,
    substring,
    when,
)

from onefold.functions.text import fold_accents
from onefold.learning.labels import TRAIN, held_out_accuracy, join_pair_records
from onefold.operators.components import find_components_by_keys
from onefold.operators.frames import melt, alias_columns
from onefold.operators.joins import lookup_join
from onefold.operators.matching import (
    CONTACT_FIELDS,
    MATCH_KEY_COLUMNS,
    KEY_TYPES,
    customer_groups,
    match_key_columns,
    assign_groups,
)
from onefold.session import run_in_parallel
from onefold.sources.scratch import stage

log = logging.getLogger(__name__)

Rule = tuple[str, ...]

# How strongly each feature identifies a person. Reviewers only see suspected duplicates, so their
# labels cannot show that a rule such as "same surname" would merge unrelated customers. A rule is
# therefore considered only if its features sum to at least MIN_SELECTIVITY. Any contact may belong
# to an office, so contacts that are private to one household score higher.
SELECTIVITY = {
    **{f"private_{contact}": 3 for contact in KEY_TYPES},
    **dict.fromkeys((*KEY_TYPES, "birth", "address", "given", "surname"), 1),
    "initial": 0,
}
MIN_SELECTIVITY = 3
MAX_RULE_FEATURES = 3
# Cost of a false positive relative to a false negative; higher because merges propagate transitively.
WRONG_MERGE_COST = 2
# A rule's gain must exceed this threshold, so that a few mislabelled pairs cannot create a rule.
MIN_GAIN = 1
# Default maximum number of distinct given names for a contact to count as private.
MAX_HOUSEHOLD_NAMES = 10


def extract_match_features(customers: DataFrame) -> DataFrame:
    """Extract the features used by match rules from cleaned customers."""

    def extract_name_token(column: str) -> Column:
        return regexp_substr(fold_accents(col(column)), lit(r"\p{L}{4,}|\p{L}{2,}\z"))

    columns = match_key_columns(*map(col, CONTACT_FIELDS)) | {
        "birth": col("birth_date").cast("string"),
        "address": fold_accents(col("address")),
        "given": extract_name_token("first_name"),
        "surname": extract_name_token("last_name"),
        "initial": substring(fold_accents(col("first_name")), 1, 1),
    }
    return customers.select("customer_id", *alias_columns(columns))


def with_private_contacts(features: DataFrame, max_household_names: int) -> DataFrame:
    """Add a ``private_<contact>`` copy of each contact feature, set to null where the value is widely shared."""
    contacts = melt(
        features,
        ["given"],
        {contact: col(contact) for contact in KEY_TYPES},
        *MATCH_KEY_COLUMNS,
    )
    name_counts = contacts.groupBy(*MATCH_KEY_COLUMNS).agg(
        count_distinct("given").alias("names")
    )
    shared_contacts = stage(
        name_counts.filter(col("names") > max_household_names), "widely-shared"
    )
    result = features
    for contact in KEY_TYPES:
        shared_values = shared_contacts.filter(col("key_type") == contact).selectExpr(
            f"key_value AS {contact}", "names"
        )
        result = lookup_join(
            result, shared_values, [contact], by="customer_id", keys_like=features
        )
        result = result.withColumn(
            f"private_{contact}", when(isnull("names"), col(contact))
        ).drop("names")
    return result


def learn_rules(labelled_pairs: DataFrame, features: DataFrame) -> list[Rule]:
    """Greedily select the rule with the highest gain on the pairs not yet covered by an earlier rule.

    Few reviewed pairs share an office contact, so a rule of contact plus full name is also selected
    if its gain exceeds ``MIN_GAIN`` on all pairs and is non-negative on the uncovered pairs.

    Pairs are aggregated in Spark to a count per agreement pattern; only those 2 ** 12 counts are collected.
    """
    agreements = [
        expr(f"coalesce(a.{feature} = b.{feature}, false) AS {feature}")
        for feature in SELECTIVITY
    ]
    gains: Counter[frozenset[str]] = Counter()
    for row in (
        join_pair_records(labelled_pairs, features)
        .groupBy(*agreements, "label")
        .count()
        .collect()
    ):
        pattern = frozenset(feature for feature in SELECTIVITY if row[feature])
        gains[pattern] += row["count"] * (1 if row.label else -WRONG_MERGE_COST)

    def compute_gain(rule: Rule) -> int:
        return sum(
            value for pattern, value in gains.items() if pattern.issuperset(rule)
        )

    candidates = [
        rule
        for size in range(MAX_RULE_FEATURES, 0, -1)
        for rule in combinations(SELECTIVITY, size)
        if sum(SELECTIVITY[feature] for feature in rule) >= MIN_SELECTIVITY
    ]
    full_name_rules = [
        rule
        for contact in KEY_TYPES
        if compute_gain(rule := (contact, "given", "surname")) > MIN_GAIN
    ]
    rules = []
    while compute_gain(best_rule := max(candidates, key=compute_gain)) > MIN_GAIN:
        rules.append(best_rule)
        gains = Counter(
            {
                pattern: value
                for pattern, value in gains.items()
                if not pattern.issuperset(best_rule)
            }
        )
    return rules + [
        rule
        for rule in full_name_rules
        if rule not in rules and compute_gain(rule) >= 0
    ]


def group_by_rules(features: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return ``(customer_id, group_id, group_size)``, where groups are connected components of rule matches."""
    ids = features.select("customer_id")
    if not rules:
        return ids.selectExpr(
            "customer_id", "customer_id AS group_id", "1L AS group_size"
        )
    # Cleaned values never contain a newline, so it is a safe delimiter for composite keys.
    keys = {"_".join(rule): expr(" || '\\n' || ".join(rule)) for rule in rules}
    components = find_components_by_keys(
        melt(features, ["customer_id"], keys, *MATCH_KEY_COLUMNS),
        "customer_id",
        MATCH_KEY_COLUMNS,
    )
    return assign_groups(ids, components, "customer_id")


def learn_customer_groups(
    labelled_pairs: DataFrame,
    customers: DataFrame,
    max_household_names: int = MAX_HOUSEHOLD_NAMES,
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return each cleaned customer's learned group and its baseline ``rule_group_id`` from shared keys alone.

    The second return value is the accuracy of each grouping on held-out pairs.
    """

    def group_by_learned_rules() -> DataFrame:
        features = with_private_contacts(
            stage(extract_match_features(customers), "traits"), max_household_names
        )
        rules = learn_rules(labelled_pairs.filter(col("fold") == TRAIN), features)
        log.info("Learned match rules: %s", rules)
        return group_by_rules(features, rules)

    def group_by_shared_keys() -> DataFrame:
        return customer_groups(customers).selectExpr(
            "customer_id", "group_id AS rule_group_id"
        )

    learned_groups, baseline_groups = run_in_parallel(
        customers.sparkSession, group_by_learned_rules, group_by_shared_keys
    )
    groups = stage(
        learned_groups.join(baseline_groups, "customer_id"), "learned-groups"
    )
    accuracy = held_out_accuracy(
        join_pair_records(labelled_pairs, groups),
        model=expr("a.group_id = b.group_id"),
        fixed_rule=expr("a.rule_group_id = b.rule_group_id"),
    )
    log.info("Accuracy of the groupings on held-out pairs: %s", accuracy)
    return groups, accuracy
