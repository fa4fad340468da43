"""Screen raw customers for suspected duplicates: candidate pairs, match scores and derived summaries.

A placeholder contact value shared by n customers produces about n^2 / 2 pairs. Only
``score_candidate_pairs`` materializes them, because the pairs are its output. Match counts, best
matches and groups are derived from block sizes and minimum ids, in time linear in the number of customers.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct, when

from onefold.functions.contacts import (
    screening_document,
    screening_email,
    screening_phone,
)
from onefold.functions.logic import sum_columns, first_matching_case
from onefold.functions.phonetics import (
    sound_code,
    phonetic_blocking_keys,
    phonetic_similarity,
)
from onefold.functions.text import full_name
from onefold.operators.components import find_components_by_keys
from onefold.operators.frames import (
    melt,
    alias_columns,
    repartition_by_size,
    repartition_small_input,
)
from onefold.operators.joins import lookup_join, pairs_in_blocks
from onefold.operators.matching import MATCH_KEY_COLUMNS, KEY_TYPES, assign_groups
from onefold.operators.numbering import add_row_number
from onefold.sources.scratch import stage

# Points for each matching field, and the minimum score for a probable duplicate.
KEY_MATCH_POINTS = {"doc": 100, "email": 50, "phone": 40}
NAME_MATCH_POINTS = 20
PROBABLE_MIN_SCORE = 70
# Names match if their phonetic codes agree in at least this many of four positions; see ``phonetic_blocking_keys``.
MIN_MATCHING_POSITIONS = 3
# Pair classification labels.
EXACT_DUPLICATE = "DUPLICADO EXACTO"
PROBABLE_DUPLICATE = "DUPLICADO PROBABLE"
MANUAL_REVIEW = "REVISIÓN MANUAL"

_MASK_COLUMNS = ("mask_1", "mask_2", "mask_3", "mask_4")
_KEY_SETS = [
    keys
    for size in range(1, len(KEY_TYPES) + 1)
    for keys in combinations(KEY_TYPES, size)
]


def build_profiles(raw_customers: DataFrame) -> DataFrame:
    """Stage each customer's screening keys, name as entered and phonetic code for the operators below."""
    name = full_name(col("first_name"), col("last_name"))
    columns = {
        "doc": screening_document(col("doc_no")),
        "email": screening_email(col("email")),
        "phone": screening_phone(col("phone")),
        "name": name,
        "sound": sound_code(name),
    }
    return stage(
        repartition_small_input(raw_customers, "customer_id").select(
            "customer_id", *alias_columns(columns)
        ),
        "profiles",
    )


def generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return one row per pair of profiles that share a key: ``id_a``, ``id_b`` and the structs ``a`` and ``b``."""
    keys = {key_type: col(f"profile.{key_type}") for key_type in KEY_TYPES}
    nested = profiles.select(
        "customer_id", struct(*profiles.drop("customer_id").columns).alias("profile")
    )
    pairs = pairs_in_blocks(
        melt(nested, nested.columns, keys, *MATCH_KEY_COLUMNS),
        MATCH_KEY_COLUMNS,
        "customer_id",
    ).selectExpr(
        "key_type",
        "a.customer_id AS id_a",
        "b.customer_id AS id_b",
        "a.profile AS a",
        "b.profile AS b",
    )
    # Keep each pair only in the block of its highest-priority shared key, to avoid a distinct over all pairs.
    return pairs.filter(
        col("key_type") == first_matching_case(_key_match_flags())
    ).drop("key_type")


def score_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return the candidate pairs with their match flags, names, score and class."""
    return score_pairs(generate_candidate_pairs(profiles)).drop("a", "b")


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Add match flags, names, score and class to pairs whose profiles are in columns ``a`` and ``b``."""
    compared = pairs.select(
        "*",
        *(
            is_match.alias(f"same_{key}")
            for key, is_match in _key_match_flags().items()
        ),
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        phonetic_similarity(col("a.sound"), col("b.sound")).alias("name_similarity"),
    )
    field_scores = [
        when(col(f"same_{key}"), points).otherwise(0)
        for key, points in KEY_MATCH_POINTS.items()
    ]
    field_scores.append(
        when(
            col("name_similarity") >= MIN_MATCHING_POSITIONS, NAME_MATCH_POINTS
        ).otherwise(0)
    )
    classes = {
        EXACT_DUPLICATE: col("same_doc"),
        PROBABLE_DUPLICATE: col("score") >= PROBABLE_MIN_SCORE,
    }
    return compared.withColumn("score", sum_columns(field_scores)).withColumn(
        "pair_class", first_matching_case(classes, MANUAL_REVIEW)
    )


def is_confident() -> Column:
    """Return a condition that is true for scored pairs that need no manual review."""
    return col("pair_class") != MANUAL_REVIEW


def build_review_report(pairs: DataFrame) -> DataFrame:
    """Rank all scored pairs by descending score (``report_rank``), split into consecutive ranges (``section``)."""
    detail_columns = ["name_a", "name_b", "score", "pair_class"]
    order_by = [desc("score"), "id_a", "id_b"]
    ranked = add_row_number(
        pairs.select("id_a", "id_b", *detail_columns),
        order_by,
        "report_rank",
        range_name="section",
    )
    return ranked.select("id_a", "id_b", "report_rank", *detail_columns, "section")


def summarize_customer_matches(profiles: DataFrame) -> DataFrame:
    """Return the match count, confident match count and best match for each customer in a candidate pair.

    A block contains the customers that agree on a set of keys and, optionally, on a phonetic key.
    Matches are counted by inclusion-exclusion over the sizes of a customer's blocks. The best match
    is the lowest other id in the customer's highest-scoring shared block.
    """
    blocking_rules = _get_blocking_rules()
    block_key = ["kind", "value"]
    # Repartition before exploding, since each customer produces up to one row per blocking rule.
    candidates = repartition_by_size(
        _keep_shared_keys(profiles), ["customer_id"], like=profiles
    )
    entries = stage(
        _build_block_entries(candidates, list(blocking_rules)), "block-entries"
    )
    block_stats = entries.groupBy(*block_key).agg(
        (count("*") - 1).alias("others"), F.min("customer_id").alias("lowest")
    )
    shared_entries = lookup_join(
        entries, block_stats.filter("others > 0"), block_key, "inner", by="customer_id"
    )
    score, match_weight, confident_weight = (
        f"array({', '.join(map(str, values))})[kind]"
        for values in zip(*blocking_rules.values())
    )
    # Emit each edge in both directions so the block's lowest id is matched with the second lowest.
    edges = shared_entries.selectExpr(
        "kind",
        """stack(2, customer_id, lowest, others, lowest, customer_id, 0L)
           AS (customer_id, partner_id, others)""",
    )
    sort_key = (
        f"CASE WHEN partner_id != customer_id THEN struct(-{score}, partner_id) END"
    )
    return edges.groupBy("customer_id").agg(
        expr(f"sum(others * {match_weight})").alias("partners"),
        expr(f"sum(others * {confident_weight})").alias("confident_partners"),
        expr(f"max({score})").alias("best_score"),
        expr(f"min_by(partner_id, {sort_key})").alias("best_partner_id"),
    )


def build_confident_groups(profiles: DataFrame) -> DataFrame:
    """Group customers using only exact and probable pairs, and count each customer's open manual reviews."""
    candidates = stage(_keep_shared_keys(profiles), "involved")
    entries = _build_block_entries(candidates, _get_confident_blocking_rules())
    components = find_components_by_keys(entries, "customer_id", ["kind", "value"])
    groups = stage(
        assign_groups(profiles.select("customer_id"), components, "customer_id"),
        "groups",
    )

    # Two shared keys make a pair confident, so a match in another group shares exactly one key.
    keys = {key_type: col(key_type) for key_type in KEY_TYPES}
    customer_keys = melt(
        candidates.join(groups, "customer_id"),
        ["customer_id", "group_id"],
        keys,
        *MATCH_KEY_COLUMNS,
    )
    group_counts = customer_keys.groupBy(*MATCH_KEY_COLUMNS, "group_id").agg(
        count("*").alias("inside")
    )
    group_counts = stage(group_counts, "holders-by-group")
    total_counts = group_counts.groupBy(*MATCH_KEY_COLUMNS).agg(
        F.sum("inside").alias("overall")
    )
    cross_group_keys = lookup_join(
        group_counts, total_counts, MATCH_KEY_COLUMNS, "inner", by="group_id"
    ).filter("overall > inside")
    open_reviews = (
        lookup_join(
            customer_keys,
            stage(cross_group_keys, "holders-outside"),
            [*MATCH_KEY_COLUMNS, "group_id"],
            "inner",
            by="customer_id",
        )
        .groupBy("customer_id")
        .agg(expr("sum(overall - inside)").alias("open_reviews"))
    )
    return groups.join(open_reviews, "customer_id", "left").fillna({"open_reviews": 0})


def _key_match_flags() -> dict[str, Column]:
    return {key: expr(f"coalesce(a.{key} = b.{key}, false)") for key in KEY_TYPES}


def _keep_shared_keys(profiles: DataFrame) -> DataFrame:
    """Return the customers that share at least one key, with their unshared keys set to null."""
    keys = melt(
        profiles,
        ["customer_id", "sound"],
        {key: col(key) for key in KEY_TYPES},
        *MATCH_KEY_COLUMNS,
    )
    shared_keys = (
        keys.groupBy(*MATCH_KEY_COLUMNS).count().filter("count > 1").drop("count")
    )
    pivot_columns = {
        key: F.max(when(col("key_type") == key, col("key_value"))) for key in KEY_TYPES
    }
    customer_keys = lookup_join(
        keys, shared_keys, MATCH_KEY_COLUMNS, "left_semi", by="customer_id"
    )
    return customer_keys.groupBy("customer_id", "sound").agg(
        *alias_columns(pivot_columns)
    )


def _build_block_entries(
    profiles: DataFrame, blocking_rules: list[tuple[str, ...]]
) -> DataFrame:
    """Return ``(customer_id, kind, value)`` for each customer and blocking rule whose columns are all non-null."""
    with_masks = profiles.withColumns(
        dict(zip(_MASK_COLUMNS, phonetic_blocking_keys(col("sound"))))
    )
    # Keys and phonetic codes never contain spaces, so a space is a safe delimiter.
    block_values = ", ".join(" || ' ' || ".join(columns) for columns in blocking_rules)
    return with_masks.selectExpr(
        "customer_id", f"posexplode(array({block_values})) AS (kind, value)"
    ).filter("value IS NOT NULL")


def _get_confident_blocking_rules() -> list[tuple[str, ...]]:
    """Return the coarsest rules that yield only confident pairs. The mask rules cover identical phonetic codes."""
    confident_rules = [
        rule
        for rule, (score, *_) in _get_blocking_rules().items()
        if score >= PROBABLE_MIN_SCORE and "sound" not in rule
    ]
    return [
        rule
        for rule in confident_rules
        if not any(set(other) < set(rule) for other in confident_rules)
    ]


def _get_blocking_rules() -> dict[tuple[str, ...], tuple[int, int, int]]:
    """Map the columns of each blocking rule to its score and two inclusion-exclusion weights.

    Over all blocks that two customers share, the first weight sums to 1. The second sums to
    1 if the pair is confident and 0 otherwise.
    """

    def score_keys(keys: tuple[str, ...]) -> int:
        return sum(KEY_MATCH_POINTS[key] for key in keys)

    def compute_weight(keys: tuple[str, ...], min_score: int) -> int:
        subsets = (subset for subset in _KEY_SETS if set(subset) <= set(keys))
        return sum(
            (-1) ** (len(keys) - len(subset))
            for subset in subsets
            if score_keys(subset) >= min_score
        )

    rules = {}
    for keys in _KEY_SETS:
        confident_weight = compute_weight(keys, PROBABLE_MIN_SCORE)
        rules[keys] = (score_keys(keys), compute_weight(keys, 0), confident_weight)
        name_match_weight = (
            compute_weight(keys, PROBABLE_MIN_SCORE - NAME_MATCH_POINTS)
            - confident_weight
        )
        rules |= {
            (*keys, mask): (score_keys(keys) + NAME_MATCH_POINTS, 0, name_match_weight)
            for mask in _MASK_COLUMNS
        }
        if name_match_weight:
            # Identical phonetic codes match on every mask but must be counted only once.
            rules[(*keys, "sound")] = (
                score_keys(keys) + NAME_MATCH_POINTS,
                0,
                name_match_weight * (1 - len(_MASK_COLUMNS)),
            )
    return rules
