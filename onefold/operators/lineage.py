"""Lineage from source customers to the master records they were merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from onefold.functions.json_values import record_json
from onefold.model import CUSTOMERS
from onefold.operators.joins import lookup_join


def explode_members(masters: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``source_ids`` into ``(customer_id, survivor_id, *extra_cols)``, for when member rows are unavailable."""
    members = masters.selectExpr(
        "customer_id AS survivor_id", *extra_cols, "explode(source_ids) AS member"
    )
    return members.filter("member IS NOT NULL").selectExpr(
        "member AS customer_id", "survivor_id", *extra_cols
    )


def build_lineage_rows(members: DataFrame, masters: DataFrame) -> DataFrame:
    """Join ``members (customer_id, survivor_id)`` to their key in the target ``masters``, dropping unmatched rows."""
    master_keys_df = masters.selectExpr("customer_id AS survivor_id", "customer_key")
    joined_df = lookup_join(
        members, master_keys_df, ["survivor_id"], "inner", by="customer_id"
    )
    return joined_df.selectExpr(
        "survivor_id",
        "customer_id",
        "customer_key",
        "customer_id = survivor_id AS is_survivor",
    )


def infer_lineage(masters: DataFrame) -> DataFrame:
    """Infer lineage for a target that has no lineage table. An id in several masters maps to the lowest master id."""
    lowest_master = expr(
        "min(struct(survivor_id, customer_key, customer_id = survivor_id AS is_survivor, updated_at))"
    )
    members = explode_members(masters, "customer_key", "updated_at")
    return (
        members.groupBy("customer_id")
        .agg(lowest_master.alias("master"))
        .select("customer_id", "master.*")
    )


def build_consolidation_rows(masters: DataFrame) -> DataFrame:
    """Build an audit record for each target master that was merged from multiple source rows."""
    return masters.filter(size("source_ids") > 1).select(
        col("customer_id").alias("survivor_id"),
        "customer_key",
        "source_ids",
        size("source_ids").cast("bigint").alias("group_size"),
        record_json(["customer_id", *CUSTOMERS.clean, "source_ids"]).alias(
            "master_json"
        ),
    )
