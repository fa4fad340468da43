"""Apply a change feed of full-row customer updates, which may arrive out of order or more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from onefold.model import COUNT, CUSTOMERS, ID, TIME
from onefold.operators.frames import union_all
from onefold.operators.joins import prefilter_by_keys

# Source customers, extended with the latest applied change and the change count.
CUSTOMERS_WITH_CHANGES = CUSTOMERS.source.extended(
    last_changed_at=TIME, last_change_id=ID, changes=COUNT
)

_VERSION_COLUMNS = ["last_changed_at", "last_change_id", *CUSTOMERS.raw]


def _get_latest_versions(changes: DataFrame) -> DataFrame:
    """Return each customer's latest ``version`` by timestamp, then change id, without sorting each group."""
    versions = changes.withColumnsRenamed(
        {"changed_at": "last_changed_at", "change_id": "last_change_id"}
    )
    return versions.groupBy("customer_id").agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("version"),
        F.min("last_changed_at").alias("first_changed_at"),
        count("*").alias("new_changes"),
    )


def merge_customer_changes(existing_df: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Return the updated ``CUSTOMERS_WITH_CHANGES`` rows for the customers in ``new_changes``.

    ``new_changes`` must contain only unprocessed changes. Any change overrides a row with no prior
    changes. A late-arriving change is counted but never overwrites a newer version.
    """
    existing_df = prefilter_by_keys(existing_df, new_changes, ["customer_id"])
    existing_versions = existing_df.select(
        "customer_id",
        struct(*_VERSION_COLUMNS).alias("stored"),
        "created_at",
        "changes",
    )
    merged_df = (
        _get_latest_versions(new_changes)
        .join(existing_versions, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "greatest(version, stored) AS winner",
            "least(created_at, first_changed_at) AS created_at",
            "coalesce(changes, 0) + new_changes AS changes",
        )
    )
    return merged_df.selectExpr(
        "customer_id",
        "winner.*",
        "created_at",
        "winner.last_changed_at AS updated_at",
        "changes",
    )


def apply_customer_feed(raw_customers: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Return the id and raw fields of every customer after applying the entire change feed."""
    columns = ["customer_id", *CUSTOMERS.raw]
    latest_df = (
        _get_latest_versions(change_feed)
        .select("customer_id", "version.*")
        .select(*columns)
    )
    return union_all(
        [
            raw_customers.join(latest_df, "customer_id", "left_anti").select(*columns),
            latest_df,
        ]
    )
