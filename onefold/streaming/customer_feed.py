"""Streaming jobs that consume the customer change feed.

Changes may be duplicated or arrive arbitrarily late, which rules out a watermark. Each job
therefore records the change ids it has applied and commits them atomically with its tables. This
gives exactly-once processing across duplicates, restarts and even lost offsets, and keeps the
unbounded state in Parquet instead of in executor memory. Give each job its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, min_by, size
from pyspark.sql.streaming import StreamingQuery

from onefold.functions.dates import truncate_to_hour
from onefold.functions.logic import any_of, first_matching_case
from onefold.model import COUNT, CUSTOMERS, ID, TEXT, TIME, Table
from onefold.operators.changes import CUSTOMERS_WITH_CHANGES, merge_customer_changes
from onefold.operators.cleansing import clean
from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join, prefilter_by_broadcast
from onefold.operators.matching import (
    CONTACT_FIELDS,
    MATCH_KEY_COLUMNS,
    key_priority,
    extract_match_keys,
)
from onefold.operators.regrouping import members_table, regroup
from onefold.operators.survivorship import resolve_duplicates
from onefold.operators.validation import build_contact_rules
from onefold.session import run_in_parallel
from onefold.sources.scratch import stage_with_count
from onefold.sources.store import TableStore
from onefold.streaming import runner

APPLIED_CHANGES = Table("applied_changes", {"change_id": ID}, ("change_id",))
HOURLY_QUALITY = Table(
    "hourly_quality",
    {"hour_start": TIME}
    | dict.fromkeys(("changes", "bad_email", "bad_phone", "bad_doc", "any_bad"), COUNT),
    ("hour_start",),
)
KNOWN_KEYS = Table(
    "known_keys",
    {"key_type": TEXT, "key_value": TEXT, "survivor_id": ID},
    tuple(MATCH_KEY_COLUMNS),
)
MATCH_VERDICTS = Table(
    "match_verdicts",
    {
        "change_id": ID,
        "customer_id": ID,
        "outcome": TEXT,
        "masters": "int",
        "matched_by": TEXT,
        "survivor_id": ID,
    },
)
MASTER_CUSTOMERS = Table(
    "master_customers",
    CUSTOMERS.transformed.types | {"group_size": COUNT},
    ("customer_id",),
)
CUSTOMER_MEMBERS = members_table(CUSTOMERS)


def upsert_customers(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert changes into the raw customers in ``folder``, rewriting only the affected partitions."""
    return _start_feed_query(feed, folder, "upsert_customers", _merge_customers, every)


def monitor_quality(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of all changes and of those with invalid contact fields in ``HOURLY_QUALITY``."""
    return _start_feed_query(
        feed, folder, "monitor_quality", _merge_hourly_quality, every
    )


def match_to_masters(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Match each change to the folder's master customers by match key and append the results to ``MATCH_VERDICTS``."""
    store = TableStore(feed.sparkSession, folder)
    if not store.has(KNOWN_KEYS):
        members_df = resolve_duplicates(
            CUSTOMERS, store.read(CUSTOMERS.source)
        ).members()
        store.replace(
            KNOWN_KEYS, extract_match_keys(members_df, "survivor_id").distinct()
        )
        store.commit()
    return _start_feed_query(feed, folder, "match_to_masters", _append_verdicts, every)


def maintain_masters(
    feed: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the raw customers, ``MASTER_CUSTOMERS`` and the lineage in ``CUSTOMER_MEMBERS``."""
    store = TableStore(feed.sparkSession, folder)
    if not store.has(MASTER_CUSTOMERS):
        resolution = resolve_duplicates(CUSTOMERS, store.read(CUSTOMERS.source))
        run_in_parallel(
            store.spark,
            lambda: store.replace(MASTER_CUSTOMERS, resolution.masters()),
            lambda: store.replace(CUSTOMER_MEMBERS, resolution.members()),
        )
        store.commit()
    return _start_feed_query(feed, folder, "maintain_masters", _merge_masters, every)


def _start_feed_query(
    feed: DataFrame,
    folder: str,
    name: str,
    apply_changes: Callable[[TableStore, DataFrame], object],
    every: str | None,
) -> StreamingQuery:
    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        applied_df = prefilter_by_broadcast(
            store.read(APPLIED_CHANGES, around=batch_df), batch_df, ["change_id"]
        )
        new_df = batch_df.dropDuplicates(["change_id"]).join(
            applied_df, "change_id", "left_anti"
        )
        new_df, count = stage_with_count(new_df, "new-changes")
        if count:
            run_in_parallel(
                store.spark,
                lambda: apply_changes(store, new_df),
                lambda: store.merge(APPLIED_CHANGES, new_df),
            )
            store.commit()

    return runner.start(feed, folder, name, process_batch, every)


def _merge_customers(store: TableStore, changes: DataFrame) -> DataFrame:
    return store.merge(
        CUSTOMERS_WITH_CHANGES,
        merge_customer_changes(
            store.read(CUSTOMERS_WITH_CHANGES, around=changes), changes
        ),
    )


def _merge_hourly_quality(store: TableStore, changes: DataFrame) -> None:
    flags = {
        f"bad_{field}": rule.reason.isNotNull()
        for field, rule in build_contact_rules().items()
    }
    flagged_df = changes.withColumns(flags).withColumn(
        "any_bad", any_of(map(col, flags))
    )
    delta_df = flagged_df.groupBy(
        truncate_to_hour(col("changed_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("changes"),
        *(count_if(flag).alias(flag) for flag in [*flags, "any_bad"]),
    )
    existing_df = store.read(HOURLY_QUALITY).join(delta_df, "hour_start", "left_semi")
    sums = [
        F.sum(metric).alias(metric)
        for metric in delta_df.columns
        if metric != "hour_start"
    ]
    store.merge(
        HOURLY_QUALITY,
        union_all([existing_df, delta_df]).groupBy("hour_start").agg(*sums),
    )


def _append_verdicts(store: TableStore, changes: DataFrame) -> None:
    contacts_df = clean(CUSTOMERS, changes, CONTACT_FIELDS, keep=["change_id"])
    matches_df = lookup_join(
        extract_match_keys(contacts_df, "change_id"),
        store.read(KNOWN_KEYS),
        MATCH_KEY_COLUMNS,
        "inner",
        by="change_id",
    )
    match_summary_df = matches_df.groupBy("change_id").agg(
        size(collect_set("survivor_id")).alias("masters"),
        min_by("key_type", key_priority()).alias("matched_by"),
        min_by("survivor_id", key_priority()).alias("survivor_id"),
    )
    verdicts_df = changes.join(match_summary_df, "change_id", "left").fillna(
        {"masters": 0}
    )
    outcome = first_matching_case(
        {"new": col("masters") == 0, "matched": col("masters") == 1}, "bridge"
    )
    store.append(
        MATCH_VERDICTS,
        verdicts_df.withColumn("outcome", outcome),
        run=store.version + 1,
    )


def _merge_masters(store: TableStore, changes: DataFrame) -> None:
    changed_df = clean(CUSTOMERS, _merge_customers(store, changes))
    resolution, previous_master_keys = regroup(
        CUSTOMERS, store.read(CUSTOMER_MEMBERS), changed_df
    )
    run_in_parallel(
        store.spark,
        lambda: store.merge(
            MASTER_CUSTOMERS, resolution.masters(), removed_keys=previous_master_keys
        ),
        lambda: store.merge(CUSTOMER_MEMBERS, resolution.members()),
    )
