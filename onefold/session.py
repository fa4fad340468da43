"""SparkSession creation, temporary config overrides and concurrent job submission."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from datetime import UTC, datetime
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only: every job gives the same results on a session with default settings.
SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A migration runs on the order of a hundred small query plans, so planning and codegen overhead matters.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Keyed by (session, setting): the number of active overrides, and the value before the first one.
_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}
_settings_lock = Lock()


def build_session(
    name: str = "onefold", config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Master and sizing come from ``spark-submit`` or ``config``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SETTINGS | (config or {}))
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for actions inside the block. If blocks overlap, the last to exit restores them."""
    with _settings_lock:
        for name, value in values.items():
            _original_settings.setdefault((spark, name), spark.conf.get(name, None))
            spark.conf.set(name, value)
            _override_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _override_ref_counts.subtract((spark, name) for name in values)
            for name in (
                name for name in values if not _override_ref_counts[spark, name]
            ):
                del _override_ref_counts[spark, name]
                if (original_value := _original_settings.pop((spark, name))) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def map_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on a few independent items, one thread each, to keep the cluster busy. Return results by item."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently with ``map_in_parallel`` and return their results in order."""
    return list(map_in_parallel(spark, lambda job: job(), jobs).values())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, which is how every table stores its timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)
