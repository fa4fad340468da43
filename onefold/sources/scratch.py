"""Intermediate tables in the cluster's shared checkpoint folder.

A result that is read more than once, or that ends a loop iteration, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, tolerates executor loss, enables column
pruning, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from onefold.sources.files import TemporaryFolder
from onefold.sources.tables import COMPRESSION

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one if it is unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="onefold-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up when the enclosing ``scratch_scope`` or the application ends."""
    parent = _scoped_folder.get()
    if parent is None:
        checkpoint_folder = get_checkpoint_folder(spark)
        if checkpoint_folder not in _application_folders:
            _application_folders[checkpoint_folder] = TemporaryFolder(
                spark, checkpoint_folder
            )
        parent = _application_folders[checkpoint_folder]
    return f"{parent.location}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data staged inside the block on exit, so that a streaming job does not fill the disk."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def stage(
    rows: DataFrame,
    purpose: str,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Materialize the rows as Parquet and read them back, using the ``spark`` session if given."""
    spark = spark or rows.sparkSession
    folder = new_scratch_folder(spark, purpose)
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_records(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage rows with the table compression codec. Avoid for key-only data, which would look broadcastable."""
    folder = new_scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder, compression=COMPRESSION["parquet"])
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def stage_result(
    spark: SparkSession, purpose: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_df`` and delete any intermediate tables that it staged."""
    folder = new_scratch_folder(spark, purpose)
    with scratch_scope(spark):
        result_df = build_df()
        result_df.write.parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)


def stage_measured(
    rows: DataFrame, purpose: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the rows and return them with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(measure.alias(name) for name, measure in measures.items())
    )
    return stage(observed_df, purpose), observation.get


def stage_with_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Stage the rows and return them with the row count."""
    staged_df, metrics = stage_measured(rows, purpose, count=count("*"))
    return staged_df, metrics["count"]
