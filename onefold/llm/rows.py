"""Helpers for extracting keyed texts from a document table and joining results back to it.

Operators use only ``(doc, version, text)``, so the caller's other columns cannot cause name
collisions or add to shuffle size. ``version`` is a hash of the text. It distinguishes rows
that share an id, and also spreads them across partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from onefold.operators.frames import alias_columns
from onefold.session import settings
from onefold.sources.scratch import stage_result

DOC_KEY = ["doc", "version"]
# Placeholder for a null id.
NULL_ID_SENTINEL = 2**63 - 1
# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = 1_000_000

# A task holds several copies of its Arrow batch, all outside the JVM heap. Operators that do not
# benefit from large batches use this configuration.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Intermediate results are about as large as the corpus. These settings keep them compact and short-lived.
LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def id_or_sentinel(id_col: str) -> Column:
    return coalesce(col(id_col).cast("bigint"), lit(NULL_ID_SENTINEL))


def to_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``(doc, version, text)`` for every row, with null ids and texts filled in."""
    return docs.select(
        *alias_columns(_key(id_col, text_col)), text_or_empty(text_col).alias("text")
    )


def join_results(
    docs: DataFrame,
    results: DataFrame,
    id_col: str,
    text_col: str,
    how: str = "left",
    once: bool = False,
) -> DataFrame:
    """Join ``results``, which must have at most one row per ``DOC_KEY``, to the documents.

    If ``once`` is set, the documents are deduplicated by id and text.
    """
    docs = docs.drop(*(name for name in results.columns if name not in DOC_KEY))
    join_keys = {name: unique_column_name(docs, name) for name in DOC_KEY}
    docs = docs.withColumns(
        {join_keys[name]: value for name, value in _key(id_col, text_col).items()}
    )
    if once:
        docs = docs.dropDuplicates(list(join_keys.values()))
    return docs.join(
        hint_hash_join(results.withColumnsRenamed(join_keys)),
        list(join_keys.values()),
        how,
    ).drop(*join_keys.values())


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side, which grows with the corpus, to avoid sorting the texts."""
    return df.hint("shuffle_hash")


def add_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(docs, "findings")
    docs = docs.withColumn(temp_col, struct_col)
    return docs.withColumns(
        {field: docs[temp_col][field] for field in docs.schema[temp_col].dataType.names}
    ).drop(temp_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def conclude(
    spark: SparkSession,
    purpose: str,
    work: Callable[[], DataFrame],
    small_batches: bool = False,
) -> DataFrame:
    """Run an operator with low-footprint settings and keep only its final result in the shared scratch directory."""
    with settings(
        spark,
        LOW_FOOTPRINT_CONF | SMALL_BATCH_CONF if small_batches else LOW_FOOTPRINT_CONF,
    ):
        return stage_result(spark, purpose, work)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``count`` is at most ``BROADCAST_ROWS``; otherwise the join shuffles."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def _key(id_col: str, text_col: str) -> dict[str, Column]:
    return {"doc": id_or_sentinel(id_col), "version": xxhash64(text_or_empty(text_col))}
