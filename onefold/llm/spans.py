"""Utilities for merging the spans to remove from each document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, expr

from onefold.llm.batches import (
    SPANS_SCHEMA,
    to_list_array,
    to_struct_array,
    batch_udf,
    flatten_lists,
    offsets_to_row_indices,
)
from onefold.llm.rows import DOC_KEY, join_results


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc, version, start, end)`` rows into ``removed_spans`` per document.

    Identical spans are deduplicated before the shuffle, so a document's span list is bounded by its length.
    """
    # Pack start and length rather than start and end: the JVM hashes a long by XORing its halves,
    # so start and end would cause hash collisions.
    packed = expr("shiftleft(bigint(start), 32) + (end - start)")
    grouped = spans.groupBy(*DOC_KEY).agg(collect_set(packed).alias("packed"))
    return grouped.select(
        *DOC_KEY, batch_udf(merge_packed, SPANS_SCHEMA)("packed").alias("removed_spans")
    )


def join_removed_spans(
    docs: DataFrame, merged_spans: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Add ``removed_spans`` and their total length ``n_removed`` to all documents."""
    docs = join_results(docs, merged_spans, id_col, text_col).withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )
    return docs.withColumn("n_removed", total_span_length("removed_spans"))


def total_span_length(spans_col: str) -> Column:
    return expr(f"aggregate({spans_col}, 0L, (n, span) -> n + span.end - span.start)")


def merge_packed(packed: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each list of packed spans.

    A packed span holds its start in the upper 32 bits and its length in the lower 32 bits.
    """
    values, offsets = flatten_lists(packed)
    starts, lengths = np.divmod(values.to_numpy(), 1 << 32)
    starts |= offsets_to_row_indices(offsets) << 32
    starts, ends = np.sort(starts), np.sort(starts + lengths)
    is_run_start = starts > np.append(-1, ends)[:-1]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    runs = to_struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return to_list_array(runs, starts.searchsorted(np.arange(len(offsets)) << 32))
