"""Frequent term mining by iceberg prefix refinement.

Most distinct terms in a corpus are rare, and counting them all would shuffle that long tail. However,
a term's document frequency cannot exceed that of any of its prefixes. Byte prefixes are therefore counted
level by level, doubling the length each time, and only extensions of prefixes that met the threshold
remain candidates. A prefix shorter than its level is a complete term.

The texts are scanned once. Each block of documents stages its partial counts in shared storage, and
each level prunes infrequent candidates before aggregating. No document spans two blocks, so the partial
counts sum to exact document frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    octet_length,
    spark_partition_id,
    substring,
    when,
)

from onefold.llm.batches import (
    Words,
    to_list_array,
    to_struct_array,
    is_ascii_letter,
    run_start_mask,
    offsets_to_row_indices,
    split_batches,
    sum_by_row,
)
from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage, stage_measured

BLOCK_BYTES = 1 << 23
FIRST_LEVEL_BYTES = 4
# Frequent prefixes are broadcast up to this measured size, which includes ROW_BYTES of overhead per row.
BROADCAST_BYTES = 1 << 25
ROW_BYTES = 48

_COUNTS_SCHEMA = (
    "level bigint, lang string, prefix binary, documents bigint, occurrences bigint, "
    "sources array<struct<source: string, count: bigint>>"
)
_LOW_32_MASK = 0xFFFFFFFF


def count_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return ``(lang, source, term, count, lang_count)`` for terms in at least ``min_documents`` texts of a language.

    ``texts`` has non-null ``(lang, source, text)`` columns and one row per document. A term is a
    run of ASCII letters and non-ASCII characters, with A-Z lowercased. ``count`` is the number of
    occurrences in a source (sources with none are omitted), and ``lang_count`` the total for the language.
    """
    partial_counts = texts.mapInArrow(_count_block_prefixes, _COUNTS_SCHEMA).withColumn(
        "task", spark_partition_id()
    )
    partial_counts = stage(partial_counts, "prefix-tallies")
    frequent_terms, size = _find_frequent_terms(partial_counts, min_documents)
    matched = _join_candidates(
        partial_counts.filter("occurrences > 0"),
        frequent_terms,
        size,
        ["lang", "prefix"],
        "inner",
    )
    matched = matched.select(
        "lang",
        col("prefix").cast("string").alias("term"),
        "lang_count",
        inline("sources"),
    )
    return matched.groupBy("lang", "term", "lang_count", "source").agg(
        F.sum("count").alias("count")
    )


def _find_frequent_terms(
    partial_counts: DataFrame, min_documents: int
) -> tuple[DataFrame, int]:
    """Return the complete terms that meet the threshold, as ``(lang, prefix, lang_count)``, and their size in bytes."""
    row_bytes = octet_length("lang") + octet_length("prefix") + ROW_BYTES
    level = FIRST_LEVEL_BYTES
    term_dfs = []
    term_bytes = 0
    candidates = partial_counts.filter(partial_counts.level == level)
    while True:
        totals = candidates.groupBy("lang", "prefix").agg(
            F.sum("documents").alias("documents"),
            F.sum("occurrences").alias("lang_count"),
        )
        is_complete = octet_length("prefix") < level
        frequent_prefixes, sizes = stage_measured(
            totals.filter(totals.documents >= min_documents).drop("documents"),
            f"prefixes-{level}",
            complete=F.sum(when(is_complete, row_bytes)),
            open=F.sum(when(~is_complete, row_bytes)),
        )
        term_dfs.append(frequent_prefixes.filter(is_complete))
        term_bytes += sizes["complete"] or 0
        if not sizes["open"]:
            return union_all(term_dfs), term_bytes
        parents = frequent_prefixes.filter(~is_complete).selectExpr(
            "lang", "prefix AS parent"
        )
        extensions = partial_counts.filter(
            partial_counts.level == 2 * level
        ).withColumn("parent", substring("prefix", 1, level))
        candidates = _join_candidates(
            extensions, parents, sizes["open"], ["lang", "parent"], "left_semi"
        )
        level = 2 * level


def _join_candidates(
    partial_counts: DataFrame,
    frequent_prefixes: DataFrame,
    size: int,
    on: list[str],
    how: str,
) -> DataFrame:
    if size <= BROADCAST_BYTES:
        return partial_counts.join(broadcast(frequent_prefixes), on, how)
    return lookup_join(partial_counts, frequent_prefixes, on, how, by="task")


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return is_ascii_letter(data) | (data >= 0x80)


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms in byte order, and each posting's document, term and count, sorted by (document, term)."""
    words = Words(texts, lower=True, letters=_is_term_byte)
    terms, term_ids = words.encoded()
    order = pc.sort_indices(terms).to_numpy()
    postings, counts = np.unique(
        offsets_to_row_indices(words.bounds) << 32 | order.argsort()[term_ids],
        return_counts=True,
    )
    return terms.take(order), postings >> 32, postings & _LOW_32_MASK, counts


def _count_block_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield prefix document frequencies and per-source counts of complete terms, by block, level and language."""
    for block in split_batches(batches, BLOCK_BYTES):
        langs, sources = (
            block[name].dictionary_encode() for name in ("lang", "source")
        )
        lang_ids, source_ids = (
            column.indices.to_numpy().astype(np.int64) for column in (langs, sources)
        )
        terms, doc_ids, term_ids, counts = _build_postings(block["text"])
        lengths = pc.binary_length(terms).to_numpy()
        level = FIRST_LEVEL_BYTES
        while len(doc_ids):
            prefixes = pc.binary_slice(terms, 0, level).dictionary_encode()
            group_ids = pa.array(
                lang_ids[doc_ids] << 32 | prefixes.indices.to_numpy()[term_ids]
            ).dictionary_encode()
            order = group_ids.dictionary.to_numpy().argsort()
            group_keys = group_ids.dictionary.to_numpy()[order]
            group_ids = order.argsort()[group_ids.indices.to_numpy()]
            is_complete = lengths[term_ids] < level
            source_keys = np.repeat(
                (group_ids << 32 | source_ids[doc_ids])[is_complete],
                counts[is_complete],
            )
            source_keys, source_counts = np.unique(source_keys, return_counts=True)
            offsets = source_keys.searchsorted(np.arange(len(group_keys) + 1) << 32)
            by_source = to_struct_array(
                source=sources.dictionary.take(source_keys & _LOW_32_MASK),
                count=source_counts,
            )
            yield pa.record_batch(
                {
                    "level": np.full(len(group_keys), level),
                    "lang": langs.dictionary.take(group_keys >> 32),
                    "prefix": prefixes.dictionary.take(group_keys & _LOW_32_MASK),
                    # A document's terms with the same prefix are adjacent, so count only the first of each run.
                    "documents": np.bincount(
                        group_ids[run_start_mask(doc_ids, group_ids)]
                    ),
                    "occurrences": sum_by_row(source_counts, offsets),
                    "sources": to_list_array(by_source, offsets),
                }
            )
            doc_ids = doc_ids[~is_complete]
            term_ids = term_ids[~is_complete]
            counts = counts[~is_complete]
            level = 2 * level
