"""Deduplicate word sequences using a count-min sketch prefilter (Cormode and Muthukrishnan, 2005).

1. The corpus is split into blocks, and each block builds a sketch of its word window counts.
2. The sketches are merged. The merged sketch must grow with the corpus to stay selective, so it is
   sharded: each task sums one shard and reports to every block which of its entries have an
   estimated count of two or more. The sketch never underestimates, so no duplicate is missed.
3. A second pass computes 128-bit fingerprints for only those candidates and groups them exactly.

Each block emits a window once, regardless of how often it contains it. The sketch also identifies hot
windows, which occur in very many blocks. These are handled with a partial aggregate and a salted join,
so the occurrences per task stay bounded even for a passage that appears in a third of all documents.

Every block containing such a passage would still write to the same shards, so large corpora use tree
aggregation: each of n relays (intermediate aggregators) sums n shards for 1/n of the blocks, represents
those blocks at the next level, and propagates the estimates back. Each task holds at most about one
shard's worth of entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)

from onefold.llm.batches import (
    Words,
    to_byte_buffer,
    to_struct_array,
    batch_udf,
    run_start_mask,
    find_consecutive_runs,
    flatten_lists,
    from_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches,
    sum_by_row,
    window_hashes,
    window_starts,
)
from onefold.llm.rows import (
    DOC_KEY,
    conclude,
    to_keyed_texts,
    text_or_empty,
    add_struct_fields,
)
from onefold.llm.spans import join_removed_spans, merge_spans
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage, stage_measured, stage_result

BLOCK_BYTES = 1 << 21
# Bytes of text per sketch shard.
SHARD_BYTES = 1 << 23
# Approximate maximum number of blocks or relays whose sketches one task merges.
FAN_IN = 4096
# A shard consists of pages with DEPTH rows of counters. A window increments one counter in each row
# of a single page, so one 32-bit address identifies its counters: the page and a column per row.
DEPTH, COLUMN_BITS = 3, 4
PAGE_BITS = 32 - DEPTH * COLUMN_BITS
# Windows with a higher estimate are hot keys, flagged as "crowded". To avoid skew, their occurrences
# are never shuffled to a single task.
CROWD_COUNT = 10_000

_COUNT_DTYPE = np.dtype("<u2")
_SKETCHES_SCHEMA = "block bigint, shard int, addresses binary, counts binary"
_ESTIMATES_SCHEMA = "block bigint, shard int, addresses binary, crowded binary"
_WINDOWS_SCHEMA = "doc bigint, version bigint, start int, end int, high bigint, low bigint, crowded boolean"
_FINGERPRINT_COLUMNS = ["high", "low"]


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by
    document id and then by position, always in the original input. Different texts with the same id are
    ordered by hash. Duplicate rows count as one document and do not trigger removals in each other.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (word positions ``[start, end)``) and
    ``kept_text``, the text without the removed words and their trailing whitespace.
    """
    if window < 1:
        raise ValueError("The window must have at least one word.")

    def build_candidate_windows() -> DataFrame:
        packed = to_keyed_texts(docs, id_col, text_col).mapInArrow(
            partial(_pack_blocks, BLOCK_BYTES), "texts binary, size bigint"
        )
        blocks = packed.withColumn("block", monotonically_increasing_id())
        blocks, metrics = stage_measured(
            blocks, "text-blocks", size=F.sum("size"), count=count("*")
        )
        shards = max(math.ceil((metrics["size"] or 0) / SHARD_BYTES), 1)
        span = _get_relay_count(metrics["count"])

        sketches = blocks.mapInArrow(
            partial(_sketch, window, shards, span=span), _SKETCHES_SCHEMA
        )
        candidate_blocks = blocks.join(_suspects(sketches, span).hint("merge"), "block")
        return candidate_blocks.mapInArrow(
            partial(_find_candidate_windows, window, shards, span), _WINDOWS_SCHEMA
        )

    def find_duplicate_spans() -> DataFrame:
        windows = stage_result(
            docs.sparkSession, "suspect-windows", build_candidate_windows
        )
        cross_block_duplicates = _all_but_the_earliest(
            windows.filter("high IS NOT NULL")
        )
        in_block_duplicates = windows.filter("high IS NULL").select(
            *DOC_KEY, "start", "end"
        )
        return merge_spans(
            in_block_duplicates.union(
                cross_block_duplicates.select(*DOC_KEY, "start", col("start") + window)
            )
        )

    docs = join_removed_spans(
        docs,
        conclude(docs.sparkSession, "repeated-windows", find_duplicate_spans),
        id_col,
        text_col,
    )
    remove_udf = batch_udf(_remove_word_spans, "n_words bigint, kept_text string")
    return add_struct_fields(docs, remove_udf(text_or_empty(text_col), "removed_spans"))


def _get_relay_count(num_senders: int) -> int:
    """Return the number of relay tasks that a shard's senders are distributed across.

    Each relay covers that many shards, so a count of one means that each shard is aggregated directly.
    """
    return max(math.ceil(num_senders / FAN_IN), 1)


def _suspects(sketches: DataFrame, span: int) -> DataFrame:
    """Merge the sketches and return each sender's candidate entries as ``(block, suspects)``.

    Each input row is a partial sketch covering ``span`` shards.
    """
    if span == 1:
        # Shards are equally sized, so round-robin assignment balances better than hash partitioning.
        num_partitions = int(
            sketches.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        parts = sketches.repartitionById(num_partitions, "shard").groupBy("shard")
        estimates = parts.applyInArrow(_estimate_repeats, _ESTIMATES_SCHEMA)
    else:
        salted = sketches.withColumn(
            "relay", expr(f"shard + pmod(xxhash64(block), {span})")
        )
        parts = stage(salted, "sketches").groupBy("relay")
        next_span = _get_relay_count(span)
        relay_candidates = _suspects(
            parts.applyInArrow(
                lambda group: _merge_parts(group, span, next_span), _SKETCHES_SCHEMA
            ),
            next_span,
        )
        cogrouped = parts.cogroup(relay_candidates.groupBy("block"))
        estimates = cogrouped.applyInArrow(
            lambda group, candidates: _relay_estimates(
                group, span, candidates, next_span
            ),
            _ESTIMATES_SCHEMA,
        )
    candidate_list = collect_list(struct("shard", "addresses", "crowded"))
    return stage(
        estimates.groupBy("block").agg(candidate_list.alias("suspects")), "suspects"
    )


def _all_but_the_earliest(windows: DataFrame) -> DataFrame:
    """Return ``(doc, version, start)`` for every occurrence of a fingerprint after its earliest position."""
    position_cols = [*DOC_KEY, "start"]
    rank = F.rank().over(
        Window.partitionBy(*_FINGERPRINT_COLUMNS).orderBy(*position_cols)
    )
    regular_duplicates = (
        windows.filter("NOT crowded").withColumn("rank", rank).filter("rank > 1")
    )
    hot_windows = windows.filter("crowded")
    earliest = stage(
        hot_windows.groupBy(*_FINGERPRINT_COLUMNS).agg(
            F.min(struct(*position_cols)).alias("earliest")
        ),
        "crowded-windows",
    )
    hot_duplicates = lookup_join(
        hot_windows, earliest, _FINGERPRINT_COLUMNS, "inner", by="doc"
    ).filter(struct(*position_cols) > col("earliest"))
    return regular_duplicates.select(*position_cols).union(
        hot_duplicates.select(*position_cols)
    )


def _pack_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each block into one compressed row, which is staged and shuffled for the second pass."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in split_batches(batches, size):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch(
            {"texts": [sink.getvalue().to_pybytes()], "size": [block.nbytes]}
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield each block row together with its deserialized documents."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for row_idx, texts in enumerate(batch["texts"]):
            yield batch.slice(row_idx, 1), pa.ipc.open_stream(
                texts.as_buffer(), options=options
            ).read_next_batch()


def _to_sketch_entries(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map window hashes to sketch entries, with the shard in the upper 32 bits and the address in the lower 32."""
    return (hashes >> 32) % shards << 32 | hashes & 0xFFFFFFFF


def _address_dtype(span: int) -> np.dtype:
    return np.dtype("<u4" if span == 1 else "<u8")


def _unpack_numbers(packed: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return data.view(kind), offsets // kind.itemsize


def _encode_parts(
    sender_id: pa.Scalar, entries: np.ndarray, counts: np.ndarray, span: int
) -> pa.RecordBatch:
    """Encode sorted entries and counts as one row per ``span`` shards, with addresses relative to the first shard."""
    base_shards = (entries >> 32) // span * span
    offsets = np.append(np.flatnonzero(run_start_mask(base_shards)), len(entries))
    return pa.record_batch(
        {
            "block": pa.repeat(sender_id, len(offsets) - 1),
            "shard": base_shards[offsets[:-1]].astype(np.int32),
            "addresses": from_bytes(
                (entries - (base_shards << 32)).astype(_address_dtype(span)), offsets
            ),
            "counts": from_bytes(counts.astype(_COUNT_DTYPE), offsets),
        }
    )


def _decode_entries(shards: pa.Array, addresses: pa.Array, span: int) -> np.ndarray:
    """Decode the sketch entries encoded by ``_encode_parts``."""
    addresses, offsets = _unpack_numbers(addresses, _address_dtype(span))
    return (
        shards.to_numpy().astype(np.uint64)[offsets_to_row_indices(offsets)] << 32
    ) + addresses


def _sketch(
    window: int, shards: int, batches: Iterator[pa.RecordBatch], span: int = 1
) -> Iterator[pa.RecordBatch]:
    """Build a sparse sketch for each block. Counts are capped at two, which is enough to detect duplicates."""
    for row, block in _unpack_blocks(batches):
        words = Words(block["text"])
        hashes = window_hashes(words.hashes()[0], window)[
            window_starts(words.bounds, window)
        ]
        entries, counts = np.unique(
            _to_sketch_entries(hashes, shards), return_counts=True
        )
        yield _encode_parts(row["block"][0], entries, np.minimum(counts, 2), span)


def _merge_parts(parts: pa.Table, span: int, next_span: int) -> pa.Table:
    """Sum a relay's partial sketches into rows of ``next_span`` shards, capping counts just above ``CROWD_COUNT``."""
    entries = _decode_entries(parts["shard"], parts["addresses"].combine_chunks(), span)
    entries, inverse = np.unique(entries, return_inverse=True)
    counts = np.bincount(
        inverse, _unpack_numbers(parts["counts"].combine_chunks(), _COUNT_DTYPE)[0]
    )
    return pa.table(
        _encode_parts(
            parts["relay"][0], entries, np.minimum(counts, CROWD_COUNT + 1), next_span
        )
    )


def _estimate_repeats(parts: pa.Table) -> pa.Table:
    """Sum one shard's partial sketches into count-min counters and return the candidate entries of each."""
    addresses, _ = _unpack_numbers(
        parts["addresses"].combine_chunks(), _address_dtype(1)
    )
    counts = _unpack_numbers(parts["counts"].combine_chunks(), _COUNT_DTYPE)[0].astype(
        np.uint32
    )
    pages = addresses >> DEPTH * COLUMN_BITS << COLUMN_BITS
    estimates = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
    for row in range(DEPTH):
        cells = pages | addresses >> row * COLUMN_BITS & (1 << COLUMN_BITS) - 1
        counters = np.zeros(1 << PAGE_BITS + COLUMN_BITS, np.uint32)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    return _build_estimates(parts, 1, estimates > 1, estimates > CROWD_COUNT)


def _relay_estimates(
    parts: pa.Table, span: int, relay_candidates: pa.Table, next_span: int
) -> pa.Table:
    """Propagate the candidates found for a relay's merged sketch back to its partial sketches."""
    entries = _decode_entries(parts["shard"], parts["addresses"].combine_chunks(), span)
    shard, candidates, crowded = (
        relay_candidates["suspects"].combine_chunks().flatten().flatten()
    )
    return _build_estimates(
        parts,
        span,
        _flagged_entry_mask(entries, shard, candidates, next_span),
        _flagged_entry_mask(entries, shard, crowded, next_span),
    )


def _build_estimates(
    parts: pa.Table, span: int, repeated: np.ndarray, crowded: np.ndarray
) -> pa.Table:
    """Return the candidate and hot addresses of each partial sketch, omitting those with no candidates."""
    addresses, offsets = _unpack_numbers(
        parts["addresses"].combine_chunks(), _address_dtype(span)
    )
    estimates = parts.select(["block", "shard"])
    for name, mask in (("addresses", repeated), ("crowded", crowded)):
        estimates = estimates.append_column(
            name,
            from_bytes(addresses[mask], lengths_to_offsets(sum_by_row(mask, offsets))),
        )
    return estimates.filter(sum_by_row(repeated, offsets) > 0)


def _flagged_entry_mask(
    entries: np.ndarray, shards: pa.Array, addresses: pa.Array, span: int
) -> np.ndarray:
    """Return a mask of the entries that appear in the packed addresses flagged by the shards."""
    return pc.is_in(
        entries, pa.array(_decode_entries(shards, addresses, span))
    ).to_numpy(zero_copy_only=False)


def _find_candidate_windows(
    window: int, shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each candidate window in a block, with its fingerprint ``(high, low)``.

    Later occurrences in the same block are always removed, so they are emitted as runs with a null fingerprint.
    """
    for row, block in _unpack_blocks(batches):
        shard, candidates, crowded = row["suspects"].flatten().flatten()
        words = Words(block["text"])
        high, low = (
            window_hashes(word_hashes, window) for word_hashes in words.hashes()
        )
        starts = window_starts(words.bounds, window)
        starts = starts[
            _flagged_entry_mask(
                _to_sketch_entries(high[starts], shards), shard, candidates, span
            )
        ]
        high, low, row_idx = (
            high[starts].view(np.int64),
            low[starts].view(np.int64),
            offsets_to_row_indices(words.bounds)[starts],
        )
        doc, version = (block[name].to_numpy()[row_idx] for name in DOC_KEY)
        start = (starts - words.bounds[row_idx]).astype(np.int32)

        order = np.lexsort([start, version, doc, low, high])
        is_group_start = run_start_mask(high[order], low[order])
        first = order[is_group_start]
        earliest = first[np.cumsum(is_group_start) - 1]
        # A duplicate row repeats the earliest occurrence at the same position, which must not count as a later one.
        duplicates = np.sort(
            order[
                np.logical_or.reduce(
                    [key[order] != key[earliest] for key in (doc, version, start)]
                )
            ]
        )
        run_first, run_last = (
            duplicates[indices]
            for indices in find_consecutive_runs(
                starts[duplicates] + row_idx[duplicates]
            )
        )
        selected = np.concatenate([first, run_first])
        is_run = np.arange(len(selected)) >= len(first)
        yield pa.record_batch(
            {
                "doc": doc[selected],
                "version": version[selected],
                "start": start[selected],
                "end": start[np.concatenate([first, run_last])] + window,
                "high": pa.array(high[selected], mask=is_run),
                "low": pa.array(low[selected], mask=is_run),
                "crowded": _flagged_entry_mask(
                    _to_sketch_entries(high[selected].view(np.uint64), shards),
                    shard,
                    crowded,
                    span,
                ),
            }
        ).take(np.argsort(selected))


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    spans, offsets = flatten_lists(spans)
    row_idx = offsets_to_row_indices(offsets)
    word_offsets = np.append(words.starts, len(words.data))
    start, end = (
        word_offsets[words.bounds[row_idx] + endpoint.to_numpy()]
        for endpoint in spans.flatten()
    )
    end = np.minimum(end, words.offsets[row_idx + 1])
    run_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(words.data)
    )
    kept_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    kept_text = from_bytes(
        kept_bytes, words.offsets - lengths_to_offsets(end - start)[offsets]
    ).cast(pa.string())
    return to_struct_array(n_words=np.diff(words.bounds), kept_text=kept_text)
