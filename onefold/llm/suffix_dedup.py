"""Remove long repeated byte strings using a partitioned suffix array.

Two suffixes only match if they share a prefix of the minimum length, and equal prefixes have the same
minimizer: the q-gram with the smallest hash. Suffixes are therefore partitioned by minimizer.
Consecutive suffixes usually share a minimizer and are shuffled together as one text segment.

1. A single scan lists the segment locations, without their bytes. Minimizers that occur once are dropped.
2. Identical segments are deduplicated and counted, and only distinct ones are extracted from the texts.
3. Each task sorts the suffixes of its segments by bucket-pointer refinement (Schürmann and Stoye,
   2007) and finds repeats by comparing adjacent suffixes.

A hot minimizer with too many distinct segments, such as one at the boundary of a very common passage,
is repartitioned by longer q-grams, and ultimately by the whole string. This bounds each task's input.

Repeated word sequences are found the same way, after encoding each word as a fixed-width hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    octet_length,
    struct,
)

from onefold.llm.batches import (
    SPANS_SCHEMA,
    Words,
    to_byte_buffer,
    to_list_array,
    to_struct_array,
    batch_udf,
    run_start_mask,
    find_consecutive_runs,
    flatten_lists,
    from_bytes,
    mix64,
    offsets_to_row_indices,
    split_batches,
    iter_row_slices,
    sum_by_row,
    window_hashes,
    window_starts,
)
from onefold.llm.rows import (
    DOC_KEY,
    broadcast_if_small,
    conclude,
    to_keyed_texts,
    hint_hash_join,
    text_or_empty,
    add_struct_fields,
)
from onefold.llm.spans import (
    join_removed_spans,
    merge_packed,
    merge_spans,
    total_span_length,
)
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage, stage_with_count

# Minimizers with more distinct segments than this are repartitioned about FAN_OUT times more finely.
CROWD_SEGMENTS = 4000
FAN_OUT = 7
# Batch sizes: bytes per scan chunk, bytes per suffix sort, and suffixes per refinement step.
SCAN_BYTES = 1 << 16
SORT_BYTES = 1 << 17
REFINE_SUFFIXES = 1 << 14
WORD_HASH_DTYPE = np.dtype("<u4")

_DIGEST_COLUMNS = ["high", "low"]
_LOCATIONS_SCHEMA = "doc long, version long, copies long, start int, end int, minimizer long, hits long, high long, low long"
_SEGMENTS_SCHEMA = "minimizer long, doc long, version long, copies long, text binary"
_RUNS_SCHEMA = "doc long, version long, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int | None = None,
    cut_passages: bool = True,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Matches are
    always evaluated on the original input and never cross document boundaries. Duplicate rows count as
    separate occurrences, so they trigger removals in each other.

    If ``min_words`` is set, any repeated sequence of that many words, split on ASCII whitespace, is a
    passage, regardless of its byte length or the whitespace between its words. Passages are reported in
    ``passages`` (word positions) and ``n_passage_words``, and also removed unless ``cut_passages`` is false.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (byte offsets ``[start, end)``), ``kept_bytes``
    and ``kept_text``, which also drops any partial characters left at span boundaries.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string must have at least one byte.")
    if min_words is not None and min_words < 1:
        raise ValueError("A repeated run must have at least one word.")
    texts = to_keyed_texts(docs, id_col, text_col).selectExpr(
        *DOC_KEY, "1L AS copies", "binary(text) AS text"
    )
    run_search = partial(conclude, docs.sparkSession, small_batches=True)
    spans = run_search(
        "repeated-bytes", lambda: merge_spans(_find_repeated_spans(texts, min_bytes))
    )
    if min_words:
        passages = run_search(
            "repeated-words", lambda: _find_repeated_passages(texts, min_words)
        )
        spans = spans.join(
            passages.withColumnRenamed("removed_spans", "passages").hint("merge"),
            DOC_KEY,
            "full",
        )
    docs = join_removed_spans(docs, spans, id_col, text_col)
    text = text_or_empty(text_col).cast("binary")
    docs = docs.withColumn("n_bytes", octet_length(text).cast("bigint"))
    if min_words:
        docs = docs.withColumn("passages", coalesce("passages", array()))
        docs = docs.withColumn("n_passage_words", total_span_length("passages"))
    if min_words and cut_passages:
        # Use a single UDF, since each additional one would keep another Python worker alive per core.
        remove_udf = batch_udf(
            _remove_spans_and_passages,
            f"removed_spans {SPANS_SCHEMA}, kept_bytes binary, kept_text string",
        )
        docs = add_struct_fields(
            docs, remove_udf.asNondeterministic()(text, "removed_spans", "passages")
        )
        return docs.withColumn("n_removed", total_span_length("removed_spans"))
    return docs.withColumns(
        {
            "kept_bytes": batch_udf(_build_retained_bytes, "binary")(
                text, "removed_spans"
            ),
            "kept_text": batch_udf(_build_retained_text, "string").asNondeterministic()(
                text, "removed_spans"
            ),
        }
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int | None = None
) -> DataFrame:
    """Return the possibly overlapping spans of repeated substrings in ``texts (doc, version, copies, text)``.

    ``choices`` is the minimizer window size: the number of q-grams in a substring of ``length`` bytes.
    Recursive calls treat segments as texts, with the halves of their 128-bit digest as ``doc`` and ``version``.
    """
    choices = choices or length - length // 3
    locations = stage(
        texts.mapInArrow(partial(_list_segments, length, choices), _LOCATIONS_SCHEMA),
        "segments",
    )
    repeated_minimizers = (
        locations.groupBy("minimizer")
        .agg(expr("sum(copies * hits)").alias("all"))
        .filter("all > 1")
        .drop("all")
    )
    locations = stage(
        lookup_join(
            locations.drop("hits"),
            repeated_minimizers,
            ["minimizer"],
            "left_semi",
            by="doc",
        ),
        "shared-segments",
    )

    distinct_segments = locations.groupBy("minimizer", *_DIGEST_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.min(struct(*DOC_KEY, "start", "end")).alias("at"),
    )
    distinct_segments = stage(
        distinct_segments.select("minimizer", *_DIGEST_COLUMNS, "copies", "at.*"),
        "different-segments",
    )
    segments_by_doc = distinct_segments.groupBy(*DOC_KEY).agg(
        collect_list(struct(*distinct_segments.drop(*DOC_KEY).columns)).alias("wanted")
    )
    segments = (
        texts.join(hint_hash_join(segments_by_doc), DOC_KEY)
        .select("text", "wanted")
        .mapInArrow(_extract_segments, _SEGMENTS_SCHEMA)
    )

    hot_keys = (
        distinct_segments.groupBy("minimizer")
        .count()
        .filter((col("count") > CROWD_SEGMENTS) & lit(choices > 1))
    )
    hot_keys, hot_key_count = stage_with_count(
        hot_keys.select("minimizer"), "crowded-minimizers"
    )
    if hot_key_count:
        segments = stage(segments, "segment-texts")
        hot_keys = broadcast_if_small(hot_keys, hot_key_count)
        hot_segments = (
            segments.join(hot_keys, "minimizer", "left_semi")
            .drop("minimizer")
            .dropDuplicates(DOC_KEY)
        )
        runs = _find_repeats_in_segments(
            segments.join(hot_keys, "minimizer", "left_anti"), length
        )
        runs = runs.unionByName(
            _find_repeated_spans(
                stage(hot_segments, "crowded-segments"),
                length,
                max(choices // FAN_OUT, 1),
            )
        )
    else:
        runs = _find_repeats_in_segments(segments, length)

    matches = lookup_join(
        locations,
        runs.toDF(*_DIGEST_COLUMNS, "run_start", "run_end"),
        _DIGEST_COLUMNS,
        "inner",
        by="doc",
    )
    return matches.selectExpr(
        *DOC_KEY, "start + run_start AS start", "start + run_end AS end"
    )


def _find_repeated_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return the merged spans of repeated sequences of ``width`` words. Partially matched word hashes are ignored."""
    hash_size = WORD_HASH_DTYPE.itemsize
    hashed_texts = stage(
        texts.withColumn("text", batch_udf(_hash_words, "binary")("text")), "word-codes"
    )
    byte_spans = _find_repeated_spans(hashed_texts, width * hash_size)
    word_spans = byte_spans.selectExpr(
        *DOC_KEY,
        f"(start + {hash_size - 1}) DIV {hash_size} AS start",
        f"end DIV {hash_size} AS end",
    )
    return merge_spans(word_spans.filter(word_spans.end - word_spans.start >= width))


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    return from_bytes(words.hashes()[0].astype(WORD_HASH_DTYPE), words.bounds)


def _remove_spans_and_passages(
    texts: pa.Array, spans: pa.Array, passages: pa.Array
) -> pa.Array:
    """Merge the byte spans with the passages, and return the merged spans and the retained bytes and text.

    A passage covers the bytes from the start of its first word to the end of its last word.
    """
    words, (spans, span_offsets), (passages, passage_offsets) = (
        Words(texts),
        flatten_lists(spans),
        flatten_lists(passages),
    )
    start_word, end_word = (
        endpoint.to_numpy() + words.bounds[offsets_to_row_indices(passage_offsets)]
        for endpoint in passages.flatten()
    )
    starts = np.append(
        spans.field("start"),
        words.starts[start_word]
        - words.offsets[offsets_to_row_indices(passage_offsets)],
    )
    ends = np.append(
        spans.field("end"),
        words.ends[end_word - 1]
        - words.offsets[offsets_to_row_indices(passage_offsets)],
    )
    row_order = np.append(
        offsets_to_row_indices(span_offsets), offsets_to_row_indices(passage_offsets)
    ).argsort()
    spans = merge_packed(
        to_list_array(
            (starts << 32 | ends - starts)[row_order], span_offsets + passage_offsets
        )
    )
    return to_struct_array(
        removed_spans=spans,
        kept_bytes=_build_retained_bytes(texts, spans),
        kept_text=_build_retained_text(texts, spans),
    )


def _find_repeats_in_segments(segments: DataFrame, length: int) -> DataFrame:
    # Duplicate rows yield duplicate segments. collect_set only deduplicates them if the bytes are cast to string.
    members = collect_set(struct(*DOC_KEY, "copies", col("text").cast("string")))
    members = members.cast(
        "array<struct<doc: long, version: long, copies: long, text: binary>>"
    )
    partitions = segments.groupBy("minimizer").agg(members.alias("members"))
    return partitions.mapInArrow(partial(_find_repeated_runs, length), _RUNS_SCHEMA)


def _list_segments(
    length: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = to_byte_buffer(batch["text"])
        chunk_starts = range(0, len(data) - length + 1, SCAN_BYTES)
        if not chunk_starts:
            continue
        chunk_results = [
            _scan_segments(chunk_start, data, offsets, length, choices)
            for chunk_start in chunk_starts
        ]
        row_idx, start, end, minimizer, hits = map(np.concatenate, zip(*chunk_results))
        view = memoryview(data)
        digests = b"".join(
            xxhash.xxh3_128_digest(view[low:high])
            for low, high in zip(start.tolist(), end.tolist())
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        start, end = (
            (endpoint - offsets[row_idx]).astype(np.int32) for endpoint in (start, end)
        )
        yield pa.record_batch(
            {name: batch[name].take(row_idx) for name in (*DOC_KEY, "copies")}
            | {
                "start": start,
                "end": end,
                "minimizer": minimizer,
                "hits": hits,
                "high": high,
                "low": low,
            }
        )


def _scan_segments(
    first: int, data: np.ndarray, offsets: np.ndarray, length: int, choices: int
) -> tuple:
    """Return the row index, start, end, minimizer and minimizer count of each segment in the chunk at ``first``."""
    chunk = data[first : first + SCAN_BYTES + length - 1]
    num_substrings = len(chunk) - length + 1
    gram_size = length - choices + 1
    hashes = window_hashes(
        mix64(_pack_sort_keys(chunk, min(gram_size, 8))), gram_size, min(gram_size, 8)
    )[: len(chunk) - gram_size + 1]
    position_mask = np.uint64((1 << (SCAN_BYTES + length).bit_length()) - 1)
    rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < choices:
        step = min(window_size, choices - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step

    is_segment_start = run_start_mask(rolling_min)
    text_starts = (
        offsets[offsets.searchsorted(first) : offsets.searchsorted(first + len(chunk))]
        - first
    )
    boundaries = np.concatenate([text_starts, text_starts - length + 1])
    is_segment_start[boundaries[(boundaries >= 0) & (boundaries < num_substrings)]] = (
        True
    )
    start = np.flatnonzero(is_segment_start)
    minimizer = hashes[rolling_min[start] & position_mask].view(np.int64)
    start, end = (
        first + start,
        first + np.append(start[1:], num_substrings) + length - 1,
    )
    row_idx = offsets.searchsorted(start, "right") - 1
    in_bounds = end <= offsets[row_idx + 1]
    row_idx = row_idx[in_bounds]
    start = start[in_bounds]
    end = end[in_bounds]
    minimizer = minimizer[in_bounds]
    # Periodic text repeats the same minimizer, so merge those occurrences into segments of bounded size.
    is_segment_start = run_start_mask(
        row_idx, minimizer, (start - offsets[row_idx]) // length
    )
    hits = np.diff(np.flatnonzero(is_segment_start), append=len(is_segment_start))
    return (
        row_idx[is_segment_start],
        start[is_segment_start],
        end[np.roll(is_segment_start, -1)],
        minimizer[is_segment_start],
        hits,
    )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the requested segments. Spark SQL would first copy the full text for each segment."""
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        segments, segment_offsets = flatten_lists(batch["wanted"])
        start, end = (
            offsets[offsets_to_row_indices(segment_offsets)]
            + segments.field(name).to_numpy()
            for name in ("start", "end")
        )
        texts = [
            data[low:high].tobytes() for low, high in zip(start.tolist(), end.tolist())
        ]
        metadata = [
            segments.field(name) for name in ("minimizer", *_DIGEST_COLUMNS, "copies")
        ]
        yield pa.record_batch(
            [*metadata, texts], ["minimizer", *DOC_KEY, "copies", "text"]
        )


def _find_repeated_runs(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of repeated substrings in the segments, sorting several whole minimizer partitions at a time."""
    for batch in batches:
        # If every segment in a partition has a duplicate, all of its suffixes match and the sort can be skipped.
        members, member_offsets = flatten_lists(batch["members"])
        has_singleton = (
            sum_by_row(members.field("copies").to_numpy() == 1, member_offsets) > 0
        )
        doc, version, _, texts = (
            batch["members"].filter(~has_singleton).flatten().flatten()
        )
        sizes = np.diff(to_byte_buffer(texts)[1]).astype(np.int32)
        yield pa.record_batch(
            {
                "doc": doc,
                "version": version,
                "start": np.zeros_like(sizes),
                "end": sizes,
            }
        )

        partitions = batch["members"].filter(has_singleton)
        members, member_offsets = flatten_lists(partitions)
        for row_slice in iter_row_slices(
            to_byte_buffer(members.field("text"))[1][member_offsets], SORT_BYTES
        ):
            doc, version, copies, texts = partitions[row_slice].flatten().flatten()
            data, offsets = to_byte_buffer(texts)
            is_start = np.zeros(len(data), bool)
            is_start[window_starts(offsets, length)] = True
            is_repeated = is_start & np.repeat(copies.to_numpy() > 1, np.diff(offsets))
            order, pointers = sort_suffixes(data, length)
            is_repeated[
                _find_matching_suffixes(data, order[is_start[order]], pointers, length)
            ] = True

            starts = np.flatnonzero(is_repeated)
            segment_idx = offsets.searchsorted(starts, "right") - 1
            first, last = find_consecutive_runs(starts + segment_idx)
            starts = (starts - offsets[segment_idx]).astype(np.int32)
            segment_idx = segment_idx[first]
            runs = {"start": starts[first], "end": starts[last] + length}
            yield pa.record_batch(
                {"doc": doc.take(segment_idx), "version": version.take(segment_idx)}
                | runs
            )


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by at least their first ``depth`` bytes, and return the order and each suffix's bucket pointer.

    A pointer is the 1-based position at which the suffix's bucket starts in the sorted order. Initial
    buckets group suffixes by their first 8 bytes. A bucket whose members share ``offset`` bytes is refined
    by sorting on the pointers ``offset`` positions ahead. Pointers are updated in place, so each bucket
    benefits from earlier refinements. Suffixes with equal final pointers share a ``depth``-byte prefix.
    """
    order = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)

    def split_buckets(positions: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by key, update their pointers, and return the positions that are still tied."""
        key_order = keys.argsort()
        order[positions] = suffixes = order[positions][key_order]
        is_bucket_start = run_start_mask(keys[key_order])
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start) + 1
        return positions[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def refine_buckets(tied: np.ndarray, offset: int) -> None:
        if offset >= depth or not len(tied):
            return
        bucket_offsets = np.append(
            np.flatnonzero(run_start_mask(pointers[order[tied]])), len(tied)
        )
        still_tied = []
        for bucket_slice in iter_row_slices(bucket_offsets, REFINE_SUFFIXES):
            positions = tied[
                bucket_offsets[bucket_slice.start] : bucket_offsets[bucket_slice.stop]
            ]
            suffixes = order[positions]
            still_tied.append(
                split_buckets(
                    positions, pointers[suffixes] << 32 | pointers[suffixes + offset]
                )
            )
        refine_buckets(np.concatenate(still_tied), 2 * offset)

    refine_buckets(split_buckets(np.arange(len(data)), _pack_sort_keys(data, 8)), 8)
    return order, pointers


def _find_matching_suffixes(
    data: np.ndarray, order: np.ndarray, pointers: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffixes that share a ``length``-byte prefix with an adjacent suffix in sorted order."""
    left, right = order[:-1], order[1:]
    is_match = pointers[left] == pointers[right]
    # Refinement may have compared more than `length` bytes, so adjacent suffixes in different buckets
    # are compared directly if the first and last bytes of their prefixes match.
    keys = _pack_sort_keys(data, min(length, 8))
    tail_offset = max(length - 8, 0)
    candidates = np.flatnonzero(
        ~is_match
        & (keys[left] == keys[right])
        & (keys[left + tail_offset] == keys[right + tail_offset])
    )
    substrings = sliding_window_view(data, length)
    for chunk_start in range(0, len(candidates), REFINE_SUFFIXES):
        chunk = candidates[chunk_start : chunk_start + REFINE_SUFFIXES]
        is_match[chunk] = (substrings[left[chunk]] == substrings[right[chunk]]).all(
            axis=1
        )
    return np.concatenate([left[is_match], right[is_match]])


def _pack_sort_keys(data: np.ndarray, size: int) -> np.ndarray:
    """Pack the ``size`` bytes (at most 8) at each position into an order-preserving integer, zero-padding at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(
        np.uint64
    ) >> np.uint64(64 - 8 * size)


def _iter_retained_pieces(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        span_pairs = pairwise([{"end": 0}, *removed_spans, {"start": len(text)}])
        yield [
            text[prev_span["end"] : next_span["start"]]
            for prev_span, next_span in span_pairs
        ]


def _build_retained_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(pieces) for pieces in _iter_retained_pieces(texts, spans)],
        pa.binary(),
    )


def _build_retained_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    decoded = (
        "".join(piece.decode(errors="ignore") for piece in pieces)
        for pieces in _iter_retained_pieces(texts, spans)
    )
    return pa.array(list(decoded), pa.string())
