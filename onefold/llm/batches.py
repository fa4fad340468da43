"""Vectorized helpers for text in Arrow batches, shared by the operators' Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text a task processes at a time. Longer texts are not split.
SLICE_BYTES = 1 << 21
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def batch_udf(
    func: Callable[..., pa.Array], return_type: str, slice_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices with about ``slice_size`` bytes or elements in the first column."""

    def apply_in_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        _release_memory()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            _, offsets = (
                flatten_lists(columns[0])
                if hasattr(columns[0], "value_lengths")
                else to_byte_buffer(columns[0])
            )
            for row_slice in iter_row_slices(offsets, slice_size):
                yield func(*(column[row_slice] for column in columns))
        _release_memory()

    return arrow_udf(apply_in_slices, return_type)


def _release_memory() -> None:
    """Release unused memory, which the Arrow and NumPy allocators would each hold at peak size in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its class definition, which executors cannot import."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_row_slices(offsets: np.ndarray, slice_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows that start in the same block of ``slice_size`` bytes."""
    slice_starts = np.flatnonzero(run_start_mask(offsets[:-1] // slice_size)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(offsets) - 1]))


def split_batches(
    batches: Iterator[pa.RecordBatch], slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``slice_size`` bytes in the ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(to_byte_buffer(batch["text"])[1], slice_size)
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        if len(texts)
        else np.zeros(1, int)
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``to_byte_buffer``. Offsets count elements of ``data``, which may be wider than a byte."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array, inverting ``to_list_array``. Null lists count as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    totals[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=totals.dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its run, restarting wherever ``is_run_start`` is true."""
    indices = np.arange(len(is_run_start))
    return indices - np.maximum.accumulate(indices * is_run_start)


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive integers."""
    is_run_start = run_start_mask(positions - np.arange(len(positions)))
    return np.flatnonzero(is_run_start), np.flatnonzero(np.roll(is_run_start, -1))


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def window_hashes(hashes: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` elements by doubling from hashes that cover ``span`` elements each."""
    while span < width:
        step = min(span, width - span)
        hashes = mix64(mix64(hashes[:-step]) + hashes[step:])
        span += step
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all windows of ``width`` elements that do not cross a row boundary."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.arange(counts.sum()) + np.repeat(
        offsets[:-1] - lengths_to_offsets(counts)[:-1], counts
    )


def factorize_by_row(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Encode ``(hash, row index)`` pairs as dense integer codes, so equal pairs share a code."""
    return (
        pa.array(mix64(hashes) + row_indices.astype(np.uint64))
        .dictionary_encode()
        .indices.to_numpy()
    )


def not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26


class Words:
    """Texts tokenized into runs of bytes that satisfy the ``letters`` predicate, optionally with A-Z lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(
        self,
        texts: pa.Array,
        lower: bool = False,
        letters: Callable[[np.ndarray], np.ndarray] = not_space,
    ):
        data, self.offsets = to_byte_buffer(texts)
        self.data = np.frombuffer(data.tobytes().lower(), np.uint8) if lower else data
        self.inside = letters(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index among them."""
        words = from_bytes(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return words.dictionary, words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return each word's 128-bit hash as two rows of 64-bit halves."""
        distinct_words, indices = self.encoded()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, distinct_words.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(indices, axis=1)
