"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019) for a batch of texts.

A k-mer is a sequence of k consecutive words, labelled with its number of earlier occurrences in the
text. A sketch samples the k-mers with the smallest hashes and keeps them in text order, so two texts
share a sketch only if they contain those k-mers with the same occurrence labels and in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from onefold.llm.batches import (
    to_list_array,
    run_start_mask,
    factorize_by_row,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    positions_in_runs,
    sum_by_row,
    window_hashes,
    window_starts,
)

_RANK_MASK = np.uint64(0xFFFFFFFF00000000)


class Sketches(NamedTuple):
    """Parallel arrays holding the text index and the hash of each sketch."""

    texts: np.ndarray
    hashes: np.ndarray


class Kmers(NamedTuple):
    """The concatenated hashes of a batch's labelled k-mers, and each text's offsets into them."""

    hashes: np.ndarray
    bounds: np.ndarray


def build_labelled_kmers(word_hashes: np.ndarray, bounds: np.ndarray, k: int) -> Kmers:
    """Build occurrence-labelled k-mers from word hashes. A text of fewer than ``k`` words is padded to one k-mer."""
    lengths = np.diff(bounds)
    padded_lengths = np.maximum(lengths, k)
    word_hashes = np.insert(
        word_hashes, np.repeat(bounds[1:], padded_lengths - lengths), 0
    )
    kmers = window_hashes(word_hashes, k)[
        window_starts(lengths_to_offsets(padded_lengths), k)
    ]
    bounds = lengths_to_offsets(padded_lengths - k + 1)
    codes = factorize_by_row(kmers, offsets_to_row_indices(bounds))
    repeated_indices = np.flatnonzero(np.bincount(codes)[codes] > 1)
    repeated_indices = repeated_indices[codes[repeated_indices].argsort(kind="stable")]
    kmers[repeated_indices] += positions_in_runs(
        run_start_mask(codes[repeated_indices])
    ).astype(np.uint64)
    return Kmers(mix64(mix64(kmers)), bounds)


def filter_kmers(kmers: Kmers, mask: np.ndarray) -> Kmers:
    return Kmers(kmers.hashes[mask], lengths_to_offsets(sum_by_row(mask, kmers.bounds)))


def compute_sketches(kmers: Kmers, sample_size: int, num_sketches: int) -> Sketches:
    """Compute ``num_sketches`` sketches of ``sample_size`` k-mers each, for every text that has k-mers."""
    text_indices = np.flatnonzero(np.diff(kmers.bounds))
    starts = kmers.bounds[text_indices]
    positions = np.arange(len(kmers.hashes), dtype=np.uint64)
    high_bits = kmers.hashes & _RANK_MASK
    ranks = np.empty_like(positions)
    sampled_positions = np.empty(
        (sample_size, num_sketches, len(text_indices)), np.int64
    )
    for sketch_index, seed in enumerate(
        mix64(np.arange(1, num_sketches + 1, dtype=np.uint64)) | 1
    ):
        # Pack each k-mer's position into the low 32 bits of its rank, so that the minimum also gives the argmin.
        np.multiply(high_bits, seed, out=ranks)
        ranks |= positions
        for sample in sampled_positions:
            sample[sketch_index] = np.minimum.reduceat(ranks, starts) & ~_RANK_MASK
            ranks[sample[sketch_index]] |= _RANK_MASK
    hashes = np.zeros((num_sketches, len(text_indices)), np.uint64)
    for ordered_positions in np.sort(sampled_positions, axis=0):
        hashes = mix64(hashes + kmers.hashes[ordered_positions])
    return Sketches(np.repeat(text_indices, num_sketches), hashes.T.ravel())


def compute_sketches_by_size(
    kmers: Kmers, max_sample_size: int, num_sketches: int
) -> list[Sketches]:
    """Run ``compute_sketches`` with sample size n for texts of up to 4 ** n k-mers, where larger samples rarely match.

    A text near a size boundary gets both sample sizes, so it can collide with any text up to twice its size.
    """
    text_sizes = np.diff(kmers.bounds)[offsets_to_row_indices(kmers.bounds)]
    sketches = []
    for sample_size in range(1, max_sample_size + 1):
        in_size_range = (
            (text_sizes <= 4**sample_size) | (sample_size == max_sample_size)
        ) & (8 * text_sizes > 4**sample_size)
        sketches.append(
            compute_sketches(
                filter_kmers(kmers, in_size_range),
                sample_size,
                num_sketches * in_size_range.any(),
            )
        )
    return sketches


def to_bucket_lists(sketches: Iterable[Sketches], num_texts: int) -> pa.Array:
    """Return the distinct sketch hashes for each of ``num_texts`` texts."""
    text_indices, hashes = map(np.concatenate, zip(*sketches))
    order = np.lexsort([hashes, text_indices])
    order = order[run_start_mask(text_indices[order], hashes[order])]
    return to_list_array(
        hashes[order].view(np.int64),
        text_indices[order].searchsorted(np.arange(num_texts + 1)),
    )
