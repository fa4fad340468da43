"""Class-factored softmax for the language model, computed on sparse batches of hashed features."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from onefold.llm.batches import run_start_mask, mix64, offsets_to_row_indices

# Branching factor: the number of classes, slots per class, and cells per slot.
WIDTH = 32
SLOTS = WIDTH * WIDTH
CELLS = SLOTS * WIDTH
# Context token lags for each feature: a bigram, a trigram and two skip bigrams.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
# Large enough that many tokens share a feature, whose row is then updated only once.
BATCH_TOKENS = 1 << 14
# Small enough that a block of rows stays in the CPU cache while it is processed.
BLOCK_ROWS = 1 << 11
# Arrays are aligned to this many bytes (two cache lines).
ALIGNMENT = 128
STEP_SIZE = 0.4
# Added to each weight's curvature estimate to keep updates small for rare features.
DAMPING = 4.0
# Weights are quantized to 16-bit multiples of WEIGHT_SCALE and clipped to MAX_WEIGHT, so a token's weights
# also sum within 16 bits and the exponential of the sum can be read from a lookup table.
WEIGHT_SCALE = 0.002
MAX_WEIGHT = 8.0

_EXP_TABLE = np.exp(
    np.arange(1 << 16, dtype=np.uint16).view(np.int16) * WEIGHT_SCALE
).astype(np.float32)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros. Unaligned rows cost an extra cache line per random read."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + ALIGNMENT, np.uint8)
    start = -buffer.ctypes.data % ALIGNMENT
    return buffer[start : start + num_bytes].view(dtype).reshape(shape)


class SoftmaxFactor(NamedTuple):
    """Inputs to one softmax for a batch of ``tokens``: weight row indices per feature, prior row indices, and outcomes."""

    tokens: np.ndarray
    features: np.ndarray
    given: np.ndarray
    outcomes: np.ndarray


class Maxent:
    """Predicts a word's cell from the preceding words. ``masses`` holds smoothed cell counts, which act as the bias.

    Each word is encoded as a 32-bit code. The code modulo ``SLOTS`` is its slot, modulo ``CELLS`` its cell,
    and the remaining bits distinguish words within the cell.

    Each feature is hashed to one row of ``weights``, which has a value for each of the ``WIDTH``
    outcomes. The later softmaxes also include the class or slot in the hash. Every template is applied
    once to slots, which generalise to rare words, and once to words. Each feature type has its own
    ``2 ** hash_bits`` rows, so the many word features do not collide with slot features. The last softmax is
    skipped for slots with a single cell. It only covers rare words, so it uses just the bigram template.
    """

    def __init__(self, masses: np.ndarray, hash_bits: int):
        self.masses = masses
        self.weights = aligned_zeros((2 << hash_bits, WIDTH), np.int16)
        by_slot = masses.reshape(WIDTH, SLOTS).T
        by_class = by_slot.sum(axis=1).reshape(WIDTH, WIDTH)
        self._priors = np.vstack([by_class, by_class.sum(axis=1), by_slot]).astype(
            np.float32
        )
        self._priors /= self._priors.sum(axis=1, keepdims=True)
        self._is_shared = np.count_nonzero(by_slot, axis=1) > 1

    def __setstate__(self, state: dict) -> None:
        """Restore state and realign the weights, since unpickling does not preserve alignment."""
        vars(self).update(
            state, weights=aligned_zeros(state["weights"].shape, np.int16)
        )
        self.weights[:] = state["weights"]

    def probabilities(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of each token's cell given the preceding words in its text."""
        probs = np.ones(len(codes))
        for factor in self._factors(codes, offsets):
            for block, odds in self._odds(factor):
                target_odds = odds.take(
                    np.arange(0, odds.size, WIDTH) + factor.outcomes[block]
                )
                probs[factor.tokens[block]] *= target_odds * (
                    1 / np.einsum("ij->i", odds)
                )
        return probs

    def count_features(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate each weight's observed and model-expected feature counts in place."""
        # While all weights are zero, each softmax equals its prior. The class and slot softmaxes have few
        # distinct priors, so it is enough to count co-occurrences of weight rows and priors.
        coarse_priors = self._priors[: WIDTH + 1]
        cooccurrences = (
            None
            if self.weights.any()
            else np.zeros((len(self.weights), len(coarse_priors)), np.float32)
        )
        for factor in self._factors(codes, offsets):
            _count(observed, factor.features, factor.outcomes)
            if cooccurrences is not None and (factor.given < len(coarse_priors)).all():
                _count(cooccurrences, factor.features, factor.given)
            else:
                _scatter_add_rows(expected, factor.features, self._softmax(factor))
        if cooccurrences is not None:
            for block in _iter_row_blocks(len(expected)):
                expected[block] += cooccurrences[block] @ coarse_priors

    def stepped(
        self, rows: np.ndarray, observed: np.ndarray, expected: np.ndarray
    ) -> np.ndarray:
        """Return the given weight rows after one gradient ascent step, scaled by each weight's estimated curvature."""
        # Slot and word features fire together, so each takes half the step.
        step = (
            STEP_SIZE
            / 2
            * (observed - expected)
            / ((observed + expected) / 2 + DAMPING)
        )
        return np.rint(
            (self.weights[rows] * WEIGHT_SCALE + step).clip(-MAX_WEIGHT, MAX_WEIGHT)
            / WEIGHT_SCALE
        ).astype(np.int16)

    def _factors(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[SoftmaxFactor]:
        slots = (codes & SLOTS - 1).astype(np.int64)
        rows_per_type = len(self.weights) // 2
        max_lag = max(map(max, FEATURE_TEMPLATES))
        # IDs are 1-based so that 0 can mark the start of the text.
        context_ids = np.zeros((2, max_lag + len(slots)), np.uint64)
        context_ids[0, max_lag:], context_ids[1, max_lag:] = slots, codes
        context_ids += 1
        positions = np.arange(len(slots)) - offsets[offsets_to_row_indices(offsets)]

        def build_factor(
            tokens: np.ndarray,
            contexts: np.ndarray,
            prior_rows: np.ndarray,
            outcomes: np.ndarray,
        ) -> SoftmaxFactor:
            features = contexts + prior_rows.view(np.uint64)
            features *= _HASH_MULTIPLIER
            features >>= 65 - rows_per_type.bit_length()
            features[:, 1] += rows_per_type
            return SoftmaxFactor(
                tokens,
                features.view(np.int64).reshape(2 * len(contexts), len(tokens)),
                prior_rows,
                outcomes,
            )

        for start in range(0, len(slots), BATCH_TOKENS):
            end = min(start + BATCH_TOKENS, len(slots))
            tokens = np.arange(start, end)
            lagged_ids = {
                lag: context_ids[:, start + max_lag - lag : end + max_lag - lag]
                * (positions[start:end] >= lag)
                for lag in set().union(*FEATURE_TEMPLATES)
            }
            contexts = np.empty((len(FEATURE_TEMPLATES), 2, len(tokens)), np.uint64)
            for template_id, template in enumerate(FEATURE_TEMPLATES):
                contexts[template_id] = reduce(
                    lambda acc, lag: mix64(acc + lagged_ids[lag]),
                    template,
                    template_id << 40,
                )
            classes = slots[start:end] // WIDTH
            slots_in_class = slots[start:end] & WIDTH - 1
            yield build_factor(tokens, contexts, np.full_like(classes, WIDTH), classes)
            yield build_factor(tokens, contexts, classes, slots_in_class)
            shared_tokens = start + np.flatnonzero(self._is_shared[slots[start:end]])
            cells = codes[shared_tokens].astype(np.int64) // SLOTS & WIDTH - 1
            yield build_factor(
                shared_tokens,
                contexts[:1].take(shared_tokens - start, axis=2),
                WIDTH + 1 + slots[shared_tokens],
                cells,
            )

    def _odds(self, factor: SoftmaxFactor) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the unnormalized softmax values for each block of tokens."""
        for block in _iter_row_blocks(len(factor.tokens)):
            logits = self.weights.take(factor.features[0, block], axis=0)
            for rows in factor.features[1:, block]:
                logits += self.weights.take(rows, axis=0)
            odds = _EXP_TABLE.take(logits.view(np.uint16), mode="wrap")
            odds *= self._priors.take(factor.given[block], axis=0)
            yield block, odds

    def _softmax(self, factor: SoftmaxFactor) -> np.ndarray:
        softmax = aligned_zeros((len(factor.tokens), WIDTH), np.float32)
        for block, odds in self._odds(factor):
            np.einsum(
                "ij,i->ij", odds, 1 / np.einsum("ij->i", odds), out=softmax[block]
            )
        return softmax


def _iter_row_blocks(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + BLOCK_ROWS) for start in range(0, num_rows, BLOCK_ROWS)
    )


def _count(counts: np.ndarray, features: np.ndarray, columns: np.ndarray) -> None:
    """Increment ``counts`` at each token's column in all of its feature rows."""
    np.add.at(
        counts.ravel(), (features * counts.shape[1] + columns).ravel(), np.float32(1)
    )


def _scatter_add_rows(
    totals: np.ndarray, features: np.ndarray, values: np.ndarray
) -> None:
    """Add each token's row of ``values`` to all of its feature rows in ``totals``.

    Sorting groups the tokens by destination row. Groups of equal size then form a
    rectangular array, which is summed in whole rows rather than element by element.
    """
    token_bits = max(len(values) - 1, 1).bit_length()
    keys = features.astype(
        np.promote_types(np.uint32, np.min_scalar_type((len(totals) << token_bits) - 1))
    )
    keys <<= token_bits
    keys |= np.arange(len(values), dtype=keys.dtype)
    keys = keys.ravel()
    keys.sort()
    rows = keys >> token_bits
    tokens = keys & (1 << token_bits) - 1
    starts = np.flatnonzero(run_start_mask(rows))
    sizes = np.diff(starts, append=len(rows))
    order = np.argsort(
        sizes.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
    )
    starts, sizes = starts[order], sizes[order]
    rows = rows[starts].astype(np.intp)
    row_view = totals.view(f"V{totals.strides[0]}")
    block_start = 0
    while block_start < len(rows):
        group_size = int(sizes[block_start])
        block = slice(
            block_start,
            min(
                sizes.searchsorted(group_size, "right"),
                block_start + BLOCK_ROWS // group_size + 1,
            ),
        )
        increments = values.take(
            tokens.take(starts[block] + np.arange(group_size)[:, None]), axis=0
        )
        updated = totals.take(rows[block], axis=0)
        updated += increments[0] if group_size == 1 else increments.sum(axis=0)
        row_view.put(rows[block], updated.view(row_view.dtype))
        block_start = block.stop
