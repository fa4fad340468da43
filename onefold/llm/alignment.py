"""Banded sequence alignment using the diagonal transition algorithm (Ukkonen, 1985)."""

from __future__ import annotations

import numpy as np

# Target number of elements compared per extension step, across all diagonals.
SLIDE_ITEMS = 1 << 16


def within_edit_distance(
    source: np.ndarray, target: np.ndarray, max_edits: int
) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``.

    Tracks the furthest-reaching row on each diagonal for 0, 1, 2, ... edits. The band only includes
    diagonals that can still reach the end within ``max_edits``, so memory is linear and similar
    sequences finish quickly. Elements must be unsigned integers of up to 32 bits. The search is
    skipped when a heuristic upper bound or a lower bound already determines the result.
    """
    if _count_anchored_edits(source, target) <= max_edits:
        return True
    if max(len(source), len(target)) - _count_shared_items(source, target) > max_edits:
        return False
    final_diagonal = len(target) - len(source)
    # Distinct sentinels stop diagonal extension at the end of either sequence.
    padded_source = np.append(source.astype(np.int64), -1)
    padded_target = np.append(target.astype(np.int64), -2)
    center = max_edits + 1
    furthest_rows = np.full(2 * center + 1, -len(padded_source) - len(padded_target))
    furthest_rows[center] = -1
    for edits in range(max_edits + 1):
        low = max(-edits, final_diagonal - max_edits + edits, -len(source))
        high = min(edits, final_diagonal + max_edits - edits, len(target))
        diagonals = np.arange(low, high + 1)
        band = furthest_rows[center + low - 1 : center + high + 2]
        rows = np.maximum(np.maximum(band[1:-1], band[2:]) + 1, band[:-2])
        band[1:-1] = _extend_diagonals(
            padded_source,
            padded_target,
            np.minimum(rows, np.minimum(len(source), len(target) - diagonals)),
            diagonals,
        )
        if furthest_rows[center + final_diagonal] == len(source):
            return True
    return False


def _extend_diagonals(
    source: np.ndarray, target: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """Advance ``rows`` in place to the first mismatch on each diagonal, using increasing strides."""
    active = np.flatnonzero(source[rows] == target[rows + diagonals])
    stride = 32
    while len(active):
        stride = max(min(4 * stride, SLIDE_ITEMS // len(active)), 1)
        lookahead = rows[active, None] + np.arange(stride)
        mismatches = source.take(lookahead, mode="clip") != target.take(
            lookahead + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        rows[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active = active[~has_mismatch]
    return rows


def _count_anchored_edits(source: np.ndarray, target: np.ndarray) -> int:
    """Return an upper bound on the edit distance by aligning on bigrams that occur once in each sequence."""
    bigrams = [
        sequence[:-1].astype(np.uint64) << 32 | sequence[1:]
        for sequence in (source, target)
    ]
    order = (all_bigrams := np.concatenate(bigrams)).argsort(kind="stable")
    equals_previous = np.concatenate(
        [[False], all_bigrams[order[1:]] == all_bigrams[order[:-1]], [False]]
    )
    unique_matches = np.flatnonzero(
        equals_previous[1:-1] & ~equals_previous[:-2] & ~equals_previous[2:]
    )
    unique_matches = unique_matches[
        (order[unique_matches] < len(bigrams[0]))
        & (order[unique_matches + 1] >= len(bigrams[0]))
    ]
    unique_matches = unique_matches[order[unique_matches].argsort()]
    rows = order[unique_matches]
    columns = order[unique_matches + 1] - len(bigrams[0])
    # Drop spurious matches: they lie on isolated diagonals and would block later anchors.
    anchors = np.flatnonzero(np.diff(columns - rows) == 0)
    anchors = anchors[columns[anchors] == np.maximum.accumulate(columns[anchors])]
    rows = np.append(0, rows[anchors])
    columns = np.append(0, columns[anchors])

    # Follow each anchor's diagonal, then use insertions or deletions to reach the next anchor.
    row_gaps = np.diff(rows, append=len(source))
    column_gaps = np.diff(columns, append=len(target))
    steps = np.minimum(row_gaps, column_gaps)
    step_offsets = np.arange(steps.sum()) - np.repeat(steps.cumsum() - steps, steps)
    match_count = np.count_nonzero(
        source[rows.repeat(steps) + step_offsets]
        == target[columns.repeat(steps) + step_offsets]
    )
    return np.maximum(row_gaps, column_gaps).sum() - match_count


def _count_shared_items(source: np.ndarray, target: np.ndarray) -> int:
    """Return the size of the multiset intersection. Every element outside it costs an edit."""
    source, target = np.sort(source), np.sort(target)
    occurrence_indices = np.arange(len(source)) - source.searchsorted(source)
    return np.count_nonzero(
        occurrence_indices
        < target.searchsorted(source, "right") - target.searchsorted(source)
    )
