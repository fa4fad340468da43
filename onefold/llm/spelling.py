"""Group spelling variants by mapping each word to a more frequent word at edit distance one.

Two distinct words are at edit distance one if and only if their common prefix and common suffix cover
all but one code point of the longer word. The check is vectorized: words are encoded as padded code
point matrices, and each pair of word blocks is compared column by column, forward and backward.

Blocking limits the comparisons to candidate pairs. An edit falls in one half of the longer word and
leaves the other half unchanged, so words are grouped by the text outside such a range, called a zone.
Oversized groups bisect their zone repeatedly, down to a single code point, where the alphabet bounds
the group size. No pairs are missed, and each is counted only in the zone containing its first mismatch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from onefold.llm.batches import (
    Words,
    is_ascii_letter,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_batches,
)
from onefold.llm.rows import broadcast_if_small, conclude, text_or_empty
from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage, stage_with_count, stage_measured

TEXT_BYTES = 1 << 23
# Groups with more words than this are split using narrower zones.
LARGE_GROUP_WORDS = 1024
BLOCK_WORDS = 16
# Number of block pairs (tiles) compared per batch.
TILES_PER_BATCH = 2048

_ZONE_KEYS = ["length", "low", "high"]


def group_spellings(
    docs: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    text_col: str = "text",
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word in a corpus.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lowercased, that have at least
    ``min_length`` code points and occur ``n >= min_count`` times. ``n_near`` counts a word's neighbors:
    the words one code point insertion, deletion or substitution away. The most frequent neighbor, with
    ties broken by code point order, is the canonical ``form`` if its count ``form_n`` is at least
    ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of
    forms, or the word itself if it has no form.

    Null and empty texts yield no words, texts and words are never truncated, and duplicate rows are
    counted each time. Other columns are ignored, and empty input produces empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "The dominance must be above 1, or two words could be each other's form."
        )

    def build_spelling_groups() -> DataFrame:
        counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
            _count_words, "word string, n bigint"
        )
        counts = (
            counts.filter(F.length("word") >= min_length)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        words = stage(counts.filter(counts.n >= min_count), "words")
        return _with_roots(_with_canonical_forms(words, dominance)).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )

    return conclude(docs.sparkSession, "spellings", build_spelling_groups)


def tokenize_latin_words(texts: pa.Array) -> Words:
    """Tokenize texts into Latin words. UTF-8 encodes U+00C0 to U+00FF as byte pairs with lead byte 0xC3."""

    def letter_mask(data: np.ndarray) -> np.ndarray:
        is_lead_byte = data == 0xC3
        return is_ascii_letter(data) | is_lead_byte | np.roll(is_lead_byte, 1)

    return Words(texts, lower=True, letters=letter_mask)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT_BYTES):
        vocabulary, word_ids = tokenize_latin_words(batch["text"]).encoded()
        yield pa.record_batch(
            {"word": vocabulary.cast(pa.string()), "n": np.bincount(word_ids)}
        )


def _with_canonical_forms(words: DataFrame, dominance: float) -> DataFrame:
    # Negate the count so that the smallest struct is the most frequent word, with ties broken by word order.
    members = sort_array(collect_list(struct((-col("n")).alias("rarity"), "word")))
    groups = (
        _assign_zones(words)
        .groupBy(*_ZONE_KEYS, "outside")
        .agg(members.alias("members"))
        .filter("size(members) > 1")
    )
    neighbors = groups.mapInArrow(
        _find_near_words,
        "word string, n_near bigint, best struct<rarity: bigint, word: string>",
    )
    totals = union_all([words.withColumn("n_near", lit(0)), neighbors]).groupBy("word")
    totals = totals.agg(
        F.max("n").alias("n"),
        F.sum("n_near").alias("n_near"),
        F.min("best").alias("best"),
    )
    form = when(-totals.best.rarity >= dominance * totals.n, totals.best)
    return stage(
        totals.select(
            "word",
            "n",
            "n_near",
            form.word.alias("form"),
            (-form.rarity).alias("form_n"),
        ),
        "forms",
    )


def _assign_zones(words: DataFrame) -> DataFrame:
    """Return one row per word and zone ``[low, high)``, with a blocking key that hashes the text ``outside`` it.

    ``length`` refers to the longer word of a pair, so each word is emitted for its own length and that plus one.
    """
    pending = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS length"
    )
    pending = pending.selectExpr("*", "0 AS low", "length AS high")
    completed = []
    midpoint = "int((low + high) DIV 2)"
    blocking_key = expr(
        "xxhash64(length, low, high, left(word, low), right(word, length - high))"
    )
    while True:
        halves = pending.selectExpr(
            "word",
            "n",
            "length",
            f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
        )
        halves = halves.filter("low < high").withColumn("outside", blocking_key)
        group_sizes = halves.filter("high - low > 1").groupBy("outside").count()
        hot_keys, hot_key_count = stage_with_count(
            group_sizes.filter(col("count") > LARGE_GROUP_WORDS).drop("count"),
            "crowded-zones",
        )
        if not hot_key_count:
            return union_all([*completed, halves])
        hot_keys = broadcast_if_small(hot_keys, hot_key_count)
        completed.append(halves.join(hot_keys, "outside", "left_anti"))
        pending = stage(
            halves.join(hot_keys, "outside", "left_semi").drop("outside"),
            "crowded-words",
        )


def _with_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root by pointer doubling. Counts grow geometrically along a chain, so few passes are needed."""
    words = forms.withColumn("root", coalesce("form", "word"))
    while True:
        next_hops = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS beyond"
        )
        words, metrics = stage_measured(
            lookup_join(words, next_hops, ["root"], by="word"),
            "roots",
            moved=count("beyond"),
        )
        words = words.withColumn("root", coalesce("beyond", "root")).drop("beyond")
        if not metrics["moved"]:
            return words


def _find_near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbor count and most frequent neighbor of each word that has neighbors in its group.

    Pairs are aggregated within the task and never shuffled.
    """
    for batch in batches:
        for length in batch["length"].unique():
            groups = batch.filter(pc.equal(batch["length"], length))
            members, group_offsets = flatten_lists(groups["members"])
            low, high = (
                groups[name].to_numpy()[offsets_to_row_indices(group_offsets)]
                for name in ("low", "high")
            )
            counts = np.zeros(len(members), np.int64)
            best_neighbor = np.full(len(members), len(members))
            for a, b, first_mismatch in find_single_edit_pairs(
                members.field("word"), group_offsets, length.as_py()
            ):
                in_zone = (low[a] <= first_mismatch) & (first_mismatch < high[a])
                for word_idx, neighbor_idx in (
                    (a[in_zone], b[in_zone]),
                    (b[in_zone], a[in_zone]),
                ):
                    np.add.at(counts, word_idx, 1)
                    np.minimum.at(best_neighbor, word_idx, neighbor_idx)
            matched = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "word": members.field("word").take(matched),
                    "n_near": counts[matched],
                    "best": members.take(best_neighbor[matched]),
                }
            )


def find_single_edit_pairs(
    words: pa.Array, group_offsets: np.ndarray, length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the indices ``a < b`` and common prefix lengths of same-group words at edit distance one.

    Results are yielded per batch of tiles. Words in a group must be distinct and have ``length`` or
    ``length - 1`` code points. Pairs in which both words have the shorter length are excluded.
    """
    is_short = pc.utf8_length(words).to_numpy() < length
    code_points = (
        np.array(words.to_pylist(), f"<U{length}").view("<u4").reshape(-1, length).T + 1
    )
    forward = np.ascontiguousarray(code_points, np.min_scalar_type(code_points.max()))
    forward[-1, is_short] = 0
    backward = np.where(is_short, np.roll(forward, 1, axis=0), forward)[::-1]

    left_starts, right_starts, group_ends = _block_pairs(group_offsets)
    for offset in range(0, len(group_ends), TILES_PER_BATCH):
        left, right, end = (
            values[offset : offset + TILES_PER_BATCH]
            for values in (left_starts, right_starts, group_ends)
        )
        prefix, suffix = (
            _common_prefix_lengths(columns, left, right)
            for columns in (forward, backward)
        )
        matches = np.flatnonzero(prefix + suffix >= length - 1)
        row, column, tile = np.unravel_index(matches, prefix.shape)
        a, b = left[tile] + row, right[tile] + column
        is_valid = (
            (a < b)
            & (b < end[tile])
            & ~(is_short.take(a, mode="clip") & is_short.take(b, mode="clip"))
        )
        yield a[is_valid], b[is_valid], prefix.ravel()[matches[is_valid]]


def _block_pairs(
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each block with itself and each later block in its group, returning both starts and the group end."""

    def split_into_blocks(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = lengths_to_offsets(-((starts - ends) // BLOCK_WORDS))
        range_idx = offsets_to_row_indices(offsets)
        return (
            range_idx,
            starts[range_idx]
            + (np.arange(len(range_idx)) - offsets[range_idx]) * BLOCK_WORDS,
        )

    group_idx, starts = split_into_blocks(group_offsets[:-1], group_offsets[1:])
    ends = group_offsets[1:][group_idx]
    block_idx, right_starts = split_into_blocks(starts, ends)
    return starts[block_idx], right_starts, ends[block_idx]


def _common_prefix_lengths(
    columns: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the number of matching leading columns, indexed by left block word, right block word and tile."""
    word_offsets = np.arange(BLOCK_WORDS)[:, None]
    left = (left + word_offsets)[:, None]
    right = right + word_offsets
    still_matching = np.ones((BLOCK_WORDS, *right.shape), bool)
    prefix_lengths = np.zeros(
        still_matching.shape, np.min_scalar_type(2 * len(columns))
    )
    for column in columns:
        still_matching &= column.take(left, mode="clip") == column.take(
            right, mode="clip"
        )
        prefix_lengths += still_matching.view(np.uint8)
    return prefix_lengths
