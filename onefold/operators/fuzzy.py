"""Fuzzy matching of duplicates that share no match key, by similar name or similar name and address.

Both searches first deduplicate identical records, so each distinct value is compared once. Only records
that share a blocking key are compared, and the matching pairs are then expanded back to all duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join, pairs_in_blocks, tiled_join
from onefold.session import run_in_parallel
from onefold.sources.scratch import stage, stage_measured

# A block of names is split further while it needs more than this many comparisons per row.
COMPARISONS_PER_ROW = 2000
# Each split consumes a third of the remaining name, so there is little to gain after a few.
MAX_SPLITS = 4

# MinHash LSH bands and hashes per band, sampled from a shared pool. Names and streets come from a
# small vocabulary, so many unrelated records are about 50% similar and bands must be long. A pair with
# similarity s is compared with probability near 1 - (1 - s ** 14) ** 112: 99% at 0.8, 0.7% at 0.5.
BANDS = 112
BAND_HASHES = 14
POOL_HASHES = 512
# Each band is searched in shards of about this many texts, and each task processes a few shards.
SHARD_TEXTS = 2_000_000
SHARDS_PER_TASK = 2
# Number of Arrow batches whose band hashes are packed together.
PACKED_BATCHES = 8
# Shuffle record for one text in one band. Ids are delta-encoded.
_BUCKET_ENTRY_DTYPE = np.dtype([("bucket", "<u4"), ("id_step", "<i8"), ("size", "<u4")])


def find_near_name_pairs(members: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all pairs from different groups with the same birth date and full names within ``max_edits`` edits.

    ``members`` holds cleaned customers with their ``group_id``.
    """
    name = lower(concat("first_name", lit(" "), "last_name")).alias("name")
    distinct_df, id_mapping_df = _deduplicate_records(
        stage(
            members.select("customer_id", "birth_date", name, "group_id"), "names"
        ).dropna()
    )
    letter_mask_sql = " + ".join(
        f"if(contains(name, '{letter}'), {2**bit}, 0)"
        for bit, letter in enumerate(ascii_lowercase)
    )
    blocked_df = _build_name_blocks(
        distinct_df.selectExpr(
            "*", "length(name) AS size", f"{letter_mask_sql} AS letters"
        ),
        max_edits,
    )
    shorter_df = blocked_df.filter("is_shorter").selectExpr("block", "person AS a")
    longer_df = blocked_df.filter("NOT is_shorter").selectExpr("block", "person AS b")
    # An edit changes the length by at most one, and adds or removes at most one letter. Checking this
    # on integers first avoids nearly all Levenshtein computations.
    is_candidate = expr(f"""
        b.size - a.size BETWEEN if(a.original_id < b.original_id, 0, 1) AND {max_edits}
        AND bit_count(a.letters & ~b.letters) <= {max_edits} AND bit_count(b.letters & ~a.letters) <= {max_edits}
        AND a.group_id != b.group_id AND a.birth_date = b.birth_date
    """)
    edit_distance = when(
        is_candidate, levenshtein("a.name", "b.name", max_edits)
    ).alias("edits")
    matches_df = (
        tiled_join(shorter_df, longer_df, ["block"])
        .select(
            col("a.original_id").alias("id_a"),
            col("b.original_id").alias("id_b"),
            "a.birth_date",
            edit_distance,
        )
        .filter("edits >= 0")
        .distinct()
    )
    return _expand_duplicate_pairs(matches_df, id_mapping_df)


def find_similar_pairs(customers: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of cleaned customers whose name and address have a trigram Jaccard index of at least ``threshold``.

    Exact matches are always found. Other candidates come from MinHash LSH (see ``BANDS``) and are verified,
    so the similarity is exact and there are no false positives.
    """
    text = lower(
        concat("first_name", lit(" "), "last_name", lit(" "), "address")
    ).alias("text")
    distinct_df, id_mapping_df = _deduplicate_records(
        stage(customers.select("customer_id", text), "texts").dropna()
    )

    def find_exact_matches() -> DataFrame:
        pairs_df = pairs_in_blocks(id_mapping_df, ["original_id"], "customer_id")
        return pairs_df.selectExpr(
            "a.customer_id AS id_a", "b.customer_id AS id_b", "1D AS similarity"
        )

    def find_fuzzy_matches() -> DataFrame:
        pairs_df = candidates_df = stage(
            _find_minhash_candidates(distinct_df, threshold), "candidates"
        )
        for side, other_side in ("ab", "ba"):
            texts = distinct_df.selectExpr(
                f"original_id AS id_{side}", f"text AS text_{side}"
            )
            pairs_df = lookup_join(
                pairs_df,
                texts,
                [f"id_{side}"],
                "inner",
                by=f"id_{other_side}",
                keys_like=candidates_df,
            )
        trigrams_df = pairs_df.select(
            "id_a",
            "id_b",
            _extract_trigrams("text_a").alias("a"),
            _extract_trigrams("text_b").alias("b"),
        )
        jaccard_sql = "try_divide(size(array_intersect(a, b)), size(array_union(a, b))) AS similarity"
        scored_df = stage(
            trigrams_df.selectExpr("id_a", "id_b", jaccard_sql), "similarities"
        )
        return _expand_duplicate_pairs(
            scored_df.filter(col("similarity") >= threshold), id_mapping_df
        )

    return union_all(
        run_in_parallel(customers.sparkSession, find_exact_matches, find_fuzzy_matches)
    )


def _deduplicate_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct records, each keyed by its lowest id, and an ``(original_id, customer_id)`` mapping."""
    dedup_cols = [column for column in df.columns if column != "customer_id"]
    distinct_df = stage(
        df.groupBy(*dedup_cols).agg(F.min("customer_id").alias("original_id")),
        "originals",
    )
    id_mapping_df = lookup_join(
        df, distinct_df, dedup_cols, "inner", by="customer_id"
    ).select("original_id", "customer_id")
    return distinct_df, stage(id_mapping_df, "copies")


def _expand_duplicate_pairs(pairs_df: DataFrame, id_mapping_df: DataFrame) -> DataFrame:
    """Expand each pair of deduplicated records into all pairs of their duplicates, with the lower id first."""
    id_cols = ("id_a", "id_b")
    other_cols = [column for column in pairs_df.columns if column not in id_cols]
    for id_col in id_cols:
        expanded_df = tiled_join(
            stage(pairs_df, "pairs"),
            id_mapping_df.withColumnRenamed("original_id", id_col),
            [id_col],
        )
        pairs_df = expanded_df.drop(id_col).withColumnRenamed("customer_id", id_col)
    return pairs_df.select(
        least(*id_cols).alias("id_a"), greatest(*id_cols).alias("id_b"), *other_cols
    )


def _build_name_blocks(names_df: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(person, is_shorter, block)`` rows such that every matching pair shares a block, on opposite sides.

    The initial blocking key is the birth date. An oversized block, such as a placeholder date, is split
    repeatedly by ``_split_blocks`` until comparing its rows is cheaper than splitting again.
    """
    rows = names_df.selectExpr(
        "struct(*) AS person",
        "stack(2, true, false) AS is_shorter",
        "xxhash64(birth_date) AS block",
        "name AS rest",
    )
    final_block_dfs = []
    for _ in range(MAX_SPLITS):
        comparisons_per_row = expr(
            "double(count_if(is_shorter)) * count_if(NOT is_shorter) / count(*)"
        )
        block_loads_df = (
            rows.groupBy("block")
            .agg(comparisons_per_row.alias("load"))
            .filter("load > 0")
        )
        is_oversized = col("load") > COMPARISONS_PER_ROW
        rows = lookup_join(
            rows, block_loads_df, ["block"], "inner", by="person.original_id"
        )
        rows, metrics = stage_measured(
            rows, "name-blocks", crowded=count_if(is_oversized)
        )
        final_block_dfs.append(rows.filter(~is_oversized))
        if not metrics["crowded"]:
            return union_all(final_block_dfs)
        rows = _split_blocks(rows.filter(is_oversized), max_edits)
    return union_all([*final_block_dfs, rows])


def _split_blocks(rows: DataFrame, max_edits: int) -> DataFrame:
    """Assign each row to smaller blocks, each keyed by one segment that is removed from its ``rest`` column.

    If the shorter of two matching strings is split into ``max_edits + 1`` segments, at least one segment
    is unedited and only slightly shifted (Li, Deng, Wang and Feng, "Pass-Join", 2011). The longer string
    therefore only emits substrings at those few positions, and the remainders keep the same edit distance.
    """
    segments = range(max_edits + 1)
    index_specs = [(0, segment, 0) for segment in segments]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]

    def to_array_literal(specs: list[tuple[int, int, int]]) -> Column:
        return expr(f"array({', '.join(map(str, specs))})").cast(
            "array<struct<excess:int, segment:int, shift:int>>"
        )

    def segment_offset_sql(segment: str) -> str:
        return f"((length(rest) - excess) * {segment} div {len(segments)})"

    start = f"({segment_offset_sql('segment')} + shift)"
    end = f"({segment_offset_sql('(segment + 1)')} + shift)"
    return (
        rows.select(
            "*",
            inline(
                when(col("is_shorter"), to_array_literal(index_specs)).otherwise(
                    to_array_literal(probe_specs)
                )
            ),
        )
        .filter(f"length(rest) >= excess AND {start} >= 0")
        .selectExpr(
            "person",
            "is_shorter",
            f"xxhash64(block, length(rest) - excess, segment, substr(rest, {start} + 1, {end} - {start})) AS block",
            f"left(rest, {start}) || substr(rest, {end} + 1) AS rest",
        )
    )


def _extract_trigrams(text: str) -> Column:
    return regexp_extract_all(text, lit("(?s)(?=(...))."))


def _find_minhash_candidates(texts: DataFrame, threshold: float) -> DataFrame:
    """Return distinct ``(id_a, id_b)`` pairs that share an LSH bucket and whose set sizes can meet the threshold."""
    pairs_df = pairs_in_blocks(_find_shared_buckets(texts), ["bucket"], "original_id")
    pairs_df = pairs_df.filter(
        expr("least(a.size, b.size) / greatest(a.size, b.size)") >= threshold
    )
    return pairs_df.selectExpr(
        "a.original_id AS id_a", "b.original_id AS id_b"
    ).distinct()


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``(original_id, size, bucket)`` for each band in which a text shares its bucket with another.

    Nearly all buckets hold one text, and a row per text and band would be a hundred times the input.
    Entries are therefore packed by shard and shuffled once, and only collisions become rows. A bucket is
    identified by its shard and 32 hash bits; an accidental collision only adds a candidate that fails verification.
    """
    text_count = texts.count()
    cores = texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(cores, text_count * BANDS // (SHARD_TEXTS * SHARDS_PER_TASK))
    pack_bands = _make_band_packer(
        _make_band_hasher(BANDS, BAND_HASHES, POOL_HASHES),
        text_count // SHARD_TEXTS + 1,
        PACKED_BATCHES,
        _BUCKET_ENTRY_DTYPE,
    )
    sorted_df = texts.repartitionByRange("original_id").sortWithinPartitions(
        "original_id"
    )
    shards = (
        sorted_df.mapInArrow(pack_bands, "shard long, entries binary")
        .repartition(num_tasks, "shard")
        .groupBy("shard")
    )
    collisions_df = shards.applyInArrow(
        _make_collision_finder(_BUCKET_ENTRY_DTYPE),
        "original_id long, size long, bucket long",
    )
    return stage(collisions_df, "shared-buckets")


def _make_band_packer(
    hash_bands: Callable, num_shards: int, batches_per_chunk: int, entry_dtype: np.dtype
) -> Callable:
    """Build the function that packs entries by shard, transposing their bytes for better compression."""

    def pack_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = hash_bands(batches)
        while chunk := list(islice(signatures, batches_per_chunk)):
            ids, sizes, bands = (
                np.concatenate(arrays, axis=-1) for arrays in zip(*chunk)
            )
            for band, hashes in enumerate(bands):
                shard_ids = ((hashes & 0xFFFFFFFF) * num_shards >> 32).astype(
                    np.min_scalar_type(num_shards)
                )
                order = np.argsort(shard_ids, kind="stable")
                shard_keys, payloads = [], []
                for indices in np.split(
                    order, np.flatnonzero(np.diff(shard_ids[order])) + 1
                ):
                    entries = np.rec.fromarrays(
                        [
                            hashes[indices] >> 32,
                            np.diff(ids[indices], prepend=0),
                            sizes[indices],
                        ],
                        entry_dtype,
                    )
                    shard_keys.append(band * num_shards + int(shard_ids[indices[0]]))
                    payloads.append(
                        np.frombuffer(entries, np.uint8)
                        .reshape(len(indices), -1)
                        .T.tobytes()
                    )
                yield pa.record_batch({"shard": shard_keys, "entries": payloads})

    return pack_bands


def _make_collision_finder(entry_dtype: np.dtype) -> Callable:
    """Build the function that unpacks a shard and keeps the entries whose bucket occurs more than once."""

    def find_collisions(shard: pa.Table) -> pa.Table:
        payloads = (
            np.frombuffer(payload.as_buffer(), np.uint8) for payload in shard["entries"]
        )
        chunks = [
            np.frombuffer(
                payload.reshape(entry_dtype.itemsize, -1).T.tobytes(), entry_dtype
            )
            for payload in payloads
        ]
        ids = np.concatenate([np.cumsum(chunk["id_step"]) for chunk in chunks])
        sizes, buckets = (
            np.concatenate([chunk[field] for chunk in chunks])
            for field in ("size", "bucket")
        )
        order = np.argsort(buckets)
        repeat_positions = np.flatnonzero(np.diff(buckets[order]) == 0)
        collision_indices = order[np.union1d(repeat_positions, repeat_positions + 1)]
        bucket_keys = shard["shard"][0].as_py() << 32 | buckets[
            collision_indices
        ].astype(np.int64)
        return pa.table(
            {
                "original_id": ids[collision_indices],
                "size": sizes[collision_indices].astype(np.int64),
                "bucket": bucket_keys,
            }
        )

    return find_collisions


def _make_band_hasher(num_bands: int, hashes_per_band: int, pool_size: int) -> Callable:
    """Build the function that yields each batch's ids, trigram set sizes and band hashes.

    It is a closure, so executors need not import this package.
    """

    def hash_bands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        golden_ratio = np.uint64(0x9E3779B97F4A7C15)
        rng = np.random.RandomState(0)
        multipliers = rng.randint(2**32, size=pool_size, dtype=np.uint32) | 1
        band_hash_indices = np.array(
            [
                rng.choice(pool_size, hashes_per_band, replace=False)
                for _ in range(num_bands)
            ]
        )
        for batch in filter(len, batches):
            texts = [text.ljust(3) for text in batch["text"].to_pylist()]
            code_points = np.frombuffer(
                "".join(texts).encode("utf-32-le"), np.uint32
            ).astype(np.uint64)
            trigram_counts = np.array([len(text) - 2 for text in texts], np.int64)
            offsets = np.cumsum(trigram_counts) - trigram_counts
            positions = np.arange(trigram_counts.sum()) + 2 * np.repeat(
                np.arange(len(texts)), trigram_counts
            )
            trigrams = (
                code_points[positions] << 42
                | code_points[positions + 1] << 21
                | code_points[positions + 2]
            )
            for _ in range(3):
                trigrams = (trigrams ^ trigrams >> 32) * golden_ratio
            trigrams = (trigrams >> 32).astype(np.uint32)
            distinct_trigrams = np.unique(
                np.repeat(np.arange(len(texts)), trigram_counts) << 32 | trigrams
            )

            minhashes = np.array(
                [
                    np.minimum.reduceat(trigrams * multiplier, offsets)
                    for multiplier in multipliers
                ]
            )
            hashes = (
                np.arange(1, num_bands + 1, dtype=np.uint64)[:, None] * golden_ratio
            )
            for hash_indices in band_hash_indices.T:
                hashes = (hashes ^ minhashes[hash_indices]) * golden_ratio
            yield batch["original_id"].to_numpy(), np.bincount(
                distinct_trigrams >> 32
            ), hashes

    return hash_bands
