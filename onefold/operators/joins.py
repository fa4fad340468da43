"""Skew-resistant joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from onefold.operators.frames import estimate_size_bytes, union_all
from onefold.sources.scratch import stage, stage_measured

# A key is hot if its rows alone fill this fraction of an average partition.
HOT_KEY_LOAD_FACTOR = 0.5
# Only the hottest keys are salted. Any other key has under a thousandth of the rows, and adaptive
# query execution (AQE) splits its partition if needed.
MAX_HOT_KEYS = 1000
# Salt buckets hash to random partitions, so they must be much smaller than a partition to balance out.
SALTS_PER_PARTITION = 256
# A single task emits all replicas of a hot key's lookup row, so the salt count is capped.
MAX_SALTS = 16_384
# A ``KeySketch`` samples one row in SKETCH_ONE_IN and treats a key as frequent once it is sampled
# SKETCH_MIN_OCCURRENCES times. Keys with fewer rows than the product of the two fit in any task.
SKETCH_ONE_IN = 2048
SKETCH_MIN_OCCURRENCES = 8
# Even a broadcastable table is prefiltered if it is over this many times the size of the filter keys.
SMALL_SIDE_RATIO = 32
# Bloom filter sizing: keys per 64-bit word, and bits that each key sets in its word.
BLOOM_KEYS_PER_WORD = 8
BLOOM_BITS_PER_KEY = 3
# The Bloom filter is broadcast, so its size is capped. Further keys only raise the false positive rate.
MAX_SIEVE_WORDS = 1 << 20
# Rows per side of one tile of a many-to-many join.
TILE_ROWS = 500
# Target number of row pairs per task in a many-to-many join.
PAIRS_PER_TASK = 4_000_000
MAX_TASKS = 200_000

_sketches: WeakKeyDictionary[DataFrame, KeySketch] = WeakKeyDictionary()


class KeySketch:
    """Approximate top-k frequencies of join keys, collected as observed metrics during a write.

    Write the ``rows`` attribute instead of the input DataFrame, then register DataFrames with ``describes``.
    A ``lookup_join`` on those needs no extra scan to detect skew. The column ``by`` should vary within a key.
    """

    def __init__(self, rows: DataFrame, join_keys: Iterable[list[str]], by: str):
        self._observation = Observation()
        self._keys = [_key_hash_sql(on) for on in join_keys]
        is_sampled_sql = (
            f"pmod(xxhash64({', '.join([by, *self._keys])}), {SKETCH_ONE_IN}) = 0"
        )
        top_k_sqls = (
            f"approx_top_k(if({is_sampled_sql}, {key}, NULL), {MAX_HOT_KEYS}, {MAX_HOT_KEYS})"
            for key in self._keys
        )
        metrics = [
            expr(f"to_json({top_k_sql})").alias(key)
            for key, top_k_sql in zip(self._keys, top_k_sqls)
        ]
        self.rows = (
            rows.observe(
                self._observation, expr(f"count_if({is_sampled_sql}) AS seen"), *metrics
            )
            if metrics
            else rows
        )

    def describes(self, rows: DataFrame) -> DataFrame:
        _sketches[rows] = self
        return rows

    def shares(self, on: list[str]) -> dict[int, float] | None:
        """Map each frequent key hash to its fraction of the rows, or return ``None`` if ``on`` was not sketched."""
        if _key_hash_sql(on) not in self._keys:
            return None
        metrics = self._observation.get
        frequent_items = (
            entry
            for entry in json.loads(metrics[_key_hash_sql(on)])
            if entry["count"] >= SKETCH_MIN_OCCURRENCES
        )
        return {
            entry["item"]: entry["count"] / metrics["seen"]
            for entry in frequent_items
            if entry.get("item") is not None
        }


class BloomFilter:
    """A Bloom filter over the keys of a materialized table, used to avoid shuffling most unmatched rows in a join.

    It only prefilters the join input and never changes the result. Unless ``always`` is set, no filter
    is built for a table that Spark will broadcast, and all rows are then candidates.
    """

    def __init__(self, table: DataFrame, on: list[str], always: bool = False):
        self._words = None
        if not always and fits_broadcast(table):
            return
        # Cast to the table's key types, since equal values of different types hash differently.
        hash_sql = _key_hash_sql(
            [
                f"try_cast({column} AS {dtype})"
                for column, dtype in table.select(*on).dtypes
            ]
        )
        word_index_sql = f"pmod({hash_sql}, {min(table.count() // BLOOM_KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)})"
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {58 - 6 * bit}) & 63))"
            for bit in range(BLOOM_BITS_PER_KEY)
        )
        words_df = table.groupBy(expr(f"int({word_index_sql}) AS sieve_word")).agg(
            expr(f"bit_or({bitmask_sql}) AS sieve_bits")
        )
        self._words = broadcast(stage(words_df, "sieve"))
        self._passes = expr(
            f"sieve_word = int({word_index_sql}) AND (~sieve_bits & ({bitmask_sql})) = 0"
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows that have a match in the table, plus some false positives."""
        return (
            rows
            if self._words is None
            else rows.join(self._words, self._passes, "left_semi")
        )

    def with_others(self, joined_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Union the result of a left or anti join on the ``candidates`` with the rows that the filter rejected."""
        if self._words is None:
            return joined_df
        return union_all([joined_df, rows.join(self._words, self._passes, "left_anti")])


def stage_with_sketch(
    rows: DataFrame, label: str, join_keys: Iterable[list[str]], by: str
) -> DataFrame:
    """Materialize the rows with ``stage``, collecting a ``KeySketch`` for subsequent lookup joins."""
    sketch = KeySketch(rows, join_keys, by)
    return sketch.describes(stage(sketch.rows, label))


def reuse_sketch(rows: DataFrame, sketched_df: DataFrame) -> DataFrame:
    """Register and return ``rows`` with the sketch, if any, of a DataFrame that has the same hot keys."""
    return _sketches[sketched_df].describes(rows) if sketched_df in _sketches else rows


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(table) <= max(threshold, 0)


def prefilter_by_broadcast(
    table: DataFrame, changes: DataFrame, on: list[str]
) -> DataFrame:
    """Filter the table to the keys in ``changes`` if those are comparatively few; otherwise return it unchanged.

    An outer join cannot broadcast its preserved side, so it would shuffle the whole table for a
    handful of changes. The semi-join used here can broadcast the keys.
    """
    keys_df = changes.select(*on).distinct()
    if not fits_broadcast(keys_df) or (
        fits_broadcast(table)
        and estimate_size_bytes(table)
        <= SMALL_SIDE_RATIO * estimate_size_bytes(keys_df)
    ):
        return table
    return table.join(keys_df, on, "left_semi")


def prefilter_by_keys(table: DataFrame, changes: DataFrame, on: list[str]) -> DataFrame:
    """Like ``prefilter_by_broadcast``, for materialized changes whose keys may be too many to broadcast."""
    if fits_broadcast(table):
        return prefilter_by_broadcast(table, changes, on)
    return BloomFilter(changes, on, always=True).candidates(table)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str = "left",
    *,
    by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` many-to-one to a lookup ``table``, salting hot keys; ``how`` is an inner or left join type.

    A table within Spark's broadcast threshold is joined directly. Otherwise hot keys come from the rows'
    ``KeySketch``, or from one scan of the join key. Their rows are salted by the column ``by``, which
    should vary within a key, and the matching lookup row is replicated for each salt. ``keys_like`` is
    an optional DataFrame with the same keys that already has a sketch or is cheaper to scan.
    """
    salt_counts = (
        {}
        if fits_broadcast(table)
        else _compute_salt_counts(rows if keys_like is None else keys_like, on)
    )
    if not salt_counts:
        return rows.join(table, on, how)
    hot_keys_sql = ", ".join(f"{key}L" for key in salt_counts)
    map_entries_sql = ", ".join(
        f"{key}L, {count}" for key, count in salt_counts.items()
    )
    num_salts = expr(
        f"if({_key_hash_sql(on)} IN ({hot_keys_sql}), map({map_entries_sql})[{_key_hash_sql(on)}], 1)"
    )
    salted_df = rows.withColumn("salt", pmod(F.hash(by), num_salts))
    # Regenerate the key columns with each salt, or Spark might reuse the table's partitioning on the unsalted key.
    salted_keys = inline(
        transform(
            sequence(lit(0), num_salts - 1),
            lambda salt: struct(*on, salt.alias("salt")),
        )
    )
    replicated_df = table.select(
        salted_keys, *(column for column in table.columns if column not in on)
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str = "left",
    *,
    by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup_join`` with a Bloom prefilter, for a table that matches few of the rows.

    Both inputs are scanned more than once, so both should be materialized.
    """
    bloom_filter = BloomFilter(table, on)
    joined_df = lookup_join(
        bloom_filter.candidates(rows),
        table,
        on,
        how,
        by=by,
        keys_like=rows if keys_like is None else keys_like,
    )
    return (
        joined_df
        if how in ("inner", "left_semi")
        else bloom_filter.with_others(joined_df, rows)
    )


def build_hot_key_predicate(rows: DataFrame, on: list[str]) -> Column | None:
    """Return a predicate for the keys that ``lookup_join`` would salt (at most ``MAX_HOT_KEYS``), or ``None`` if none."""
    hot_keys = list(_compute_salt_counts(rows, on))
    return expr(_key_hash_sql(on)).isin(hot_keys) if hot_keys else None


def tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many inner join, where a key can have many rows on both sides.

    Each key's cross product is split into a grid of tiles, and the task count scales with the output
    size. AQE cannot do this, because it only sees the input size.
    """
    key_counts_df = (
        left.groupBy(*on)
        .agg(F.count("*").alias("left_rows"))
        .join(right.groupBy(*on).agg(F.count("*").alias("right_rows")), on)
    )
    pair_count = F.sum(col("left_rows").cast("double") * col("right_rows"))
    key_counts_df, metrics = stage_measured(
        key_counts_df, "join-sizes", work=pair_count
    )
    left, right = (
        lookup_join(_add_row_hash(side), key_counts_df, on, "inner", by="row_hash")
        for side in (left, right)
    )
    return _join_tiles(left, right, on, metrics["work"]).drop("left_tile", "right_tile")


def pairs_in_blocks(rows: DataFrame, block: list[str], row_id: str) -> DataFrame:
    """Return all pairs of rows that share a blocking key, as structs ``a`` and ``b`` with the lower id in ``a``.

    Intended for jobs that need the pairs themselves as output. A large block is tiled as in ``tiled_join``,
    but only the upper triangle of its grid is generated.
    """
    block_sizes_df = (
        rows.groupBy(*block)
        .agg(F.count("*").alias("left_rows"))
        .filter("left_rows > 1")
    )
    record = struct(*(column for column in rows.columns if column not in block))
    blocked_df = lookup_join(rows, block_sizes_df, block, "inner", by=row_id).select(
        *block, record.alias("a"), "left_rows", col("left_rows").alias("right_rows")
    )
    blocked_df, metrics = stage_measured(
        blocked_df, "blocks", work=F.sum(col("left_rows") / 2)
    )
    blocked_df = _add_row_hash(blocked_df)
    pairs_df = _join_tiles(
        blocked_df,
        blocked_df.withColumnRenamed("a", "b"),
        block,
        metrics["work"],
        "left_tile <= right_tile",
    )
    is_ordered_sql = f"a.{row_id} < b.{row_id}"
    return pairs_df.filter(
        f"{is_ordered_sql} OR left_tile < right_tile AND a.{row_id} > b.{row_id}"
    ).selectExpr(
        *block, f"if({is_ordered_sql}, a, b) AS a", f"if({is_ordered_sql}, b, a) AS b"
    )


def _compute_salt_counts(rows: DataFrame, on: list[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salts, estimated from a fixed-size sketch."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequencies = _sketches[rows].shares(on) if rows in _sketches else None
    if frequencies is None:
        frequencies = _shares_from_a_pass(rows, on)
    hot_key_loads = {
        key: freq * num_partitions
        for key, freq in frequencies.items()
        if freq * num_partitions >= HOT_KEY_LOAD_FACTOR
    }
    return {
        key: min(math.ceil(load * SALTS_PER_PARTITION), MAX_SALTS)
        for key, load in hot_key_loads.items()
    }


def _shares_from_a_pass(rows: DataFrame, on: list[str]) -> dict[int, float]:
    top_k_sql = (
        f"approx_top_k({_key_hash_sql(on)}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
    )
    row_count, frequent_items = rows.selectExpr("count(*)", top_k_sql).first()
    return {key: count / row_count for key, count in frequent_items}


def _key_hash_sql(on: list[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _add_row_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("row_hash", xxhash64(*rows.columns))


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    work: float | None,
    tile_filter: str = "true",
) -> DataFrame:
    """Join by tile, replicating each left row across one row of its key's grid and each right row down one column.

    ``work`` is the estimated number of row pairs. Only tiles that satisfy ``tile_filter`` are joined.
    """
    cores = left.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(max(cores, math.ceil((work or 0) / PAIRS_PER_TASK)), MAX_TASKS)
    tile_keys = [*on, "left_tile", "right_tile"]

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.withColumn(
                f"{side}_tile", pmod("row_hash", ceil(col(f"{side}_rows") / TILE_ROWS))
            )
            .withColumn(
                f"{other_side}_tile",
                _explode_range(ceil(col(f"{other_side}_rows") / TILE_ROWS)),
            )
            .filter(tile_filter)
            .drop("row_hash", "left_rows", "right_rows")
            .repartition(num_tasks, *tile_keys)
        )

    return assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), tile_keys
    )
