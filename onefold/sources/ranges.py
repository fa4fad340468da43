"""Keyed Parquet tables, range-partitioned by id so that an upsert rewrites only the affected partitions.

Inserts and updates cluster at the highest ids, which leaves most ranges untouched. Boundaries are sampled
from the actual ids, so gaps and outliers do not cause skew, and an oversized range is split. The files
are also bucketed by range: a join with incoming rows shuffles only those, while the stored rows are
read, merged and written back in one task without a shuffle.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from onefold.model import ID, ID_LIST, TEXT, Table
from onefold.operators.frames import estimate_size_bytes
from onefold.session import settings
from onefold.sources.scratch import stage
from onefold.sources.tables import COMPRESSION, conform_to_schema, create_small_df

# Column holding the lower bound of a row's range. Null ids go to the lowest range.
RANGE_COLUMN = "key_range"
MIN_LONG = -(2**63)
# Target rows per range. A range is split once it exceeds twice the target.
RANGE_ROWS = 1_000_000
# Approximate memory budget for sorting one range in a task. It lowers the row target for wide tables.
RANGE_BYTES = 48 << 20
# Estimated extra bytes for a string column that holds a whole serialized record.
RECORD_BYTES = 384
# Number of ids sampled per range when choosing boundaries.
SAMPLES_PER_RANGE = 32
# Cap on the bucket count. A table gets about two buckets per range, and more only once its ranges outnumber them.
MAX_BUCKETS = 8192
# Number of consecutive ids tried for a new boundary. The first that hashes to a least-loaded bucket is used.
BOUNDARY_CANDIDATES = 32

_PARTITION_COLUMN = "range_start"
# Rows with the same key share a range, so a join on range and key only needs co-partitioning by range.
_RANGE_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class Partition(NamedTuple):
    """A table directory and, for a range, its lower bound, table bucket count, row count and ``tally`` sum.

    ``highest`` is the maximum of the ``counter`` column: ``MIN_LONG`` if it has no values, ``None`` if not computed.
    """

    folder: str
    start: int = MIN_LONG
    buckets: int = 0
    rows: int = 0
    tally: str = "0"
    highest: int | None = None


def scan(spark: SparkSession, table: Table, parts: Iterable[Partition]) -> DataFrame:
    if paths := [part.folder for part in parts]:
        return spark.read.schema(table.schema).parquet(*paths)
    return create_small_df(spark, [], table.schema).limit(0)


def range_start_for_row(table: Table, starts: Iterable[int]) -> Column:
    """Return the greatest of ``starts`` that is at most the row's id, using binary search."""
    boundaries_sql, index_sql = _boundary_search_sql(table, starts)
    return expr(f"get({boundaries_sql}, {index_sql})")


def prune_partitions(
    table: Table, parts: list[Partition], keys: DataFrame
) -> list[Partition]:
    """Return the partitions that could contain the given keys."""
    if len(parts) < 2:
        return parts
    key_counts = _count_keys_by_range(table, parts, keys)
    return [part for part in parts if part.start in key_counts]


def find_missing_keys(
    table: Table,
    parts: list[Partition],
    keys: DataFrame,
    layout: RangeLayout | None = None,
    save: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the keys not present in the table, using an anti join that avoids shuffling the stored rows.

    Pass an existing ``layout`` for these keys to skip the scans needed to build one. The result is staged
    unless ``save`` is given, which receives the keys with ``RANGE_COLUMN``, partitioned by range.
    """
    key_table = replace(
        table, types={column: table.types[column] for column in table.key}
    )
    layout = layout or RangeLayout(key_table, parts, keys)
    with layout.stored() as stored:
        # Spark replaces two repartitions directly under a join with its own shuffle, whose task size grows
        # with the table. Aliasing the columns after one of them preserves both.
        stored_keys = stored.select(
            *(col(column).alias(f"held_{column}") for column in layout.on)
        )
        join_condition = [col(column) == col(f"held_{column}") for column in layout.on]
        missing = layout.alongside(conform_to_schema(keys, key_table)).join(
            stored_keys, join_condition, "left_anti"
        )
        return (
            save(layout.by_range(missing))
            if save
            else stage(missing.drop(RANGE_COLUMN), "absent-keys")
        )


def totals(
    spark: SparkSession, table: Table, parts: list[Partition]
) -> tuple[int, Decimal]:
    """Return the row count and ``tally`` sum. Ranges use write-time statistics; only an unbucketed table is scanned."""
    if not all(part.buckets for part in parts):
        row_count, tally = (
            scan(spark, table, parts).agg(*_stats_aggregates(table)).first()
        )
        return row_count, Decimal(tally)
    return sum(part.rows for part in parts), sum(
        (Decimal(part.tally) for part in parts), Decimal(0)
    )


def highest(spark: SparkSession, table: Table, parts: list[Partition]) -> int:
    """Return the maximum ``counter`` value, or 0 if there is none. Only partitions without statistics are scanned."""
    max_values = {part.highest for part in parts}
    if parts_without_stats := [part for part in parts if part.highest is None]:
        max_values.add(
            scan(spark, table, parts_without_stats).agg(_max_counter(table)).first()[0]
        )
    return max(max_values - {None, MIN_LONG}, default=0)


def count_changes(
    spark: SparkSession,
    table: Table,
    before: list[Partition],
    after: list[Partition],
    columns: list[str],
) -> int:
    """Count the rows inserted, deleted or changed in ``columns`` between two versions of a table.

    Ranges with the same bounds and bucket count in both use a bucketed join. Only the others are shuffled.
    """
    num_buckets = max((part.buckets for part in after), default=0)

    def index_by_bounds(
        parts: list[Partition],
    ) -> dict[tuple[int, int | None], Partition]:
        ends = [*(part.start for part in parts[1:]), None]
        return {
            (part.start, end): part
            for part, end in zip(parts, ends)
            if num_buckets and part.buckets == num_buckets
        }

    def count_diffs(old: DataFrame, new: DataFrame, on: list[str]) -> int:
        old = old.select(*on, struct(*columns).alias("old"))
        new = new.select(*on, struct(*columns).alias("new"))
        return old.join(new, on, "full").filter("NOT old <=> new").count()

    old, new = index_by_bounds(before), index_by_bounds(after)
    old, new = (
        {parts[bounds] for bounds in old.keys() & new.keys()} for parts in (old, new)
    )
    change_count = count_diffs(
        scan(spark, table, set(before) - old),
        scan(spark, table, set(after) - new),
        list(table.key),
    )
    if not new:
        return change_count
    with _bucketed_scan(spark, table, old) as old_df, _bucketed_scan(
        spark, table, new
    ) as new_df:
        return change_count + count_diffs(old_df, new_df, [RANGE_COLUMN, *table.key])


class RangeLayout:
    """A table's range partitioning after upserting ``keys``, with methods to rewrite the affected ranges.

    The key columns of ``keys`` are scanned up to twice. An unbucketed table is treated as a single range that
    still needs partitioning. ``range_no`` is the zero-based index of a row's range.
    """

    def __init__(self, table: Table, parts: list[Partition], keys: DataFrame):
        self.on = [RANGE_COLUMN, *table.key]
        self._spark = keys.sparkSession
        self._table = table
        key_counts = _count_keys_by_range(table, parts, keys)
        self._touched = [part for part in parts if part.start in key_counts]
        self._untouched = [part for part in parts if part.start not in key_counts]
        boundaries = sorted({MIN_LONG, *(part.start for part in parts)})
        self._cuts = self._cuts_of_crowded_ranges(boundaries, key_counts, keys)
        new_boundaries = [
            boundary
            for split_points in self._cuts.values()
            for boundary in split_points
        ]
        self._buckets = max((part.buckets for part in parts), default=0)
        if self._buckets < (num_ranges := len(boundaries) + len(new_boundaries)):
            self._buckets = min(2 * num_ranges - 1, MAX_BUCKETS)
        starts = boundaries + self._in_free_buckets(new_boundaries, boundaries)
        self._range = range_start_for_row(table, starts)
        self.range_no = expr(_boundary_search_sql(table, starts)[1])

    def located(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(RANGE_COLUMN, self._range)

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema, add ``RANGE_COLUMN`` and co-partition them with the stored rows."""
        return self.alongside(conform_to_schema(rows, self._table))

    def alongside(self, rows: DataFrame) -> DataFrame:
        """Add ``RANGE_COLUMN`` to any rows that have the table's key and co-partition them with the stored rows."""
        return self.by_range(self.located(rows))

    def by_range(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by their ``RANGE_COLUMN``. Spark skips the shuffle if they are already partitioned that way."""
        return rows.repartition(self._buckets, RANGE_COLUMN)

    @contextmanager
    def stored(self) -> Iterator[DataFrame]:
        """Yield the affected ranges' rows. Inside the block, a join ``on`` the range and key does not shuffle them.

        Only ranges that are being split, or were written with a different bucket count, are repartitioned.
        """
        aligned_parts = {
            part
            for part in self._touched
            if part.buckets == self._buckets and part.start not in self._cuts
        }
        shuffled_df = self.dealt(
            scan(
                self._spark,
                self._table,
                (part for part in self._touched if part not in aligned_parts),
            )
        )
        with _bucketed_scan(self._spark, self._table, aligned_parts) as bucketed_df:
            yield shuffled_df.unionByName(bucketed_df) if aligned_parts else shuffled_df

    def write(self, rows: DataFrame, path: str) -> list[Partition]:
        """Write rows that have ``RANGE_COLUMN`` to replace the affected partitions, and return all table partitions."""
        range_table = self._table.extended(**{RANGE_COLUMN: ID})
        writer = (
            conform_to_schema(rows, range_table)
            .withColumn(_PARTITION_COLUMN, col(RANGE_COLUMN))
            .write.partitionBy(_PARTITION_COLUMN)
        )
        with _temp_table_name(self._spark) as name:
            writer = writer.bucketBy(self._buckets, RANGE_COLUMN).option(
                "compression", COMPRESSION["parquet"]
            )
            writer.saveAsTable(name, "parquet", path=path)
        by_range = scan(self._spark, range_table, [Partition(path)]).groupBy(
            RANGE_COLUMN
        )
        range_stats = by_range.agg(
            *_stats_aggregates(range_table), _max_counter(range_table)
        ).collect()
        new_parts = [
            Partition(
                f"{path}/{_PARTITION_COLUMN}={start}", start, self._buckets, *stats
            )
            for start, *stats in range_stats
        ]
        return sorted(self._untouched + new_parts, key=lambda part: part.start)

    def _cuts_of_crowded_ranges(
        self, boundaries: list[int], key_counts: dict[int, int], keys: DataFrame
    ) -> dict[int, list[int]]:
        """Return split points for ranges that would hold too many distinct ids, chosen from a hash-based sample."""

        def scan_keys(parts: Iterable[Partition]) -> DataFrame:
            return scan(self._spark, self._table, parts).select(*self._table.key)

        stored_counts = {
            part.start: (
                part.rows if part.buckets else estimate_size_bytes(scan_keys([part]))
            )
            for part in self._touched
        }
        target_rows = _target_rows_per_range(self._table)
        oversized = {
            start
            for start, key_count in key_counts.items()
            if key_count + stored_counts.get(start, 0) > 2 * target_rows
        }
        if not oversized:
            return {}
        sample_size = min(SAMPLES_PER_RANGE, target_rows)
        all_keys = scan_keys(
            part for part in self._touched if part.start in oversized
        ).union(keys.select(*self._table.key))
        sample = all_keys.filter(
            pmod(xxhash64(*all_keys.columns), lit(target_rows // sample_size)) == 0
        ).distinct()
        sample = sorted(
            sample.selectExpr(_range_key_sql(self._table))
            .dropna()
            .toArrow()[0]
            .to_pylist()
        )
        ids_by_range = {
            start: list(ids)
            for start, ids in groupby(
                sample, lambda key: boundaries[bisect_right(boundaries, key) - 1]
            )
        }
        return {
            start: sorted(set(ids[sample_size::sample_size]) - {start})
            for start, ids in ids_by_range.items()
            if len(ids) > 2 * sample_size
        }

    def _in_free_buckets(
        self, new_boundaries: list[int], boundaries: list[int]
    ) -> list[int]:
        """Shift each new boundary down by up to a few ids so that its range hashes to the least-loaded bucket available.

        Buckets are assigned by hashing the boundary, so collisions would otherwise make one task sort several ranges.
        """
        num_candidates = min(
            BOUNDARY_CANDIDATES,
            _target_rows_per_range(self._table) // BOUNDARY_CANDIDATES,
        )
        if not new_boundaries or num_candidates < 2:
            return new_boundaries
        all_boundaries = sorted(boundaries + new_boundaries)
        previous = dict(zip(all_boundaries[1:], all_boundaries))
        candidates = {
            boundary: range(
                boundary, max(boundary - num_candidates, previous[boundary]), -1
            )
            for boundary in new_boundaries
        }
        start_rows = [
            {RANGE_COLUMN: start}
            for starts in (boundaries, *candidates.values())
            for start in starts
        ]
        hashed = create_small_df(
            self._spark, start_rows, f"{RANGE_COLUMN} {ID}"
        ).select(RANGE_COLUMN, F.hash(RANGE_COLUMN))
        bucket_by_start = {
            start: hash_value % self._buckets for start, hash_value in hashed.collect()
        }
        ranges_per_bucket = Counter(
            bucket_by_start[boundary] for boundary in boundaries
        )
        selected = []
        for starts in candidates.values():
            selected.append(
                min(starts, key=lambda start: ranges_per_bucket[bucket_by_start[start]])
            )
            ranges_per_bucket[bucket_by_start[selected[-1]]] += 1
        return selected


@contextmanager
def _bucketed_scan(
    spark: SparkSession, table: Table, parts: set[Partition]
) -> Iterator[DataFrame | None]:
    """Yield the rows of identically bucketed ranges (``None`` if none) for shuffle-free joins by range inside the block.

    Spark reads bucketing metadata only from its catalog, so the directories are registered as an external table.
    """
    with settings(spark, _RANGE_JOIN_SETTINGS), _temp_table_name(spark) as name:
        if parts:
            spark.sql(
                f"CREATE TABLE {name} ({table.schema}, {RANGE_COLUMN} {ID}, {_PARTITION_COLUMN} {ID}) USING parquet "
                f"PARTITIONED BY ({_PARTITION_COLUMN}) CLUSTERED BY ({RANGE_COLUMN}) INTO {min(parts).buckets} BUCKETS "
                f"LOCATION {_quote_sql_string(min(parts).folder)}"
            )
            partition_specs = (
                f"PARTITION ({_PARTITION_COLUMN} = '{part.start}') LOCATION {_quote_sql_string(part.folder)}"
                for part in parts
            )
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(partition_specs)}")
        yield spark.table(name).drop(_PARTITION_COLUMN) if parts else None


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
    name = f"onefold_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _target_rows_per_range(table: Table) -> int:
    """Return the target rows per range. A sort takes about 32 bytes per string or list, 8 per other value and 32 per row."""
    row_bytes = 32 + sum(
        32 if data_type in (TEXT, ID_LIST) else 8 for data_type in table.types.values()
    )
    row_bytes += RECORD_BYTES * len(table.records)
    return min(RANGE_ROWS, RANGE_BYTES // row_bytes)


def _range_key_sql(table: Table) -> str:
    """Return SQL for the range partitioning key: the first id column in the table's key, or else a hash of the key."""
    return next(
        (column for column in table.key if table.types[column] == ID),
        f"xxhash64({', '.join(table.key)})",
    )


def _boundary_search_sql(table: Table, starts: Iterable[int]) -> tuple[str, str]:
    """Return SQL for the sorted boundary array, and for the index of the greatest boundary that is at most the row's id."""
    boundaries = sorted({MIN_LONG, *starts})
    boundaries_sql = (
        f"CAST(split('{','.join(map(str, boundaries))}', ',') AS array<bigint>)"
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_step_sql = f"(at, step) -> if(get({boundaries_sql}, at + step) <= {_range_key_sql(table)}, at + step, at)"
    return boundaries_sql, f"aggregate(array({steps}), 0, {search_step_sql})"


def _count_keys_by_range(
    table: Table, parts: list[Partition], keys: DataFrame
) -> dict[int, int]:
    """Count the keys in each range. With a single range, use their estimated size in bytes instead to avoid a Spark job."""
    if all(part.start == MIN_LONG for part in parts):
        return {MIN_LONG: estimate_size_bytes(keys.select(*table.key))}
    return dict(
        keys.groupBy(
            range_start_for_row(table, (part.start for part in parts)).alias(
                RANGE_COLUMN
            )
        )
        .count()
        .collect()
    )


def _stats_aggregates(table: Table) -> list[Column]:
    return [count("*"), expr(f"string(coalesce(sum({table.tally or 0}), 0))")]


def _max_counter(table: Table) -> Column:
    return coalesce(F.max(table.counter), lit(MIN_LONG)) if table.counter else lit(None)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
