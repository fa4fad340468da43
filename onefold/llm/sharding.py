"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a ring of 64-bit positions. A row belongs to the first node
at or after the hash of its key; if that node's shard is full, it goes on clockwise. So no shard
exceeds its capacity, while another shard or more rows move only a small part of the others.

Rows are numbered in ring order by a distributed sort, which splits a hot key like any other.
Overflow depends only on how many rows each node has, so it is settled on those counts.
All work on rows is done by built-in functions.
"""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Sequence
from hashlib import blake2b
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
    xxhash64,
)

from onefold.operators.numbering import add_row_number


class RingSegment(NamedTuple):
    """Rows that follow one another on the ring and in a shard."""

    first_row: int
    shard: int
    first_slot: int


def assign_shards(
    rows: DataFrame,
    shards: int,
    key_col: str,
    id_col: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in it, gapless from 0.

    Together the shards have room for ``1 + slack`` times the rows. Without slack their counts
    are at most one apart; with more, fewer rows move when shards or rows are added.

    Rows with equal keys lie side by side in order of id, and are parted only where a shard fills
    up. Null is a key and an id like any other. Rows that agree in both get separate slots, in no
    particular order. An empty table stays empty, and input columns named like the two are replaced.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and no negative slack."
        )
    positions, owners = zip(*build_hash_ring(shards, virtual_nodes))
    on_ring = rows.select(
        struct("*").alias("row"),
        xxhash64(key_col).alias("position"),
        col(id_col).alias("id"),
    )
    on_ring = add_row_number(on_ring, ["position", "id"], "number", after=-1)
    # One count per virtual node, and one for the rows behind the last node.
    arrivals = (
        on_ring.groupBy(_count_below(positions, col("position")).alias("node"))
        .count()
        .collect()
    )
    first_rows, shard_of, first_slots = zip(
        *_allocate_with_bounded_load(dict(arrivals), owners, slack)
        or [RingSegment(0, 0, 0)]
    )

    placed = on_ring.withColumn(
        "stretch", _count_below(first_rows, col("number") + 1) - 1
    )
    shard = _array_literal(shard_of)[placed.stretch].cast("int")
    slot = (
        _array_literal(first_slots)[placed.stretch]
        + placed.number
        - _array_literal(first_rows)[placed.stretch]
    )
    return placed.select(
        placed.row.withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new folder with one ``shard=N`` each, whose files hold its rows in order of slot."""
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.parquet(folder, partitionBy="shard")


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Position and shard of all virtual nodes, clockwise. A shard's positions do not depend on the others."""
    return sorted(
        (
            int.from_bytes(
                blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
            ),
            shard,
        )
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def _allocate_with_bounded_load(
    arrivals: dict[int, int], owners: Sequence[int], slack: float
) -> list[RingSegment]:
    """Let every node take what its shard has room for and pass the rest on. Rows that are at home come first."""
    shards = max(owners) + 1
    total = sum(arrivals.values())
    capacity, larger = divmod(total + math.ceil(total * slack), shards)
    waiting, first_row = deque(), 0
    for node, count in sorted(arrivals.items()):
        waiting.append((node, first_row, count))
        first_row += count

    loads, stretches = [0] * shards, []
    while waiting:
        node, first_row, count = waiting.popleft()
        shard = owners[node % len(owners)]
        taken = min(count, capacity + (shard < larger) - loads[shard])
        if taken:
            stretches.append(RingSegment(first_row, shard, loads[shard]))
            loads[shard] += taken
        if taken < count:
            waiting.append((node + 1, first_row + taken, count - taken))
    return sorted(stretches)


def _array_literal(numbers: Sequence[int]) -> Column:
    """A constant array that is one node in the plan, however long it is."""
    return from_json(lit(json.dumps(numbers)), "array<bigint>")


def _count_below(ascending: Sequence[int], value: Column) -> Column:
    """How many of the numbers are less than the value, by binary search."""
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(ascending).bit_length()))]
    ).cast("array<int>")
    numbers = _array_literal(ascending)
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(numbers, low + step - 1) < value, low + step
        ).otherwise(low),
    )
