"""Tests for range-partitioned tables: partial rewrites, shuffle behaviour, and range sizing as the data changes."""

import random
import re
from decimal import Decimal
from pathlib import Path

import pytest

from onefold.model import CONSOLIDATIONS, CUSTOMERS, Table
from onefold.operators.upsert import upsert
from onefold.sources import ranges
from onefold.sources.store import TableStore
from tests.support import create_df, write_parquet_records

SALES = Table("sales", {"id": "bigint", "amount": "decimal(18,2)"}, ("id",), "amount")


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 10)


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with sale ids 0, 10, ..., 390, each with amount 1, in a directory whose name needs quoting."""
    table_store = TableStore(spark, str(tmp_path / "the shop's"))
    table_store.replace(
        SALES, create_sales_df(spark, dict.fromkeys(range(0, 400, 10), 1))
    )
    return table_store


def create_sales_df(spark, amounts):
    return create_df(
        spark,
        SALES,
        [{"id": sale_id, "amount": amount} for sale_id, amount in amounts.items()],
    )


def exchanges_above_bucketed_scans(plan, exchange_count=0):
    """Return the number of exchanges downstream of each bucketed scan in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return exchanges_above_bucketed_scans(plan.executedPlan())
    if plan.nodeName().startswith("Scan parquet"):
        return [exchange_count] * plan.bucketedScan()
    exchange_count, children = (
        exchange_count + ("Exchange" in plan.nodeName()),
        plan.children(),
    )
    return [
        n
        for i in range(children.size())
        for n in exchanges_above_bucketed_scans(children.apply(i), exchange_count)
    ]


def test_merge_rewrites_only_affected_ranges(spark, store):
    before = store.parts(SALES)
    assert [(part.start, part.rows) for part in before] == [
        (ranges.MIN_LONG, 10),
        (100, 10),
        (200, 10),
        (300, 10),
    ]

    store.merge(
        SALES,
        create_sales_df(spark, {100: 5, 199: "0.50"}),
        removed_keys=create_sales_df(spark, {390: None}),
    )

    after = store.parts(SALES)
    assert [old == new for old, new in zip(before, after)] == [True, False, True, False]
    assert [(part.rows, part.tally) for part in after] == [
        (10, "10.00"),
        (11, "14.50"),
        (10, "10.00"),
        (9, "9.00"),
    ]
    pruned_df = store.read(SALES, around=create_sales_df(spark, {250: None}))
    assert {Path(file).parent.name for file in pruned_df.inputFiles()} == {
        "range_start=200"
    }
    assert ranges.find_missing_keys(
        SALES, after, create_sales_df(spark, dict.fromkeys([0, 199, 390]))
    ).collect() == [(390,)]
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(
    "new_ids",
    [range(5, 400, 50), [*range(0, 300, 50), *range(400, 425)]],
    ids=["few", "cut"],
)
@pytest.mark.parametrize("operation", ["merge", "upsert"])
def test_stored_rows_are_not_shuffled(
    spark, store, as_on_a_cluster, monkeypatch, operation, new_ids
):
    incoming_df = create_sales_df(spark, dict.fromkeys(new_ids, 2))
    original_write = ranges.RangeLayout.write
    exchange_counts = []

    def spy_write(layout, df, output_dir):
        exchange_counts.extend(
            exchanges_above_bucketed_scans(df._jdf.queryExecution().executedPlan())
        )
        return original_write(layout, df, output_dir)

    monkeypatch.setattr(ranges.RangeLayout, "write", spy_write)
    if operation == "merge":
        store.merge(SALES, incoming_df)
    else:
        store.rewrite(
            SALES,
            incoming_df,
            lambda stored_df, layout: upsert(
                stored_df, layout.dealt(incoming_df), layout.on
            ),
        )
    assert exchange_counts == [0]
    expected = dict.fromkeys(range(0, 400, 10), 1) | dict.fromkeys(new_ids, 2)
    assert sorted(store.read(SALES).collect()) == sorted(expected.items())
    assert len(store.read(SALES).inputFiles()) <= 2 * len(store.parts(SALES))


def test_missing_key_lookup_on_plain_table_shuffles_by_range(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    write_parquet_records(
        tmp_path / "sales.parquet",
        SALES,
        [{"id": sale_id, "amount": 1} for sale_id in [None, *range(20)]],
    )
    monkeypatch.setattr(ranges, "stage", lambda df, purpose: df)
    keys_df = create_sales_df(spark, dict.fromkeys([None, *range(10, 30)]))

    missing_df = ranges.find_missing_keys(
        SALES, TableStore(spark, str(tmp_path)).parts(SALES), keys_df
    )

    plan = missing_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.findall(r"Exchange hashpartitioning\((\w+)#\w+, \d+\)", plan)
        == [ranges.RANGE_COLUMN] * 2
    )
    assert {row.id for row in missing_df.collect()} == {None, *range(20, 30)}


def test_ranges_stay_correct_and_bounded_across_merges(spark, tmp_path):
    rng = random.Random(4)
    expected = {sale_id: Decimal(1) for sale_id in [-(2**63), 2**63 - 1, *range(30)]}
    write_parquet_records(
        tmp_path / "sales.parquet",
        SALES,
        [{"id": sale_id, "amount": 1} for sale_id in expected],
    )
    changes = [
        ([5], []),
        (range(1000, 1090), []),
        ([], [-(2**63), *range(25)]),
        ([-3, 7], range(1020, 1050)),
    ]
    for step, (upserted_ids, removed_ids) in enumerate(
        [*changes, ([rng.getrandbits(62) for _ in range(40)], [])]
    ):
        store, amounts = TableStore(spark, str(tmp_path)), dict.fromkeys(
            upserted_ids, Decimal(step)
        )
        store.merge(
            SALES,
            create_sales_df(spark, amounts),
            create_sales_df(spark, dict.fromkeys(removed_ids)),
        )
        store.commit()
        expected = {
            sale_id: amount
            for sale_id, amount in expected.items()
            if sale_id not in removed_ids
        } | amounts
        assert sorted(store.read(SALES).collect()) == sorted(expected.items())
        assert store.totals(SALES) == (len(expected), sum(expected.values()))
        assert max(part.rows for part in store.parts(SALES)) <= 2 * ranges.RANGE_ROWS


def test_max_counter_is_tracked_per_range_and_prunes_incremental_reads(
    spark, tmp_path, monkeypatch
):
    table = Table("stamped", {"id": "bigint", "run": "bigint"}, ("id",), counter="run")
    store = TableStore(spark, str(tmp_path))
    assert store.highest(table) == 0
    write_parquet_records(
        tmp_path / "stamped.parquet",
        table,
        [{"id": n, "run": -2 if n == 3 else None} for n in range(40)],
    )
    assert store.highest(table) == -2 and store.read_since(table, -2).collect() == [
        (3, -2)
    ]

    store.merge(
        table, create_df(spark, table, [{"id": 15, "run": 7}, {"id": 25, "run": 6}])
    )
    store.merge(table, create_df(spark, table, [{"id": 26, "run": 8}]))
    store.commit()
    store = TableStore(spark, str(tmp_path))
    recent_df = store.read_since(table, 7)
    assert sorted(recent_df.collect()) == [(15, 7), (26, 8)]
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "range_start=10",
        "range_start=20",
    }
    assert (
        store.read_since(table, 9).collect()
        == store.read_since(table, None).collect()
        == []
    )

    monkeypatch.setattr(
        ranges, "scan", lambda *_: pytest.fail("A measured table was read.")
    )
    assert store.highest(table) == 8


def test_non_id_key_is_range_partitioned_by_hash(spark, tmp_path):
    table = Table("words", {"word": "string", "n": "int"}, ("word",))
    store = TableStore(spark, str(tmp_path))
    store.replace(table, spark.range(50).selectExpr("string(id) AS word", "1 AS n"))
    before = set(store.parts(table))
    store.merge(table, create_df(spark, table, [{"word": "7", "n": 2}]))
    assert len(before) == 5 and len(before - set(store.parts(table))) == 1
    assert dict(store.read(table).groupBy("n").count().collect()) == {1: 49, 2: 1}


def test_each_task_writes_one_range_and_wide_rows_get_smaller_ranges(
    spark, tmp_path, monkeypatch
):
    def write_and_measure_buckets(table, row_count):
        store = TableStore(spark, str(tmp_path / table.name))
        null_columns = (f"NULL AS {column}" for column in table.columns[1:])
        store.replace(
            table,
            spark.range(row_count).selectExpr(f"id AS {table.key[0]}", *null_columns),
        )
        bucket_expr = r"regexp_extract(_metadata.file_name, '_(\\d+)[.]', 1) AS bucket"
        sizes = [
            size
            for _, size in store.read(table)
            .selectExpr(bucket_expr)
            .groupBy("bucket")
            .count()
            .collect()
        ]
        assert sum(sizes) == row_count
        return sizes, store.parts(table)

    monkeypatch.setattr(ranges, "RANGE_ROWS", 1024)
    sizes, parts = write_and_measure_buckets(SALES, 30_000)
    assert len(sizes) == len(parts) > 20

    monkeypatch.setattr(ranges, "RANGE_ROWS", 1_000_000)
    sizes, _ = write_and_measure_buckets(CUSTOMERS.target, 600_000)
    assert max(sizes) < 300_000


def test_ranges_with_json_records_respect_target_byte_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 1_000_000)
    monkeypatch.setattr(ranges, "RANGE_BYTES", 1 << 20)
    column_exprs = {"survivor_id": "id", "master_json": "repeat('x', 400)"}
    audit_df = spark.range(30_000).selectExpr(
        *(
            f"{column_exprs.get(name, 'NULL')} AS {name}"
            for name in CONSOLIDATIONS.types
        )
    )
    store = TableStore(spark, str(tmp_path))

    store.replace(CONSOLIDATIONS, audit_df)

    sizes = [part.rows for part in store.parts(CONSOLIDATIONS)]
    assert sum(sizes) == 30_000 and 400 * max(sizes) <= 2 * ranges.RANGE_BYTES
