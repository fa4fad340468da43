"""Verify that large tables are not shuffled unnecessarily. All test data is synthetic."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import explode

from onefold.model import CUSTOMER_FEED, PRODUCTS
from onefold.operators import components, constraints, joins
from onefold.operators.changes import CUSTOMERS_WITH_CHANGES, merge_customer_changes
from onefold.operators.constraints import enforce_constraints
from onefold.operators.survivorship import resolve_cleaned_duplicates
from onefold.plans.load import Load
from onefold.session import settings
from onefold.sources import ranges
from onefold.sources.ranges import RANGE_COLUMN, RangeLayout
from onefold.sources.scratch import stage
from onefold.sources.store import TableStore
from tests.odd_data import payload
from tests.support import assert_same_records, create_df
from tests.test_ranges import exchanges_above_bucketed_scans

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def get_shuffle_keys(df):
    """Return the first partitioning column of each hash exchange in the physical plan."""
    return re.findall(
        r"Exchange hashpartitioning\((\w+)#",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def count_shuffled_rows(column, df):
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def sum_shuffle_records(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        written = 0
        if plan.nodeName() == "Exchange" and column in plan.schema().fieldNames():
            written = plan.metrics().apply("shuffleRecordsWritten").value()
        return written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def generate_table(spark, table, count, **column_exprs):
    """Stage ``count`` rows, filling the given columns from SQL expressions over ``id`` and the rest with nulls."""
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in table.types.items()
    )
    return stage(spark.range(count).selectExpr(*columns), table.name)


def test_match_keys_are_shuffled_once(spark, monkeypatch):
    edge_dfs = []
    original = components.connected_components
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda edges: edge_dfs.append(edges) or original(edges),
    )
    keys_df = spark.range(300).selectExpr("id", "string(id div 2) AS value")

    components_df = components.find_components_by_keys(keys_df, "id", ["value"])

    assert (
        components_df.count(),
        components_df.select("component").distinct().count(),
    ) == (300, 150)
    assert get_shuffle_keys(edge_dfs[0]) == ["value"]


def test_components_link_on_hot_and_regular_keys_but_not_null_keys(spark):
    rows = [(n, "placeholder") for n in range(100)] + [
        (99, "a"),
        (100, "a"),
        (200, "b"),
        (201, "b"),
        (300, "c"),
    ]
    keys_df = spark.createDataFrame(
        [*rows, (400, None), (401, None)], "id long, value string"
    )

    groups = {}
    for row in components.find_components_by_keys(keys_df, "id", ["value"]).collect():
        groups.setdefault(row.component, []).append(row.id)

    assert sorted(map(sorted, groups.values())) == [list(range(101)), [200, 201]]


def test_surrogate_key_assignment_adds_no_shuffle(spark, tmp_path, monkeypatch):
    shuffle_keys = []
    original_write = RangeLayout.write

    def spy_write(layout, df, folder):
        shuffle_keys.extend(get_shuffle_keys(df))
        return original_write(layout, df, folder)

    monkeypatch.setattr(RangeLayout, "write", spy_write)
    masters = [
        {"product_id": 10 * n, "product_code": f"P{n}", "source_ids": [10 * n]}
        for n in range(1, 6)
    ]
    incoming_df = stage(create_df(spark, PRODUCTS.transformed, masters), "products")

    load = Load(TableStore(spark, str(tmp_path))).load_tables({PRODUCTS: incoming_df})

    stored_rows = (
        load.target.read(PRODUCTS.target).select("product_id", "product_key").collect()
    )
    assert sorted(stored_rows) == [(10 * n, n) for n in range(1, 6)]
    assert set(shuffle_keys) <= {RANGE_COLUMN}


def test_load_writes_one_file_per_range_without_shuffling_stored_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 100)
    store = TableStore(spark, str(tmp_path))
    exchange_counts = []
    original_write = RangeLayout.write

    def load_and_count_files(count):
        exprs = {"product_id": "id", "product_code": "id", "source_ids": "array(id)"}
        Load(store).load_tables(
            {PRODUCTS: generate_table(spark, PRODUCTS.transformed, count, **exprs)}
        )
        return [
            len(list(Path(urlparse(part.folder).path).glob("*.parquet")))
            for part in store.parts(PRODUCTS.target)
        ]

    def spy_write(layout, df, folder):
        exchange_counts.extend(
            exchanges_above_bucketed_scans(df._jdf.queryExecution().executedPlan())
        )
        return original_write(layout, df, folder)

    monkeypatch.setattr(RangeLayout, "write", spy_write)
    # Use fewer buckets than shuffle partitions, as with any moderately sized table.
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        file_counts = load_and_count_files(300) + load_and_count_files(310)

    assert len(file_counts) > 2 and set(file_counts) == {1}
    assert exchange_counts == [0]
    stored_rows = (
        store.read(PRODUCTS.target).select("product_id", "product_key").collect()
    )
    assert sorted(stored_rows) == [(n, n + 1) for n in range(310)]


@pytest.mark.parametrize(
    ("most_words", "key"),
    [
        (1, "id"),
        (1000, "int(id)"),
        (1000, "CASE WHEN id > 100 THEN 7 WHEN id % 50 != 0 THEN id END"),
    ],
)
def test_sparse_lookup_join_matches_plain_join(spark, monkeypatch, most_words, key):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", most_words)
    df = spark.range(-300, 300).selectExpr("id", f"{key} AS k")
    lookup_df = spark.range(-280, 40, 7).selectExpr(
        "nullif(id, 14) AS k", "string(id) AS found"
    )

    for how in ("left", "inner", "left_semi", "left_anti"):
        assert_same_records(
            joins.sparse_lookup_join(df, lookup_df, ["k"], how, by="id"),
            df.join(lookup_df, "k", how),
        )


def test_unique_records_and_their_children_are_not_shuffled(spark):
    products_df = generate_table(
        spark,
        PRODUCTS.transformed,
        2000,
        product_id="id",
        product_code="if(id < 100, id div 2, id)",
    )
    resolution = resolve_cleaned_duplicates(PRODUCTS, products_df.drop("source_ids"))
    lines_df = spark.range(2000).selectExpr("id AS line_id", "id AS product_id")
    masters_df = resolution.masters()
    members_df = resolution.members()
    remapped_df = resolution.repoint(lines_df, "line_id")

    assert 100 <= count_shuffled_rows("product_code", masters_df) < 600
    assert 100 <= count_shuffled_rows("product_code", members_df) < 300
    assert 50 <= count_shuffled_rows("line_id", remapped_df) < 300
    survivors = {n: n - n % 2 if n < 100 else n for n in range(2000)}
    assert dict(members_df.select("product_id", "survivor_id").collect()) == survivors
    assert dict(remapped_df.select("line_id", "product_id").collect()) == survivors
    assert sorted(
        masters_df.select(explode("source_ids"), "product_id").collect()
    ) == sorted(survivors.items())


def test_constraint_checks_do_not_shuffle_non_conflicting_rows(spark):
    incoming_df = generate_table(
        spark,
        PRODUCTS.transformed,
        2000,
        product_id="id",
        product_code="id",
        source_ids="array(id)",
    )
    stored_df = generate_table(
        spark, PRODUCTS.target, 50, product_id="5000 + id", product_code="id"
    )

    accepted_df, rejected_df = enforce_constraints(PRODUCTS, incoming_df, stored_df, {})

    assert (
        count_shuffled_rows("product_code", accepted_df) < 300
        and count_shuffled_rows("product_code", rejected_df) < 300
    )
    assert sorted(row.product_id for row in accepted_df.collect()) == list(
        range(50, 2000)
    )
    assert dict(rejected_df.select("source_id", "holder_id").collect()) == {
        n: 5000 + n for n in range(50)
    }


def test_unchanged_customers_are_not_shuffled(spark):
    stored_df = generate_table(
        spark, CUSTOMERS_WITH_CHANGES, 2000, customer_id="id", changes="id"
    )
    changed_df = merge_customer_changes(
        stored_df,
        generate_table(spark, CUSTOMER_FEED, 50, change_id="id", customer_id="40 * id"),
    )

    assert 50 <= count_shuffled_rows("stored", changed_df) < 300
    assert dict(changed_df.select("customer_id", "changes").collect()) == {
        n: n + 1 for n in range(0, 2000, 40)
    }


@pytest.mark.parametrize(
    "last_code, clashes", [("c7", [(4999, "code", "c7", 7)]), ("c4999", [])]
)
def test_unique_values_are_not_shuffled(spark, monkeypatch, last_code, clashes):
    staged_dfs = []
    original = constraints.stage_measured
    monkeypatch.setattr(
        constraints,
        "stage_measured",
        lambda df, *args, **kwargs: staged_dfs.append(df)
        or original(df, *args, **kwargs),
    )
    code_expr = f"if(id = 4999, '{last_code}', concat('c', id)) AS code"
    incoming_df = stage(
        spark.range(5000).selectExpr("id", "id AS turn", code_expr), "incoming"
    )

    violations_df = constraints.find_uniqueness_violations(
        incoming_df, incoming_df.filter("id BETWEEN 100 AND 1000"), "id", ["code"]
    )

    assert violations_df.collect() == clashes
    assert count_shuffled_rows("value", staged_dfs[0]) < 100
