"""Verify that detecting hot keys during a write saves lookup joins an extra scan."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from onefold.model import CUSTOMERS, ENTITIES
from onefold.operators import joins
from onefold.plans.load import Load
from onefold.plans.transform import transform
from onefold.queries import AS_OF
from onefold.queries.inputs import clone_target
from onefold.session import settings
from onefold.sources import ranges
from onefold.sources.tables import read_source
from tests import one_by_one
from tests.support import assert_same_records
from tests.test_operators import largest_task_share

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def forbid_extra_scans(monkeypatch):
    monkeypatch.setattr(
        joins,
        "_shares_from_a_pass",
        lambda df, on: pytest.fail(f"A separate pass over {on}."),
    )


def test_sketch_is_reused_across_lookups_to_mitigate_skew(spark, monkeypatch):
    forbid_extra_scans(monkeypatch)
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id) AS a", "if(id % 3 = 1, NULL, id) AS b"
    )
    staged_df = joins.stage_with_sketch(df, "children", [["a"], ["b"]], by="id")
    with settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        for key in "ab":
            lookup_df = (
                spark.range(300_000)
                .groupBy(expr("id DIV 2 * 2 + 1").alias(key))
                .agg(F.sum("id").alias("v"))
            )
            actual_df, expected_df = joins.lookup_join(
                staged_df, lookup_df, [key], by="id"
            ), df.join(lookup_df, key, "left")
            assert largest_task_share(actual_df) < 0.16
            assert_same_records(
                *(
                    joined_df.selectExpr("count(*)", "sum(v * (id % 5))")
                    for joined_df in (actual_df, expected_df)
                )
            )


def test_lookup_join_with_empty_sketch_returns_no_rows(spark, monkeypatch):
    forbid_extra_scans(monkeypatch)
    staged_df = joins.stage_with_sketch(
        spark.range(9).filter("id < 0"), "nothing", [["id"]], by="id"
    )
    assert joins.lookup_join(staged_df, spark.range(9), ["id"], by="id").isEmpty()


def test_load_without_broadcasts_runs_no_sketch_job(
    spark, odd_dir, tmp_path, monkeypatch
):
    # Sample every row and use small ranges so this small dataset exercises the salted and bucketed code paths.
    monkeypatch.setattr(joins, "SKETCH_ONE_IN", 1)
    monkeypatch.setattr(ranges, "RANGE_ROWS", 30)
    transformed = transform(
        read_source(spark, odd_dir), str(tmp_path / "transformed"), AS_OF
    )
    forbid_extra_scans(monkeypatch)

    load = Load(clone_target(spark, odd_dir, str(tmp_path / "target"))).run(transformed)

    expected, rejects = one_by_one.load(
        one_by_one.transformed(odd_dir), one_by_one.read_entity_tables(odd_dir, "dst")
    )
    for entity in ENTITIES:
        expected_rows = list(expected[entity].values())
        assert_same_records(
            load.stored(entity.target).select(*expected_rows[0]), expected_rows
        )
    customer_rejects = [
        reject for reject in rejects if reject["table_name"] == CUSTOMERS.label
    ]
    assert load.progress.counts[CUSTOMERS.label]["failed"] == len(customer_rejects)
