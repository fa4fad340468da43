"""Tests that a migration does not recompute intermediate results. All test records are synthetic."""

import pytest
from pyspark.sql.functions import udf

from onefold.model import CUSTOMERS, LINEAGE, PRODUCTS, QUALITY_ERRORS, STORED_ERRORS
from onefold.operators import checks, numbering
from onefold.plans import transform
from onefold.plans.load import LINEAGE_LABEL, QUALITY_LABEL, Load
from onefold.sources import ranges
from onefold.sources.store import TableStore
from tests.support import assert_same_records, create_df, write_parquet_records
from tests.test_shuffles import get_shuffle_keys


def with_evaluation_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts its row evaluations."""
    eval_count = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda _: eval_count.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(counting_udf(df[0])), eval_count


@pytest.mark.parametrize(
    "ids", [[*range(30), 7, None], []], ids=["repeated and null ids", "empty"]
)
def test_quality_errors_are_computed_once(spark, tmp_path, monkeypatch, ids):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 10)
    error_records = [
        {
            "entity": "cliente",
            "source_id": n,
            "field": "correo",
            "reason": "correo vacio o nulo",
        }
        for n in ids
    ]
    errors_df, eval_count = with_evaluation_counter(
        create_df(spark, QUALITY_ERRORS, error_records)
    )

    load = Load(TableStore(spark, str(tmp_path))).load_quality_errors(errors_df)

    assert_same_records(
        load.target.read(STORED_ERRORS).drop("updated_at"),
        create_df(spark, QUALITY_ERRORS, error_records),
    )
    assert load.progress.counts[QUALITY_LABEL]["rows_read"] == len(ids)
    assert eval_count.value == len(ids)


def test_lineage_members_are_computed_once(spark, tmp_path):
    masters_df = create_df(
        spark, CUSTOMERS.transformed, [{"customer_id": 1, "source_ids": [1, 2]}]
    )
    load = Load(TableStore(spark, str(tmp_path))).load_tables({CUSTOMERS: masters_df})
    matched = [(1, 1), (2, 1), (2, 1), (None, 1)]
    unmatched = [(3, 3), (4, None)]
    members_df, eval_count = with_evaluation_counter(
        spark.createDataFrame(matched + unmatched, "customer_id long, survivor_id long")
    )

    load.load_lineage(members_df)

    assert (
        sorted(
            map(tuple, load.target.read(LINEAGE).select(*members_df.columns).collect()),
            key=str,
        )
        == matched
    )
    assert [
        load.progress.counts[LINEAGE_LABEL][metric]
        for metric in ("rows_read", "failed")
    ] == [6, 2]
    assert eval_count.value == 6


@pytest.fixture
def totalled(monkeypatch):
    """Record the tables passed to each `control_totals` call."""
    calls = []
    original_control_totals = checks.control_totals
    monkeypatch.setattr(
        checks,
        "control_totals",
        lambda tables: calls.append(tables) or original_control_totals(tables),
    )
    return calls


@pytest.mark.parametrize("stored_as", ["nothing", "plain", "ranges"])
def test_surrogate_key_assignment_reuses_upsert_range_layout(
    spark, tmp_path, as_on_a_cluster, monkeypatch, stored_as
):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 10)
    existing_keys = (
        {} if stored_as == "nothing" else {n: 100 - n for n in range(0, 90, 3)}
    )
    stored = [
        {"product_id": n, "product_key": key, "product_code": f"P{n}"}
        for n, key in existing_keys.items()
    ]
    target = TableStore(spark, str(tmp_path))
    if stored_as == "plain":
        write_parquet_records(
            tmp_path / "dst_products.parquet", PRODUCTS.target, stored
        )
    elif stored_as == "ranges":
        target.replace(PRODUCTS.target, create_df(spark, PRODUCTS.target, stored))
    ids = [None, *range(-5, 45), 44]
    masters = [
        {"product_id": n, "product_code": f"P{n}", "source_ids": [n]}
        for n in reversed(ids)
    ]
    layout_calls = []
    shuffle_keys = []
    original_init = ranges.RangeLayout.__init__
    original_stage = numbering.stage
    monkeypatch.setattr(
        ranges.RangeLayout,
        "__init__",
        lambda *args: layout_calls.append(args[1]) or original_init(*args),
    )
    monkeypatch.setattr(
        numbering,
        "stage",
        lambda df, name: shuffle_keys.extend(get_shuffle_keys(df))
        or original_stage(df, name),
    )

    load = Load(target).load_tables(
        {PRODUCTS: create_df(spark, PRODUCTS.transformed, masters)}
    )
    rows = (
        load.target.read(PRODUCTS.target).select("product_id", "product_key").collect()
    )

    # A null id consumes the first new key but is not assigned it, and each copy of a duplicate id joins to both copies' keys.
    new_keys = list(
        enumerate(
            (n for n in ids if n not in existing_keys),
            max(existing_keys.values(), default=0) + 1,
        )
    )
    expected = [
        *existing_keys.items(),
        (None, None),
        *((n, key) for key, n in new_keys[1:] + new_keys[-2:]),
    ]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert len(layout_calls) == 1 and len(target.parts(PRODUCTS.target)) > 3
    assert shuffle_keys == [ranges.RANGE_COLUMN] * (2 if existing_keys else 1)
