"""Tests for report output and for the scans and shuffles in the query plans."""

import re

import pyarrow.parquet as pq
import pytest

from onefold.queries import cleansing, masters, quality, reporting


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_source_validation_writes_six_reports_and_ranks_pairs_across_files(
    spark, odd_dir, tmp_path, as_on_a_cluster
):
    reporting.source_validation_report(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.glob("*.parquet"))) == 6
    files = sorted((tmp_path / "duplicate_review_report.parquet").rglob("part-*"))
    ranks = [
        rank
        for file in files
        for rank in pq.read_table(file)["report_rank"].to_pylist()
    ]
    assert len(files) > 1 and ranks == list(range(1, len(ranks) + 1))


@pytest.mark.parametrize("asked, shown", [(1, 10), (30, 30), (10_000, 500)])
def test_preview_row_limit_is_clamped(spark, data_dir, asked, shown):
    previews_df = reporting.table_previews(spark, data_dir, asked)
    assert (
        previews_df.filter("side = 'source' AND table_name = 'detalles'").count()
        == shown
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            cleansing.clean_customer_contacts,
            ["customer_id", "doc_no", "email", "phone"],
        ),
        (
            quality.validate_customer_contacts,
            ["customer_id", "doc_no", "email", "phone"],
        ),
        (
            quality.validate_line_amounts,
            ["line_id", "quantity", "unit_price", "discount", "line_total"],
        ),
    ],
)
def test_row_level_rules_use_one_pruned_scan_without_shuffles_or_python_udfs(
    spark, odd_dir, capsys, query, columns
):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert [
        re.findall(r"(\w+):", schema) for schema in re.findall("ReadSchema: (.*)", plan)
    ] == [columns]
    assert not re.search("Exchange|Python|Arrow", plan)


def test_golden_customers_avoids_windows_and_prunes_unused_source_ids(
    spark, odd_dir, capsys
):
    golden_df = masters.golden_customers(spark, odd_dir)
    assert not re.search(
        "Window|NestedLoop|Cartesian", get_query_plan(golden_df, capsys)
    )
    assert "collect_list" not in get_query_plan(golden_df.drop("source_ids"), capsys)


def test_golden_customers_shuffles_cleaned_customers_once(
    spark, odd_dir, capsys, as_on_a_cluster
):
    golden_df = masters.golden_customers(spark, odd_dir)
    golden_df.collect()
    assert "ReusedExchange" in get_query_plan(golden_df, capsys)
