"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from collections import defaultdict
from decimal import Decimal

from onefold.queries import reporting
from tests.support import run_reference_sql, read_parquet_records, write_input_tables


def test_key_cardinality(spark, any_dir):
    cities = {
        row["customer_id"]: (row["city"] or "").lower()
        for row in run_reference_sql(any_dir, "clean_customers")
    }
    key_values = defaultdict(list)
    for match_key in run_reference_sql(any_dir, "customer_match_keys"):
        key_values[cities[match_key["customer_id"]], match_key["key_type"]].append(
            match_key["key_value"]
        )
    rows = reporting.approx_key_cardinality(spark, any_dir).collect()
    assert len(rows) == len(key_values)
    for city, key_type, customer_count, estimate in rows:
        exact = len(set(key_values[city, key_type]))
        assert (
            customer_count == len(key_values[city, key_type])
            and abs(estimate - exact) <= 0.03 * exact
        )


def test_invoice_quantiles(spark, any_dir):
    invoices_by_side = {
        "source": run_reference_sql(any_dir, "clean_invoices"),
        "target": read_parquet_records(any_dir, "dst_invoices"),
    }
    totals = defaultdict(list)
    for side, invoices in invoices_by_side.items():
        for invoice in invoices:
            totals[side, str(invoice["issued_date"] or "unknown")[:7]].append(
                invoice["total"]
            )
    rows = reporting.approx_invoice_quantiles(spark, any_dir).collect()
    assert len(rows) == len(totals)
    for side, month, invoices, total, *estimates in rows:
        amounts = totals[side, month]
        assert (invoices, total) == (len(amounts), sum(amounts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * invoices - 1
            )
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * invoices + 1
            )


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    totals = [Decimal("1234567890123456.77"), Decimal("9999999999999999.99")]
    input_dir = write_input_tables(
        tmp_path,
        src_invoices=[
            {"invoice_id": n, "total": total} for n, total in enumerate(totals)
        ],
    )
    row = reporting.approx_invoice_quantiles(spark, input_dir).first()
    assert [row.p50, row.p99] == totals
