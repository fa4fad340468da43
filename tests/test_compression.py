"""Tests that full records are written with compression. All test records are synthetic."""

import gzip
import json

import pyarrow.parquet as pq

from onefold.model import PRODUCTS
from onefold.operators.survivorship import resolve_cleaned_duplicates
from onefold.sources.store import TableStore
from onefold.sources.tables import write_table
from tests.support import assert_same_records, create_df

MASTERS = [
    {"product_id": n, "product_code": f"00{n}ñ", "source_ids": [n + 10, n]}
    for n in range(1, 6)
]


def test_tables_ranges_logs_and_staged_records_use_zstandard(spark, tmp_path):
    table = PRODUCTS.transformed
    store = TableStore(spark, str(tmp_path / "store"))
    df = create_df(spark, table, MASTERS)
    log_store = TableStore(spark, str(tmp_path / "log"))
    log_store.append(table, df, run=1)
    outputs = [
        write_table(df, str(tmp_path), table),
        store.merge(table, df),
        store.read(table),
        log_store.read(table),
    ]
    outputs.append(
        resolve_cleaned_duplicates(PRODUCTS, df).records.drop("completeness")
    )

    for output_df in outputs:
        assert_same_records(output_df, df)
        footers = [pq.read_metadata(file) for file in output_df.inputFiles()]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}


def test_json_is_gzipped_and_round_trips(spark, tmp_path):
    df = create_df(spark, PRODUCTS.transformed, MASTERS)

    assert_same_records(
        write_table(df, str(tmp_path), PRODUCTS.transformed, "json"), df
    )

    lines = [
        line
        for file in tmp_path.glob("*/part-*")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert_same_records(map(json.loads, lines), MASTERS)
