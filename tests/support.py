"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onefold.model import (
    BATCH_FILES,
    CUSTOMER_FEED,
    ENTITIES,
    LOAD_LOG,
    PAIR_REVIEWS,
    Table,
)
from onefold.queries.definitions import read_sql_definition
from onefold.sources.tables import create_small_df

Record = dict[str, Any]

INPUT_TABLES = [
    *(entity.source for entity in ENTITIES),
    *(entity.target for entity in ENTITIES),
    BATCH_FILES,
    CUSTOMER_FEED,
    LOAD_LOG,
    PAIR_REVIEWS,
]
OLD_TIMESTAMP = datetime(2023, 1, 1)


def slow_param(*values: Any) -> Any:
    """Mark a test case as slow. It runs only on request because a faster case covers the same code."""
    return pytest.param(*values, marks=pytest.mark.slow)


def fill_missing_columns(table: Table, records: Iterable[Record]) -> list[Record]:
    """Pad the records to the table's full schema. Decimal values may be given as strings or integers."""
    rows = []
    for record in records:
        assert set(record) <= set(table.types), set(record) - set(table.types)
        values = (
            dict.fromkeys(("created_at", "loaded_at", "received_at"), OLD_TIMESTAMP)
            | record
        )
        row = {column: values.get(column) for column in table.types}
        decimal_columns = [
            column
            for column, data_type in table.types.items()
            if data_type.startswith("decimal")
        ]
        rows.append(
            row
            | {
                column: Decimal(row[column])
                for column in decimal_columns
                if row[column] is not None
            }
        )
    return rows


def create_df(
    spark: SparkSession, table: Table, records: Iterable[Record]
) -> DataFrame:
    return create_small_df(spark, fill_missing_columns(table, records), table.schema)


def write_parquet_records(path: Path, table: Table, records: Iterable[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(
        pa.Table.from_pylist(fill_missing_columns(table, records), schema), path
    )


def write_input_tables(data_dir: Path, **records: Iterable[Record]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table in INPUT_TABLES:
        write_parquet_records(
            data_dir / f"{table.name}.parquet", table, records.pop(table.name, [])
        )
    assert not records
    return str(data_dir)


def read_parquet_records(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def index_by(column: str, df: DataFrame) -> dict[Any, Record]:
    """Collect the rows into a dict keyed by ``column``, which must be unique."""
    records = collect_records(df)
    records_by_key = {record[column]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def run_reference_sql(data_dir: str, query_name: str) -> list[Record]:
    """Run a query's SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return (
            connection.sql(read_sql_definition(query_name)).to_arrow_table().to_pylist()
        )


def assert_same_records(
    actual: DataFrame | Iterable[Record], expected: DataFrame | Iterable[Record]
) -> None:
    """Assert that both sides contain the same records, including duplicate counts, in any order."""

    def normalize(value: Any) -> Any:
        if isinstance(value, list):
            return tuple(value)
        return f"{value:.10g}" if isinstance(value, float) else value

    def to_multiset(rows: DataFrame | Iterable[Record]) -> Counter:
        records = collect_records(rows) if isinstance(rows, DataFrame) else rows
        return Counter(
            tuple((name, normalize(record[name])) for name in sorted(record))
            for record in records
        )

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=str)
    missing = sorted(expected_rows - actual_rows, key=str)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def evaluate_rule(
    spark: SparkSession, rule: Callable[[Column], Column], texts: Iterable[str | None]
) -> dict:
    """Apply a column rule to each string and return a mapping from input to output."""
    df = create_small_df(spark, ({"text": text} for text in texts), "text string")
    return dict(df.select("text", rule(df.text)).collect())
