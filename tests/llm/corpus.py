"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from onefold.llm.queries import get_reference_sql
from onefold.sources.tables import create_small_df
from tests.support import Record, collect_records

Doc = tuple[int | None, str | None]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = [
    "doc",
    "Version",
    "row",
    "findings",
    "node",
    "position",
    "start",
    "count",
    "size",
    "words",
    "a.b",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke di fo gu la me ni po ru sa te"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_every_nth_word(text: str, n: int, prefix: str = "x") -> str:
    """Replace every ``n``-th word with ``prefix`` followed by the word's index."""
    return " ".join(
        f"{prefix}{i}" if i % n == n - 1 else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "12 345 ... !?"),
    (9005, "Él ÉL él \x00 \x1c 漢字 🙂 İ\u0085ß"),
    (9006, "w" * 70_000),
    (9007, "again " * 3000),
    (9008, generate_text(9008, 30_000)),
    (9009, generate_text(9009, 90)),
    (9009, generate_text(9009, 90)),
    (9010, generate_text(9010, 90)),
    (9010, generate_text(9011, 90)),
    (None, generate_text(9012, 90)),
    (None, None),
    (-(2**63), generate_text(9012, 90)),
]


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with a few partitions and a sentinel value in each of ``COLLIDING_COLUMNS``."""
    df = create_small_df(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in docs),
        "doc_id long, text string",
    )
    return df.coalesce(3).select(
        "*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS)
    )


def collect_results(result_df: DataFrame) -> list[Record]:
    """Collect the rows without ``COLLIDING_COLUMNS``, asserting that those columns passed through unchanged."""
    records = collect_records(result_df)
    assert all(
        record.pop(name) == "mine" for record in records for name in COLLIDING_COLUMNS
    )
    return records


def write_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_reference_sql(folder: str, name: str) -> list[Record]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(get_reference_sql(name)).to_arrow_table().to_pylist()


def find_true_runs(flags: list[bool]) -> list[Record]:
    """Return the start and exclusive end of each maximal run of true flags."""
    boundaries = [
        i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def assert_doc_rows_equal(actual: list[Record], expected: list[Record]) -> None:
    def sort_records(records: list[Record]) -> list[Record]:
        return sorted(
            records, key=lambda record: (str(record["doc_id"]), str(record["text"]))
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_records(actual), sort_records(expected)):
        mismatched = [
            name for name in expected_row if actual_row[name] != expected_row[name]
        ]
        assert not mismatched, (
            expected_row["doc_id"],
            [
                (name, str(actual_row[name])[:80], str(expected_row[name])[:80])
                for name in mismatched
            ],
        )
