"""Read and write plain folders with one ``<table>.parquet`` or ``<table>.json`` file or folder per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from onefold.model import ENTITIES, Entity, Table

EntityFrames = dict[Entity, DataFrame]

# Full records are written several times before reaching the target, so use high-compression codecs.
COMPRESSION = {"parquet": "zstd", "json": "gzip"}


def table_path(folder: str, table: Table, file_format: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{table.name}.{file_format}"


def read_table(
    spark: SparkSession, folder: str, table: Table, file_format: str = "parquet"
) -> DataFrame:
    """Read a table with its declared schema. A malformed JSON record fails the job instead of producing nulls."""
    path = table_path(folder, table, file_format)
    return spark.read.load(
        path, format=file_format, schema=table.schema, mode="FAILFAST"
    )


def read_source(spark: SparkSession, folder: str) -> EntityFrames:
    return {entity: read_table(spark, folder, entity.source) for entity in ENTITIES}


def read_target(spark: SparkSession, folder: str) -> EntityFrames:
    return {entity: read_table(spark, folder, entity.target) for entity in ENTITIES}


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_trigger: int | None = None
) -> DataFrame:
    """Read the table's existing and newly arriving Parquet files as a stream."""
    reader = spark.readStream.schema(table.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream cannot be opened on a single file, but a glob pattern matches either a file or a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{table.name}.parquet}}")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in table.types.items()
        )
    )


def write_table(
    df: DataFrame,
    folder: str,
    table: Table,
    file_format: str = "parquet",
    append: bool = False,
) -> DataFrame:
    """Create or append to a table, then read it back. Existing data is never overwritten."""
    path = table_path(folder, table, file_format)
    mode = "append" if append else "errorifexists"
    conform_to_schema(df, table).write.save(
        path, format=file_format, mode=mode, compression=COMPRESSION.get(file_format)
    )
    return read_table(df.sparkSession, folder, table, file_format)


def write_report(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a report table using the DataFrame's own schema, then read it back."""
    return write_table(df, folder, Table(name, dict(df.dtypes)))


def write_ranked_report(
    df: DataFrame, folder: str, name: str, rank_column: str
) -> DataFrame:
    """Write a report partitioned by consecutive ``section`` values, so paths sort by rank without a shuffle."""
    path = table_path(folder, Table(name, {}))
    padded_df = df.withColumn("section", format_string("%07d", "section"))
    padded_df.sortWithinPartitions("section", rank_column).write.parquet(
        path, partitionBy="section"
    )
    return df.sparkSession.read.schema(padded_df.schema).parquet(path).drop("section")


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records, via Arrow so that the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )
