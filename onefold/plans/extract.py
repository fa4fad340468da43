"""Copy the source unchanged to the landing zone and compute control totals to verify completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, count, isnull, lit, lpad, xxhash64

from onefold.model import ENTITIES, TEXT, Entity
from onefold.operators.frames import union_all
from onefold.session import map_in_parallel
from onefold.sources.store import TableStore
from onefold.sources.tables import EntityFrames, write_table


def read_source_tables(source: TableStore) -> EntityFrames:
    """Read the four source tables, raising ``SchemaError`` if a table or column is missing."""
    return map_in_parallel(
        source.spark, lambda entity: source.require(entity.source), ENTITIES
    )


def copy_to_landing(
    spark: SparkSession, tables: EntityFrames, landing_dir: str
) -> EntityFrames:
    """Copy the source tables into ``landing_dir`` and return the copies."""
    return map_in_parallel(
        spark,
        lambda entity: write_table(tables[entity], landing_dir, entity.source),
        ENTITIES,
    )


def compute_control_stats(tables: EntityFrames) -> DataFrame:
    """Return each table's row count, id range, null count, total text length and latest change timestamp."""
    return union_all(_compute_table_stats(entity, df) for entity, df in tables.items())


def compute_checksums(tables: EntityFrames) -> DataFrame:
    """Return a checksum of all values in each table, independent of row order and partitioning."""

    def compute_table_checksum(entity: Entity, df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
        checksum = lpad(F.hex(coalesce(bit_xor(row_hash), lit(0))), 16, "0")
        return df.agg(
            lit(entity.label).alias("table_name"),
            count("*").alias("row_count"),
            checksum.alias("checksum"),
        )

    return union_all(
        compute_table_checksum(entity, df) for entity, df in tables.items()
    )


def _compute_table_stats(entity: Entity, df: DataFrame) -> DataFrame:
    column_types = entity.source.types
    null_count_expr = " + ".join(
        f"count_if({column} IS NULL)" for column in column_types
    )
    length_exprs = [
        f"coalesce(sum(length({column})), 0)"
        for column, data_type in column_types.items()
        if data_type == TEXT
    ]
    return df.selectExpr(
        f"'{entity.label}' AS table_name",
        "count(*) AS row_count",
        f"min({entity.id}) AS min_id",
        f"max({entity.id}) AS max_id",
        f"{null_count_expr} AS null_cells",
        f"{' + '.join(length_exprs) or '0L'} AS text_chars",
        "max(greatest(created_at, updated_at)) AS last_change",
    )
