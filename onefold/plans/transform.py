"""Transform stage: clean, deduplicate into master records, remap foreign keys and collect data quality errors."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from onefold.functions.money import sum_amounts
from onefold.model import (
    CONTROL_AMOUNTS,
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    LINES,
    MONEY_SUM,
    PRODUCTS,
    QUALITY_ERRORS,
    Entity,
    Table,
)
from onefold.operators.checks import Totals
from onefold.operators.cleansing import clean
from onefold.operators.frames import union_all
from onefold.operators.joins import KeySketch
from onefold.operators.lineage import explode_members
from onefold.operators.survivorship import resolve_duplicates
from onefold.operators.validation import find_date_errors, find_source_errors
from onefold.session import map_in_parallel, run_in_parallel
from onefold.sources.tables import (
    EntityFrames,
    conform_to_schema,
    read_table,
    write_table,
)

ERRORS_LABEL = "errores"
# The child entity whose foreign keys are remapped when duplicate parents are merged.
CHILD_BY_PARENT = {CUSTOMERS: INVOICES, PRODUCTS: LINES}


@dataclass(frozen=True)
class TransformResult:
    """Input to the load: a table per entity, the data quality errors, and the customer-to-survivor mapping.

    ``totals`` holds the control totals of the tables, if already computed.
    """

    tables: EntityFrames
    errors: DataFrame
    members: DataFrame
    totals: Totals | None = None


def transform(
    source: EntityFrames, folder: str, as_of: date, file_format: str = "parquet"
) -> TransformResult:
    """Transform the four source tables and write the five output tables to ``folder`` as Parquet or JSON."""
    (tables, members), _ = run_in_parallel(
        source[CUSTOMERS].sparkSession,
        lambda: consolidate(source, folder, file_format),
        lambda: write_table(
            find_source_errors(source), folder, QUALITY_ERRORS, file_format
        ),
    )
    errors_df = write_table(
        find_date_errors(tables[CUSTOMERS], as_of),
        folder,
        QUALITY_ERRORS,
        file_format,
        append=True,
    )
    return TransformResult(tables, errors_df, members[CUSTOMERS])


def consolidate(
    source: EntityFrames,
    folder: str,
    file_format: str = "parquet",
    loaded: Collection[Entity] = (),
) -> tuple[EntityFrames, EntityFrames]:
    """Write master records for the given customers and products, and the given invoices and lines with remapped foreign keys.

    Returns the output tables and a record-to-survivor mapping for each deduplicated entity. Entities that are
    already ``loaded`` are not written: their child tables are omitted, and their master tables are evaluated lazily.
    """
    spark = next(iter(source.values())).sparkSession
    members: EntityFrames = {}

    def write_entity(entity: Entity, df: DataFrame) -> DataFrame:
        if entity in loaded:
            return conform_to_schema(df, entity.transformed)
        sketch = KeySketch(df, entity.links, by=entity.id)
        return sketch.describes(
            write_table(sketch.rows, folder, entity.transformed, file_format)
        )

    def deduplicate_entity(entity: Entity) -> EntityFrames:
        resolution = resolve_duplicates(entity, source[entity])
        child = CHILD_BY_PARENT[entity]
        results, members[entity] = {entity: resolution.masters()}, resolution.members()
        if child in source and child not in loaded:
            results[child] = resolution.repoint(clean(child, source[child]), child.id)
        return map_in_parallel(
            spark,
            lambda output_entity: write_entity(output_entity, results[output_entity]),
            results,
        )

    outputs_by_parent = map_in_parallel(
        spark, deduplicate_entity, [entity for entity in source if entity.merged]
    )
    output_tables = {
        entity: df
        for outputs in outputs_by_parent.values()
        for entity, df in outputs.items()
    }
    return {
        entity: output_tables[entity] for entity in source if entity in output_tables
    }, members


def read_transformed(
    spark: SparkSession, folder: str, file_format: str = "parquet"
) -> TransformResult:
    """Read a result previously written by ``transform``."""

    def read(table: Table) -> DataFrame:
        return read_table(spark, folder, table, file_format)

    tables = {entity: read(entity.transformed) for entity in ENTITIES}
    return TransformResult(
        tables, read(QUALITY_ERRORS), explode_members(tables[CUSTOMERS])
    )


def control_amount(table: Table) -> Column:
    """Return an aggregate expression for the total amount of an invoice or line table, or null for any other table."""
    amounts = (
        sum_amounts(column) for column in CONTROL_AMOUNTS if column in table.types
    )
    return next(amounts, lit(None).cast(MONEY_SUM)).alias("amount")


def summarize_transform(source: EntityFrames, result: TransformResult) -> DataFrame:
    """Return each table's input and output row counts, merged or remapped row count, and control amount."""
    affected_conditions = {entity: "size(source_ids) > 1" for entity in CHILD_BY_PARENT}
    affected_conditions |= {
        child: f"{parent.id} != source_{parent.id}"
        for parent, child in CHILD_BY_PARENT.items()
    }
    metric_dfs = [
        result.errors.selectExpr(
            f"'{ERRORS_LABEL}' AS table_name", "count(*) AS rows_out"
        )
    ]
    for entity, df in result.tables.items():
        table_name = lit(entity.label).alias("table_name")
        affected_count = count_if(expr(affected_conditions[entity])).alias("affected")
        metric_dfs.append(source[entity].agg(table_name, count("*").alias("rows_in")))
        metric_dfs.append(
            df.agg(
                table_name,
                count("*").alias("rows_out"),
                affected_count,
                control_amount(entity.transformed),
            )
        )
    metric_columns = ("rows_in", "rows_out", "affected", "amount")
    return (
        union_all(metric_dfs)
        .groupBy("table_name")
        .agg(*(F.max(column).alias(column) for column in metric_columns))
    )
