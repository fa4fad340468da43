"""Queries that parse, validate and load the JSON files in ``batch_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from onefold.model import (
    BATCH_FILES,
    CUSTOMERS,
    INVOICES,
    LINES,
    PARENT_ENTITIES,
    PRODUCTS,
    Entity,
)
from onefold.operators.admission import DEFECT_COUNTS, READ_COUNTS, Delivery
from onefold.operators.frames import union_all
from onefold.plans.source_load import FILE_CAUSES, FILE_LOG, load_files, read_traced
from onefold.queries.inputs import raw, clone_source
from onefold.session import map_in_parallel
from onefold.sources import deliveries
from onefold.sources.scratch import new_scratch_folder
from onefold.sources.store import TableStore
from onefold.sources.tables import read_table


def _parse_staging_rows(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    documents = deliveries.documents(
        read_table(spark, data_dir, BATCH_FILES), (entity,)
    )
    return deliveries.explode_elements(entity, documents).drop("is_full", "misread")


def _load_incremental_files(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[TableStore, DataFrame]:
    source = clone_source(
        spark, data_dir, output_dir or new_scratch_folder(spark, "source")
    )
    files = read_table(spark, data_dir, BATCH_FILES).filter("NOT is_full")
    return source, load_files(source, files, reset=False)


def ingest_batch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customers in all well-formed files into typed rows."""
    return _parse_staging_rows(spark, data_dir, CUSTOMERS)


def ingest_batch_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the products in all well-formed files into typed rows with exact prices."""
    return _parse_staging_rows(spark, data_dir, PRODUCTS)


def ingest_batch_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the invoices in all well-formed files into typed rows."""
    return _parse_staging_rows(spark, data_dir, INVOICES)


def ingest_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the invoice lines in all well-formed files into typed rows; a missing discount defaults to 0."""
    return _parse_staging_rows(spark, data_dir, LINES)


def batch_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and structural defect counts for each file."""
    checks = Delivery.parse(read_table(spark, data_dir, BATCH_FILES)).file_checks()
    return checks.select("batch_id", "malformed", *READ_COUNTS, *DEFECT_COUNTS)


def batch_unresolved_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no parent in the same file or the source, and which file could supply the parent."""
    parents = {parent: raw(spark, data_dir, parent) for parent in PARENT_ENTITIES}
    return Delivery.parse(
        read_table(spark, data_dir, BATCH_FILES)
    ).unresolved_references(parents)


def batch_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each file and identify duplicate deliveries."""
    return deliveries.fingerprint_files(read_table(spark, data_dir, BATCH_FILES))


def source_full_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the source with each valid full file; return each file's outcome and the resulting source size."""
    source = clone_source(
        spark, data_dir, output_dir or new_scratch_folder(spark, "source")
    )
    return load_files(
        source, read_table(spark, data_dir, BATCH_FILES).filter("is_full"), reset=True
    )


def source_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the incremental files into the source and return each file's load outcome."""
    _, outcomes = _load_incremental_files(spark, data_dir, output_dir)
    return outcomes


def source_merged_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the source invoices after the incremental load, each with the last batch that wrote it."""
    source, _ = _load_incremental_files(spark, data_dir, output_dir)
    lineage_exprs = [
        "last_batch_id",
        "versions",
        "first_batch_id IS NOT NULL AS is_new",
    ]
    return read_traced(source, INVOICES).selectExpr(
        INVOICES.id, *INVOICES.raw, *lineage_exprs
    )


def refused_file_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full and incremental loads separately; return the array, element, id and field causing each rejection."""
    base_dir = output_dir or new_scratch_folder(spark, "sources")
    loaders_by_path = {
        f"{base_dir}/full": source_full_reload,
        f"{base_dir}/incremental": source_incremental_load,
    }
    map_in_parallel(
        spark,
        lambda path: loaders_by_path[path](spark, data_dir, path),
        loaders_by_path,
    )
    causes = union_all(
        TableStore(spark, path).read(FILE_CAUSES) for path in loaders_by_path
    )
    return causes.withColumn("element_no", causes.element_no.cast("int"))


def source_load_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the log entries written by the incremental load, without timestamps."""
    source, _ = _load_incremental_files(spark, data_dir, output_dir)
    return source.read(FILE_LOG).drop("started_at", "finished_at")
