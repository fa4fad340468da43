"""Queries that run the load stage on a copy of the stored target and return one table each."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onefold.model import (
    CONSOLIDATIONS,
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    LINEAGE,
    LINES,
    PRODUCTS,
    RECONCILIATIONS,
    REJECTS,
    Entity,
)
from onefold.operators.checks import totals_of
from onefold.operators.frames import stringify_source_ids
from onefold.operators.upsert import assign_consecutive_keys
from onefold.plans import repair
from onefold.plans.load import Load
from onefold.plans.target_audit import audit_target
from onefold.plans.transform import consolidate
from onefold.queries.inputs import (
    raw,
    read_repointed_invoices,
    read_resolved,
    clone_target,
)
from onefold.reports.loads import bridge, root_causes
from onefold.reports.target import invoice_drift
from onefold.sources.scratch import new_scratch_folder
from onefold.sources.tables import EntityFrames, read_source, read_table

log = logging.getLogger(__name__)


def _run_load(
    spark: SparkSession, data_dir: str, output_dir: str | None, *entities: Entity
) -> tuple[Load, EntityFrames, EntityFrames]:
    """Consolidate and upsert the given entities. The caller must call ``finish`` on the returned load."""
    source = {entity: raw(spark, data_dir, entity) for entity in entities}
    tables, members = consolidate(source, new_scratch_folder(spark, "transformed"))
    target = clone_target(
        spark, data_dir, output_dir or new_scratch_folder(spark, "target"), entities
    )
    return Load(target).load_tables(tables), tables, members


def _load_and_read_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, *entities: Entity
) -> DataFrame:
    load, *_ = _run_load(spark, data_dir, output_dir, *entities)
    return load.finish().stored(entities[-1].target).drop("loaded_at", "updated_at")


def load_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the master customers and return the target rows, each marked as inserted, updated or kept."""
    return stringify_source_ids(
        _load_and_read_table(spark, data_dir, output_dir, CUSTOMERS)
    )


def load_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the master products and return the target rows, each marked as inserted, updated or kept."""
    return stringify_source_ids(
        _load_and_read_table(spark, data_dir, output_dir, PRODUCTS)
    )


def load_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the invoices and return the target rows with their customer surrogate keys."""
    return _load_and_read_table(spark, data_dir, output_dir, CUSTOMERS, INVOICES)


def load_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the invoice lines and return the target rows with their invoice and product surrogate keys."""
    return _load_and_read_table(spark, data_dir, output_dir, *ENTITIES)


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the rows rejected by the load, each with the rejection reason and the record as JSON."""
    load, *_ = _run_load(spark, data_dir, output_dir, *ENTITIES)
    return (
        load.finish()
        .recorded(REJECTS)
        .select("table_name", "source_id", "reason", "record_json")
    )


def reject_root_causes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the column, value, parent or conflicting row that caused each rejection, and the record to fix first."""
    load, *_ = _run_load(spark, data_dir, output_dir, *ENTITIES)
    return root_causes(load.finish().recorded(REJECTS))


def reconciliation_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Break down the row count and amount differences between the source and the loaded target by outcome."""
    load, *_ = _run_load(spark, data_dir, output_dir, *ENTITIES)
    target_tables = {entity: load.stored(entity.target) for entity in ENTITIES}
    return bridge(
        read_source(spark, data_dir), target_tables, load.finish().recorded(REJECTS)
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key to each source line, preserving existing keys and numbering new ones consecutively."""
    return assign_consecutive_keys(
        LINES, raw(spark, data_dir, LINES), read_table(spark, data_dir, LINES.target)
    )


def customer_lineage_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer lineage and return each source customer's current and previous master."""
    load, _, members = _run_load(spark, data_dir, output_dir, CUSTOMERS)
    lineage = load.load_lineage(members[CUSTOMERS]).finish().stored(LINEAGE)
    previous = load.lineage_before().selectExpr(
        "customer_id", "survivor_id AS previous_survivor_id"
    )
    joined = lineage.join(previous, "customer_id", "left")
    return joined.select(*LINEAGE.columns, "previous_survivor_id", "action").drop(
        "updated_at"
    )


def consolidation_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the audit record for each loaded merge: the survivor, its duplicates and the resulting master."""
    load, _, members = _run_load(spark, data_dir, output_dir, CUSTOMERS)
    audit = load.load_lineage(members[CUSTOMERS]).finish().target.read(CONSOLIDATIONS)
    return stringify_source_ids(audit.drop("updated_at"))


def reconcile_target(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the eight recorded checks that reconcile counts, amounts and references between transform and target."""
    load, tables, _ = _run_load(spark, data_dir, output_dir, *ENTITIES)
    return (
        load.finish(partial(totals_of, tables))
        .recorded(RECONCILIATIONS)
        .drop("run_id", "run_at", "description")
    )


def retire_absorbed_masters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge stored masters that now belong to the same group into one row; return the outcome for each."""
    target = clone_target(
        spark,
        data_dir,
        output_dir or new_scratch_folder(spark, "target"),
        (CUSTOMERS, INVOICES),
    )
    return repair.retire_absorbed_masters(
        target, CUSTOMERS, read_resolved(spark, data_dir, CUSTOMERS).members()
    )


def target_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each target schema constraint, reporting the stored rows checked and the violations."""
    audit = audit_target(spark, data_dir)
    if not audit.ok:
        log.warning("Broken constraints: %s", ", ".join(audit.broken))
    return audit.results


def target_invoice_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the target invoices and those derived from the current source."""
    return invoice_drift(
        read_repointed_invoices(spark, data_dir),
        read_table(spark, data_dir, INVOICES.target),
    )
