"""Load stage: upsert the transform result into the target, parents first, and audit row counts.

Each step commits its tables atomically with the run's progress, so an interrupted run can resume
and readers never see a row without its parent. Only the key ranges that contain incoming rows
are rewritten, and their existing rows are not shuffled.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from onefold.functions.dates import timestamp_literal
from onefold.model import (
    CONSOLIDATIONS,
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    LINEAGE,
    LINES,
    LOAD_AUDIT,
    MONEY_SUM,
    PRODUCTS,
    RECONCILIATIONS,
    REJECTS,
    STORED_ERRORS,
    TEXT,
    Entity,
    Table,
)
from onefold.operators import constraints
from onefold.operators.checks import ChecksFailedError, Totals, reconcile, totals_of
from onefold.operators.frames import alias_columns, union_all
from onefold.operators.joins import reuse_sketch
from onefold.operators.lineage import (
    build_consolidation_rows,
    infer_lineage,
    build_lineage_rows,
)
from onefold.operators.upsert import (
    INSERTED,
    KEPT,
    UPDATED,
    action_counts,
    new_keys,
    upsert,
)
from onefold.plans.reconciliation import count_orphans, get_stored_totals
from onefold.plans.transform import TransformResult
from onefold.session import map_in_parallel, run_in_parallel, utc_now
from onefold.sources.ranges import RangeLayout, Partition, find_missing_keys, scan
from onefold.sources.scratch import stage, stage_with_count
from onefold.sources.store import TableStore
from onefold.sources.tables import EntityFrames, create_small_df

log = logging.getLogger(__name__)

# Tables tracked in the load audit, keyed by their audit label.
LINEAGE_LABEL = "mapeos_clientes"
QUALITY_LABEL = "errores_transformacion"
AUDITED_TABLES = {entity.label: entity.target for entity in ENTITIES} | {
    LINEAGE_LABEL: LINEAGE,
    QUALITY_LABEL: STORED_ERRORS,
}
# Entities in the same phase are independent of each other and are loaded in parallel.
LOAD_PHASES = ((CUSTOMERS, PRODUCTS), (INVOICES,), (LINES,))
# Keys under which the load state is saved in the target's metadata.
PROGRESS_METADATA_KEY = "load"
LAST_RUN_METADATA_KEY = "last_run_id"

Counts = dict[str, Any]


def with_action_column(table: Table) -> Table:
    """Extend a table with the ``action`` column, which records what the latest range rewrite did to each row."""
    return table.extended(action=TEXT)


def read_target_tables(target: TableStore) -> EntityFrames:
    return {entity: target.read(entity.target) for entity in ENTITIES}


@dataclass
class LoadProgress:
    """Checkpoint state of a run. ``origin`` identifies the input, so that a restart can recognise the run."""

    run_id: int
    base_version: int
    started_at: str
    origin: dict[str, Any] = field(default_factory=dict)
    counts: dict[str, Counts] = field(default_factory=dict)
    failed_checks: list[str] = field(default_factory=list)
    finished: bool = False


class Load:
    """A single load run against a target store. All writes are timestamped with ``run_at`` (default: now)."""

    def __init__(
        self,
        target: TableStore,
        progress: LoadProgress | None = None,
        run_at: datetime | None = None,
    ):
        self.target = target
        self.spark = target.spark
        next_run_id = target.notes.get(LAST_RUN_METADATA_KEY, 0) + 1
        self.progress = progress or LoadProgress(
            next_run_id, target.version, (run_at or utc_now()).isoformat()
        )

    @staticmethod
    def latest(target: TableStore) -> Load:
        """Return the target's most recent run, finished or not, or a new run if there is none."""
        saved_progress = target.notes.get(PROGRESS_METADATA_KEY)
        return Load(target, LoadProgress(**saved_progress) if saved_progress else None)

    @cached_property
    def before(self) -> TableStore:
        """Snapshot of the target at the start of this run."""
        return TableStore(self.spark, self.target.folder, self.progress.base_version)

    @property
    def loaded(self) -> list[Entity]:
        """The entities that this run has committed."""
        return [entity for entity in ENTITIES if entity.label in self.progress.counts]

    @property
    def refused(self) -> int:
        return sum(counts["failed"] for counts in self.progress.counts.values())

    @property
    def ok(self) -> bool:
        """True if the run finished with no rejected rows or failed checks. Data quality errors are ignored."""
        return (
            self.progress.finished
            and not self.refused
            and not self.progress.failed_checks
        )

    def require(self) -> None:
        """Raise ``ChecksFailedError`` unless the run is ``ok``. Loaded data and audit records are not rolled back."""
        if not self.ok:
            raise ChecksFailedError(self._shortfall())

    def run(self, transformed: TransformResult) -> Load:
        """Run all pending steps, then write the audit and reconciliation records.

        If ``transformed`` includes its totals, it may omit the tables that are already ``loaded``.
        """
        tables = transformed.tables
        self.load_tables(
            {entity: df for entity, df in tables.items() if not entity.parents}
        )
        # Validating a table is a sequence of small jobs, so write an audit table in parallel with each.
        audit_steps = {
            INVOICES: {
                QUALITY_LABEL: partial(self._upsert_quality_errors, transformed.errors)
            },
            LINES: {LINEAGE_LABEL: partial(self._upsert_lineage, transformed.members)},
        }
        for entity, audit_step in audit_steps.items():
            step = (
                {}
                if entity in self.loaded
                else {
                    entity.label: partial(self._upsert_entity, entity, tables[entity])
                }
            )
            self._carry_out(step | audit_step)
        return self.finish(lambda: transformed.totals or totals_of(tables))

    def load_tables(self, tables: EntityFrames) -> Load:
        """Upsert the given entities. Their parents must be among them or loaded earlier in this run."""
        for phase in LOAD_PHASES:
            entities = [entity for entity in phase if entity in tables]
            self._carry_out(
                {
                    entity.label: partial(self._upsert_entity, entity, tables[entity])
                    for entity in entities
                }
            )
        return self

    def load_lineage(self, members_df: DataFrame) -> Load:
        """Upsert lineage and consolidation audit rows for the members of the master customers accepted in this run."""
        return self._carry_out(
            {LINEAGE_LABEL: partial(self._upsert_lineage, members_df)}
        )

    def load_quality_errors(self, errors_df: DataFrame) -> Load:
        """Upsert data quality errors, so that reruns add no duplicates. Errors that have since been fixed are retained."""
        return self._carry_out(
            {QUALITY_LABEL: partial(self._upsert_quality_errors, errors_df)}
        )

    def finish(self, get_expected_totals: Callable[[], Totals] | None = None) -> Load:
        """Finalise the run: write its audit rows and, if ``get_expected_totals`` is given, the reconciliation results."""
        audit_dfs = {
            LOAD_AUDIT: self._counted(LOAD_AUDIT.extended(seconds="double").schema)
        }
        if get_expected_totals is not None:
            entities_with_inserts = [
                entity
                for entity in ENTITIES
                if self.progress.counts.get(entity.label, {}).get(INSERTED)
            ]
            expected, orphans = run_in_parallel(
                self.spark,
                get_expected_totals,
                partial(count_orphans, self.before, self.target, entities_with_inserts),
            )
            actual = get_stored_totals(
                self.target, {entity: entity.target for entity in ENTITIES}
            )
            reconciliation = reconcile(expected, actual, orphans)
            audit_dfs[RECONCILIATIONS] = reconciliation.table(self.spark)
            self.progress.failed_checks = reconciliation.failed
        map_in_parallel(
            self.spark,
            lambda table: self._record(table, audit_dfs[table].coalesce(1)),
            audit_dfs,
        )
        self.progress.finished = True
        self._commit()
        if not self.ok:
            log.warning(self._shortfall())
        return self

    def stored(self, table: Table) -> DataFrame:
        """Return the current contents of an upserted table, with the ``action`` this run applied to each row."""
        written_partitions = self._written(table)
        unchanged_df = scan(
            self.spark, table, set(self.target.parts(table)) - written_partitions
        ).withColumn("action", lit(KEPT))
        return union_all(
            [
                scan(self.spark, with_action_column(table), written_partitions),
                unchanged_df,
            ]
        )

    def accepted(self, table: Table) -> DataFrame:
        """Return the rows of an upserted table that this run inserted or updated."""
        return scan(self.spark, with_action_column(table), self._written(table)).filter(
            col("action") != KEPT
        )

    def recorded(self, table: Table) -> DataFrame:
        """Return this run's rows from the rejects, load audit or reconciliations table."""
        return self.target.read_run(table, self.progress.run_id)

    def lineage_before(self) -> DataFrame:
        """Return the lineage at the start of the run, inferring it from the member lists if none was stored."""
        row_count, _ = self.before.totals(LINEAGE)
        return (
            self.before.read(LINEAGE)
            if row_count
            else infer_lineage(self.before.read(CUSTOMERS.target))
        )

    def summary(self) -> DataFrame:
        """Return the finished run's audit rows, with the row count and control amount of each written table."""
        totals_df = self._counted(
            "table_name string, target_rows bigint, amount string"
        )
        totals_df = totals_df.withColumn("amount", totals_df.amount.cast(MONEY_SUM))
        return (
            self.recorded(LOAD_AUDIT)
            .join(totals_df, "table_name")
            .withColumn("run_ok", lit(self.ok))
        )

    def _written(self, table: Table) -> set[Partition]:
        return set(self.target.parts(table)) - set(self.before.parts(table))

    def _counted(self, schema: str) -> DataFrame:
        rows = [
            {"table_name": label, **counts}
            for label, counts in self.progress.counts.items()
        ]
        return create_small_df(self.spark, rows, schema)

    def _shortfall(self) -> str:
        if not self.progress.finished:
            return f"Run {self.progress.run_id} has not finished."
        failed_checks = ", ".join(self.progress.failed_checks) or "none"
        return f"Run {self.progress.run_id} refused {self.refused} rows. Failed checks: {failed_checks}."

    def _carry_out(self, steps: dict[str, Callable[[], Counts]]) -> Load:
        """Run the steps that are not yet committed in parallel, then commit them atomically."""

        def run_timed_step(label: str) -> Counts:
            start_time = time.monotonic()
            counts = steps[label]()
            failed_count = counts["rows_read"] - counts[INSERTED] - counts[UPDATED]
            return counts | {
                "failed": failed_count,
                "seconds": time.monotonic() - start_time,
            }

        if pending := [label for label in steps if label not in self.progress.counts]:
            self.progress.counts |= map_in_parallel(self.spark, run_timed_step, pending)
            self._commit()
        return self

    def _commit(self) -> None:
        self.target.notes |= {
            PROGRESS_METADATA_KEY: asdict(self.progress),
            LAST_RUN_METADATA_KEY: self.progress.run_id,
        }
        self.target.commit()

    def _now(self) -> Column:
        return timestamp_literal(datetime.fromisoformat(self.progress.started_at))

    def _record(self, table: Table, df: DataFrame) -> None:
        run_id = self.progress.run_id
        self.target.append(
            table,
            df.withColumns({"run_id": lit(run_id), "run_at": self._now()}),
            run_id,
        )

    def _possible_parents(self, entity: Entity, child_df: DataFrame) -> DataFrame:
        if entity.label not in self.progress.counts:
            raise ValueError(
                f"Load {entity.plural} before the rows that point to them."
            )
        return self.accepted(entity.target)

    def _upsert(
        self,
        table: Table,
        incoming_df: DataFrame,
        keys: DataFrame | RangeLayout,
        preserve: Iterable[str] = (),
        surrogates: DataFrame | None = None,
    ) -> Counts:
        """Upsert rows into the ranges covered by ``keys`` and return the upsert metrics.

        ``keys`` is a cheap-to-compute DataFrame containing at least the incoming keys, or a layout built from one.
        ``surrogates`` holds the ``counter`` values for new rows. It is joined within each range to avoid an extra shuffle.
        """
        incoming_df = incoming_df.withColumns(
            {"loaded_at": self._now(), "updated_at": self._now(), "action": lit(None)}
        )
        observation = Observation()

        def merge_incoming(existing_df: DataFrame, layout: RangeLayout) -> DataFrame:
            if surrogates is None:
                updates_df = layout.dealt(incoming_df)
            else:
                updates_df = layout.dealt(
                    incoming_df.withColumn(table.counter, lit(None))
                ).drop(table.counter)
                # Spark replaces two shuffles directly under a join with its own, which would spread every range
                # across all tasks and shuffle the existing rows too. Renaming a column after one preserves both.
                new_keys_df = layout.alongside(surrogates).withColumnRenamed(
                    table.counter, "new_key"
                )
                updates_df = updates_df.join(
                    new_keys_df.hint("merge"), layout.on, "left"
                )
                updates_df = updates_df.withColumnRenamed("new_key", table.counter)
            merged_df = upsert(
                existing_df, updates_df.drop("action"), layout.on, preserve
            )
            return merged_df.observe(observation, *alias_columns(action_counts()))

        self.target.rewrite(with_action_column(table), keys, merge_incoming)
        row_count, amount = self.target.totals(table)
        return observation.get | {
            "target_rows": row_count,
            "amount": str(amount) if table.tally else None,
        }

    def _upsert_entity(self, entity: Entity, incoming_df: DataFrame) -> Counts:
        existing_df = self.target.read(entity.target)
        parent_dfs = {
            parent: self._possible_parents(parent, incoming_df)
            for parent in entity.parents
        }
        # As with a database sequence, a new row consumes a surrogate key even if it is later rejected.
        (accepted_df, rejected_df), (layout, new_keys_df) = run_in_parallel(
            self.spark,
            lambda: constraints.enforce_constraints(
                entity, incoming_df, existing_df, parent_dfs
            ),
            lambda: self._new_keys(entity, incoming_df),
        )
        rejects_observation = Observation()
        counts, _ = run_in_parallel(
            self.spark,
            lambda: self._upsert(
                entity.target,
                accepted_df,
                layout,
                (entity.key, "loaded_at"),
                surrogates=new_keys_df,
            ),
            lambda: self._record(
                REJECTS,
                rejected_df.observe(rejects_observation, count("*").alias("count")),
            ),
        )
        return {
            "rows_read": counts[INSERTED]
            + counts[UPDATED]
            + rejects_observation.get["count"],
            **counts,
        }

    def _new_keys(
        self, entity: Entity, incoming_df: DataFrame
    ) -> tuple[RangeLayout, DataFrame]:
        """Return the upsert's range layout and surrogate keys for the new rows, detected and numbered within its ranges."""
        layout, max_key = run_in_parallel(
            self.spark,
            lambda: self.target.layout(with_action_column(entity.target), incoming_df),
            lambda: self.target.highest(entity.target),
        )
        assign_keys = partial(new_keys, entity, after=max_key, layout=layout)
        if not self.target.has(entity.target):
            return layout, assign_keys(layout.alongside(incoming_df))
        return layout, find_missing_keys(
            entity.target,
            self.target.parts(entity.target),
            incoming_df,
            layout,
            save=assign_keys,
        )

    def _upsert_lineage(self, members_df: DataFrame) -> Counts:
        accepted_df = self.accepted(CUSTOMERS.target)
        if self.before.has(CUSTOMERS.target) and not self.target.totals(LINEAGE)[0]:
            self.target.replace(
                with_action_column(LINEAGE),
                self.lineage_before().withColumn("action", lit(KEPT)),
            )
        staged_df, rows_read = stage_with_count(
            members_df.select("customer_id", "survivor_id"), "members"
        )
        members_df, consolidations_df = reuse_sketch(
            staged_df, members_df
        ), build_consolidation_rows(accepted_df)
        counts, _ = run_in_parallel(
            self.spark,
            lambda: self._upsert(
                LINEAGE, build_lineage_rows(members_df, accepted_df), members_df
            ),
            lambda: self._upsert(CONSOLIDATIONS, consolidations_df, consolidations_df),
        )
        return {"rows_read": rows_read, **counts}

    def _upsert_quality_errors(self, errors_df: DataFrame) -> Counts:
        # Stage first: the upsert scans its keys before writing, and each scan would rerun all rules on the full source.
        errors_df = stage(errors_df, "quality-errors")
        counts = self._upsert(STORED_ERRORS, errors_df, errors_df)
        return {"rows_read": counts[INSERTED] + counts[UPDATED], **counts}
