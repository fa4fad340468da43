"""Control totals for pre-load validation and post-load reconciliation."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from onefold.functions.money import TOLERANCE, sum_amounts
from onefold.model import ENTITIES, INVOICES, MONEY_SUM, RELATIONS
from onefold.operators.frames import aggregate_rows, union_all
from onefold.session import run_in_parallel
from onefold.sources.tables import EntityFrames, create_small_df

# A source or full extract with fewer customers is considered incomplete.
MIN_CUSTOMERS = 1000

Totals = dict[str, Decimal | int]


class ChecksFailedError(RuntimeError):
    """Raised when a required validation or load fails. The message lists the failed checks."""


@dataclass(frozen=True)
class Check:
    check_name: str
    expected: Decimal
    actual: Decimal
    ok: bool
    description: str

    @classmethod
    def equal(
        cls, name: str, expected: Decimal | int, actual: Decimal | int, description: str
    ) -> Check:
        """Check that counts match exactly, or that amounts match within one cent."""
        return cls(
            name,
            Decimal(expected),
            Decimal(actual),
            abs(expected - actual) <= TOLERANCE,
            description,
        )

    @classmethod
    def at_least(cls, name: str, expected: int, actual: int, description: str) -> Check:
        return cls(
            name, Decimal(expected), Decimal(actual), actual >= expected, description
        )


@dataclass(frozen=True)
class CheckResults:
    """The results of a set of checks, all of which were run."""

    checks: tuple[Check, ...]

    @property
    def failed(self) -> list[str]:
        return [check.check_name for check in self.checks if not check.ok]

    @property
    def ok(self) -> bool:
        return not self.failed

    def require(self) -> None:
        if self.failed:
            raise ChecksFailedError(f"Failed checks: {', '.join(self.failed)}")

    def table(self, spark: SparkSession) -> DataFrame:
        schema = f"check_name string, expected {MONEY_SUM}, actual {MONEY_SUM}, ok boolean, description string"
        return create_small_df(spark, map(asdict, self.checks), schema)


@dataclass(frozen=True)
class PreloadCheckResults(CheckResults):
    """The results of ``run_preload_checks``, with the control totals ``before`` and ``after`` the transform."""

    before: Totals
    after: Totals
    orphans: Totals

    def noted(self) -> dict[str, dict[str, str]]:
        """Serialize the metrics as strings so that a run can save them in its progress state."""
        metrics = {"before": self.before, "after": self.after, "orphans": self.orphans}
        return {
            group: {name: str(value) for name, value in totals.items()}
            for group, totals in metrics.items()
        }

    @staticmethod
    def from_noted(
        serialized: dict[str, dict[str, str]], min_customers: int = MIN_CUSTOMERS
    ) -> PreloadCheckResults:
        """Re-evaluate the checks from metrics serialized by ``noted``, without reading any table."""
        metrics = {
            group: {name: Decimal(text) for name, text in totals.items()}
            for group, totals in serialized.items()
        }
        return _evaluate_preload_checks(**metrics, min_customers=min_customers)


def compute_foreign_key_stats(
    tables: EntityFrames, by_surrogate_key: bool = False
) -> DataFrame:
    """Count the ``child_rows``, ``orphans`` and ``unused_parents`` for each foreign key.

    Both sides are pre-aggregated by key before the shuffle, so a parent with many children causes no skew.
    """
    key_dfs = [
        tables[entity].selectExpr(
            f"{index} AS link",
            f"{parent.key if by_surrogate_key else parent.id} AS id",
            f"{entity is child} AS child",
        )
        for index, (child, parent) in enumerate(RELATIONS.values())
        for entity in (child, parent)
    ]
    count_exprs = [
        expr("count_if(child) AS children"),
        expr("count_if(NOT child) AS parents"),
    ]
    agg_exprs = (f"""
        '{relation}' AS relation,
        coalesce(sum(children) FILTER (WHERE link = {index}), 0) AS child_rows,
        coalesce(sum(children) FILTER (WHERE link = {index} AND parents = 0), 0) AS orphans,
        coalesce(sum(parents) FILTER (WHERE link = {index} AND children = 0), 0) AS unused_parents
        """ for index, relation in enumerate(RELATIONS))
    return aggregate_rows(
        union_all(key_dfs).groupBy("link", "id").agg(*count_exprs), agg_exprs
    )


def control_totals(tables: EntityFrames) -> DataFrame:
    """Return one row with each table's row count, named by its entity's plural, and the invoiced ``total``."""
    tagged_df = union_all(
        df.selectExpr(
            f"true AS {entity.plural}", *(["total"] if entity is INVOICES else [])
        )
        for entity, df in tables.items()
    )
    row_counts = [count(entity.plural).alias(entity.plural) for entity in tables]
    return tagged_df.agg(*row_counts, sum_amounts("total").alias("total"))


def totals_of(tables: EntityFrames) -> Totals:
    return control_totals(tables).first().asDict()


def run_preload_checks(
    source: EntityFrames, transformed: EntityFrames, min_customers: int = MIN_CUSTOMERS
) -> PreloadCheckResults:
    """Check that the source is complete and the transform preserved invoices, lines, totals and referential integrity."""
    before, after, orphans = run_in_parallel(
        transformed[INVOICES].sparkSession,
        lambda: totals_of(source),
        lambda: totals_of(transformed),
        lambda: dict(
            compute_foreign_key_stats(transformed)
            .select("relation", "orphans")
            .collect()
        ),
    )
    return _evaluate_preload_checks(before, after, orphans, min_customers)


def _evaluate_preload_checks(
    before: Totals, after: Totals, orphans: Totals, min_customers: int
) -> PreloadCheckResults:
    completeness_check = Check.at_least(
        "min_customers",
        min_customers,
        before["customers"],
        "The source has enough customers.",
    )
    control_total_checks = [
        Check.equal(
            f"{metric}_kept",
            before[metric],
            after[metric],
            f"The transform keeps the source's {metric}.",
        )
        for metric in ("invoices", "lines", "total")
    ]
    foreign_key_checks = [
        Check.equal(
            f"{child.plural}_without_{parent.name}",
            0,
            orphans[relation],
            _describe_foreign_key_check(relation, "transformed"),
        )
        for relation, (child, parent) in RELATIONS.items()
    ]
    return PreloadCheckResults(
        (completeness_check, *control_total_checks, *foreign_key_checks),
        before,
        after,
        orphans,
    )


def reconcile(before: Totals, after: Totals, orphans: dict[str, int]) -> CheckResults:
    """Check that the target matches the transform's row counts and invoiced total, and has no orphans."""
    count_metrics = {
        f"cantidad_{entity.label}": (entity.plural, f"number of {entity.plural}")
        for entity in ENTITIES
    }
    control_total_checks = [
        Check.equal(
            name,
            before[metric],
            after[metric],
            f"The target has the {metric_label} that the transform delivered.",
        )
        for name, (metric, metric_label) in (
            count_metrics | {"total_facturado": ("total", "invoiced total")}
        ).items()
    ]
    foreign_key_checks = [
        Check.equal(
            f"{child.label}_sin_{parent.noun}",
            0,
            orphans[relation],
            _describe_foreign_key_check(relation, "stored"),
        )
        for relation, (child, parent) in RELATIONS.items()
    ]
    return CheckResults((*control_total_checks, *foreign_key_checks))


def _describe_foreign_key_check(relation: str, state: str) -> str:
    child, parent = RELATIONS[relation]
    return f"Every {state} {child.name} points to a {state} {parent.name}."
