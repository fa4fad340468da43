"""Source health report listing the data quality issues to correct before a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, count_if

from onefold.model import CUSTOMERS, INVOICES, LOAD_LOG
from onefold.operators import screening
from onefold.operators.checks import compute_foreign_key_stats
from onefold.operators.frames import combine_aggregates
from onefold.plans.extract import read_source_tables
from onefold.reports import source as reports
from onefold.session import map_in_parallel, run_in_parallel
from onefold.sources.store import TableStore
from onefold.sources.tables import write_ranked_report, write_report


def write_health_report(
    source: TableStore, output_dir: str, selected_customers: DataFrame | None = None
) -> DataFrame:
    """Write six reports to ``output_dir`` and return one row of summary metrics computed from them.

    The drill-down shows the invoices of ``selected_customers``, which defaults to the three oldest records.
    """
    tables = read_source_tables(source)
    load_log = source.read(LOAD_LOG)
    customers = tables[CUSTOMERS]
    drilldown_customers = (
        reports.oldest_customers(customers)
        if selected_customers is None
        else selected_customers
    )

    def write_duplicate_report() -> DataFrame:
        report = screening.build_review_report(
            screening.score_candidate_pairs(screening.build_profiles(customers))
        )
        return write_ranked_report(
            report, output_dir, "duplicate_review_report", "report_rank"
        )

    report_builders = {
        "source_summary": lambda: reports.summary(tables, load_log),
        "referential_integrity": lambda: compute_foreign_key_stats(tables),
        "inconsistent_customers": lambda: reports.inconsistent_customers(
            customers
        ).orderBy("customer_id"),
        "customer_drilldown": lambda: reports.drilldown(
            tables[INVOICES], customers, drilldown_customers
        ),
        "latest_loads": lambda: reports.latest_loads(load_log),
    }
    pairs, written_reports = run_in_parallel(
        source.spark,
        write_duplicate_report,
        lambda: map_in_parallel(
            source.spark,
            lambda name: write_report(report_builders[name](), output_dir, name),
            report_builders,
        ),
    )
    return combine_aggregates(
        [
            written_reports["source_summary"].selectExpr("customer_count AS customers"),
            written_reports["inconsistent_customers"].selectExpr(
                "count(*) AS inconsistent_customers"
            ),
            pairs.agg(count_if(screening.is_confident()).alias("duplicate_pairs")),
            pairs.selectExpr("stack(2, id_a, id_b) AS id").agg(
                count_distinct("id").alias("implicated_customers")
            ),
            written_reports["source_summary"].select("load_errors"),
        ]
    )
