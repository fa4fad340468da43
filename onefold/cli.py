"""Command-line interface: ``python -m onefold <command>`` or ``spark-submit onefold/__main__.py <command>``."""

from __future__ import annotations

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from onefold.model import BATCH_FILES, CUSTOMER_FEED
from onefold.operators.admission import ACCEPTED
from onefold.operators.checks import MIN_CUSTOMERS
from onefold.plans import extract
from onefold.plans.database_migration import migrate_databases
from onefold.plans.health import write_health_report
from onefold.plans.load import Load, read_target_tables
from onefold.plans.migration import Migration, migrate
from onefold.plans.repair import repair_target
from onefold.plans.source_load import FILE_LOG, load_loose_files
from onefold.plans.target_audit import audit_target
from onefold.plans.transform import read_transformed, transform, summarize_transform
from onefold.queries.catalog import all_queries
from onefold.reports.target import comparison, table_sizes
from onefold.session import build_session, utc_now
from onefold.sources.jdbc import Database
from onefold.sources.store import TableStore
from onefold.sources.tables import stream_table
from onefold.streaming import customer_feed, deliveries

Arguments = argparse.Namespace

MAX_DISPLAY_ROWS = 50
FEED_JOBS = {
    "customers": customer_feed.upsert_customers,
    "quality": customer_feed.monitor_quality,
    "matches": customer_feed.match_to_masters,
    "masters": customer_feed.maintain_masters,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a quality gate or check failed or any input was rejected."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("onefold").setLevel(logging.INFO)
    return 0 if args.run(build_session(), args) else 1


def _show(df: DataFrame) -> bool:
    df.show(MAX_DISPLAY_ROWS, truncate=60)
    return True


def _show_run_summary(spark: SparkSession, migration: Migration) -> bool:
    _show(
        migration.load.summary() if migration.gate.ok else migration.gate.table(spark)
    )
    return migration.ok


def _migrate(spark: SparkSession, given: Arguments) -> bool:
    """Migrate a source folder into a target folder, or finish an interrupted run."""
    return _show_run_summary(
        spark,
        migrate(
            spark,
            given.source,
            given.target,
            as_of=given.as_of,
            min_customers=given.min_customers,
        ),
    )


def _migrate_databases(spark: SparkSession, given: Arguments) -> bool:
    """Migrate between two databases, each described by a JSON file with url, options and names."""

    def database_from_config(path: str) -> Database:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        options = {
            name: os.path.expandvars(value)
            for name, value in config.pop("options", {}).items()
        }
        return Database(spark, options=options, **config)

    source = database_from_config(given.source)
    target = database_from_config(given.target)
    return _show_run_summary(
        spark,
        migrate_databases(
            source, target, as_of=given.as_of, min_customers=given.min_customers
        ),
    )


def _extract(spark: SparkSession, given: Arguments) -> bool:
    """Copy the source tables unchanged and show their control figures."""
    tables = extract.read_source_tables(TableStore(spark, given.source))
    return _show(
        extract.compute_control_stats(
            extract.copy_to_landing(spark, tables, given.output)
        )
    )


def _transform(spark: SparkSession, given: Arguments) -> bool:
    """Run only the transform and save its five tables."""
    tables = extract.read_source_tables(TableStore(spark, given.source))
    return _show(
        summarize_transform(
            tables, transform(tables, given.output, given.as_of, given.format)
        )
    )


def _load(spark: SparkSession, given: Arguments) -> bool:
    """Run only the load, from a saved transform."""
    load = Load(TableStore(spark, given.target)).run(
        read_transformed(spark, given.saved, given.format)
    )
    return _show(load.summary()) and load.ok


def _load_files(spark: SparkSession, given: Arguments) -> bool:
    """Validate JSON files and merge them into the source, or replace the source by them."""
    source = TableStore(spark, given.source)
    outcomes = load_loose_files(
        source, given.files, reset=given.reset, min_customers=given.min_customers
    )
    _show(outcomes.groupBy("outcome").count())
    rejected = (
        source.read(FILE_LOG)
        .filter(col("outcome") != ACCEPTED)
        .join(outcomes, "batch_id", "left_semi")
    )
    rejected_rows = rejected.orderBy("batch_id").take(MAX_DISPLAY_ROWS)
    for row in rejected_rows:
        print(f"{row.file_name}: {row.message}")
    return not rejected_rows


def _health(spark: SparkSession, given: Arguments) -> bool:
    """Write the health report of a source."""
    return _show(write_health_report(TableStore(spark, given.source), given.output))


def _compare(spark: SparkSession, given: Arguments) -> bool:
    """Show source and target side by side, and the sizes of the target's tables."""
    source = extract.read_source_tables(TableStore(spark, given.source))
    target = TableStore(spark, given.target)
    return _show(comparison(source, read_target_tables(target))) and _show(
        table_sizes(target)
    )


def _audit(spark: SparkSession, given: Arguments) -> bool:
    """Check a target against every constraint of its schema, and show those that are broken."""
    audit = audit_target(spark, given.target)
    return _show(audit.results.filter("violations > 0")) and audit.ok


def _repair(spark: SparkSession, given: Arguments) -> bool:
    """Retire target masters that the source now merges into another one."""
    return _show(
        repair_target(TableStore(spark, given.source), TableStore(spark, given.target))
    )


def _stream_files(spark: SparkSession, given: Arguments) -> bool:
    """Merge the batch_files of an inbox into the source as they arrive, and on into a target if one is given."""
    files = stream_table(spark, given.inbox, BATCH_FILES)
    if given.target:
        query = deliveries.migrate_continuously(
            files, given.source, given.target, given.every
        )
    else:
        query = deliveries.load_source(files, given.source, given.every)
    query.awaitTermination()
    return True


def _stream_feed(spark: SparkSession, given: Arguments) -> bool:
    """Keep a folder's tables current from the customer_feed of an inbox."""
    FEED_JOBS[given.keep](
        stream_table(spark, given.inbox, CUSTOMER_FEED), given.folder, given.every
    ).awaitTermination()
    return True


def _query(spark: SparkSession, given: Arguments) -> bool:
    """Run a ready-made query on a folder of tables, and show or save its result."""
    result = all_queries()[given.name](spark, given.folder)
    if given.output:
        result.write.parquet(given.output)
        result = spark.read.parquet(given.output)
    return _show(result)


def _parser() -> argparse.ArgumentParser:
    options = {
        "--as-of": {
            "type": date.fromisoformat,
            "default": utc_now().date(),
            "help": "the day to judge dates by",
        },
        "--min-customers": {
            "type": int,
            "default": MIN_CUSTOMERS,
            "help": "fewer mean an incomplete source",
        },
        "--format": {"choices": ["parquet", "json"], "default": "parquet"},
        "--reset": {
            "action": "store_true",
            "help": "each file replaces the whole source",
        },
        "--every": {
            "help": "an interval such as '5 minutes'; without it, stop when all input is processed"
        },
        "--keep": {"choices": list(FEED_JOBS), "default": "customers"},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
    }
    commands: dict[str, tuple[Callable[[SparkSession, Arguments], bool], str]] = {
        "migrate": (_migrate, "source target --as-of --min-customers"),
        "migrate-databases": (
            _migrate_databases,
            "source target --as-of --min-customers",
        ),
        "extract": (_extract, "source output"),
        "transform": (_transform, "source output --as-of --format"),
        "load": (_load, "saved target --format"),
        "load-files": (_load_files, "files source --reset --min-customers"),
        "health": (_health, "source output"),
        "compare": (_compare, "source target"),
        "audit": (_audit, "target"),
        "repair": (_repair, "source target"),
        "stream-files": (_stream_files, "inbox source --target --every"),
        "stream-feed": (_stream_feed, "inbox folder --keep --every"),
        "query": (_query, "name folder --output"),
    }
    parser = argparse.ArgumentParser(prog="onefold")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **options.get(arg_name, {}))
    return parser
