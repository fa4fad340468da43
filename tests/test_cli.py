"""End-to-end CLI tests, from file ingestion to target reconciliation."""

from onefold.cli import main
from onefold.model import CUSTOMERS, ENTITIES
from onefold.sources.store import TableStore
from tests.odd_data import BASE_TABLES, payload


def test_migrates_file_to_target_end_to_end(spark, tmp_path, capsys):
    file, source, staging, target = (
        str(tmp_path / name) for name in ("shop.json", "source", "saved", "target")
    )
    (tmp_path / "shop.json").write_text(
        payload(
            **{entity.plural: BASE_TABLES[entity.source.name] for entity in ENTITIES}
        )
    )

    assert main(["load-files", file, source, "--reset"]) == 1
    assert "too_few_customers" in capsys.readouterr().out
    assert main(["load-files", file, source, "--reset", "--min-customers", "1"]) == 0
    assert main(["transform", source, staging, "--format", "json"]) == 0
    assert main(["load", staging, target, "--format", "json"]) == 0
    assert main(["repair", source, target]) == 0
    assert main(["audit", target]) == 0
    assert main(["compare", source, target]) == 0

    assert "total_facturado" in capsys.readouterr().out
    assert TableStore(spark, target).read(CUSTOMERS.target).count() == 2


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    assert (
        main(["query", "source_summary", odd_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().customer_count == 120
