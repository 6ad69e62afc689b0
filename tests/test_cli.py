"""End-to-end CLI tests, from a staging directory to a report."""

import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.schemas import ORDER_CHANGES
from tallyhouse.sources.extracts import write_staging
from tests.support import arrow_table, change, make_large_extracts, order

pytestmark = pytest.mark.usefixtures("spark")


def test_staging_to_report_end_to_end(spark, tmp_path, capsys):
    staging, star, changes, report = (
        str(tmp_path / name) for name in ("staging", "star", "changes.parquet", "page")
    )
    pq.write_table(
        arrow_table([change(1, "2025-01-01", order(1), "D")], ORDER_CHANGES), changes
    )
    write_staging(make_large_extracts(spark, lines=200, ids=10), staging)
    assert main(["publish", staging, star]) == 0
    assert (
        "published: dim_customer, dim_date, dim_product, fact_sales"
        in capsys.readouterr().out
    )
    assert main(["load-changes", changes, staging, star]) == 0
    assert main(["validate", star]) == 0
    assert (
        main(
            [
                "report",
                star,
                "--years",
                "2023",
                "2024",
                "--segments",
                "--metric",
                "Profit",
                "--output",
                report,
            ]
        )
        == 0
    )
    metrics = {
        row["label"]: row["metric_value"] for row in pq.read_table(report).to_pylist()
    }
    assert metrics["document_count"] == 199
    assert (
        main(["options", star]) == 0
        and main(["lines", star, "--rows", "199", "300"]) == 0
    )
    assert re.search(r"Tools.*\| +199\| +199\|", capsys.readouterr().out, re.DOTALL)


def test_runs_query_by_name(odd_data, capsys):
    assert main(["query", "fulfillment_gaps", str(odd_data)]) == 0
    assert "document_in_other" in capsys.readouterr().out


def test_missing_input_fails_fast(tmp_path, capsys):
    assert main(["refresh", str(tmp_path / "staging"), str(tmp_path / "star")]) == 1
    assert "erp_fulfillment.csv" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
