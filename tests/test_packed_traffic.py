"""Test row-level shuffle volume when the input is large enough for packed shuffles. All data is synthetic."""

import csv
import shutil
from urllib.parse import unquote, urlparse

import pytest
from tallyhouse.operators.ordering import sort_balanced
from tallyhouse.plans import queries as plans
from tallyhouse.plans.lines import clean_lines
from tallyhouse.plans.star import load_star
from tallyhouse.reports import queries as reports
from tallyhouse.sources.extracts import read_extracts
from tests.support import make_large_extracts, table, values
from tests.traffic import WriteRecorder

LINE_COUNT = 21_000


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    for name, df in make_large_extracts(spark, LINE_COUNT, 100).by_name().items():
        df.repartition(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def traffic(data, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    return WriteRecorder(monkeypatch)


def test_packed_sort_puts_nulls_first_and_splits_skewed_keys(spark, traffic):
    day_expr = "CASE WHEN id % 10 > 0 THEN DATE'1970-01-01' - int(if(id % 10 > 2, 3, id % 7)) END AS day"
    sorted_df = sort_balanced(spark.range(30_000).selectExpr(day_expr, "id"), ["day"])
    assert traffic.rows_with("day", sorted_df) == 0
    actual = [(day is not None, day, row_id) for day, row_id in sorted_df.collect()]
    assert actual == sorted(actual) and {row[2] for row in actual} == set(range(30_000))
    assert max(values(sorted_df.selectExpr("spark_partition_id()")).values()) < 15_000


def test_export_cleans_and_sorts_with_packed_shuffles(spark, data, traffic):
    exported_df = reports.export_detail_csv(spark, data)
    assert traffic.rows_with("incoterms") == 0
    sales_ids = []
    for uri in sorted(exported_df.inputFiles()):
        with open(unquote(urlparse(uri).path), newline="", encoding="utf-8") as file:
            sales_ids += (int(row["sales_id"]) for row in csv.DictReader(file))
    assert sales_ids == [*range(LINE_COUNT)]


def test_clean_lines_uses_packed_shuffle_without_changing_results(spark, data, traffic):
    lines_df = plans.clean_lines(spark, data)
    assert [
        traffic.rows_with(column, lines_df) for column in ("incoterms", "plant")
    ] == [0, 0]
    assert values(lines_df) == values(clean_lines(read_extracts(spark, data)))


def test_staging_lines_uses_packed_shuffle(spark, data, traffic):
    lines_df = plans.staging_lines(spark, data)
    assert [
        traffic.rows_with(column, lines_df) for column in ("incoterms", "plant")
    ] == [0, 0]
    matched_df = lines_df.dropna(subset=["customer_name", "brand", "plant"])
    assert values(matched_df, "sales_document") == dict.fromkeys(range(LINE_COUNT), 1)
