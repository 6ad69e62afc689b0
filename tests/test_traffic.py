"""Test how many times jobs shuffle order lines with broadcast joins disabled. All data is synthetic."""

import shutil
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from tallyhouse.operators import key_ranges
from tallyhouse.plans import queries as plans
from tallyhouse.plans.star import load_star
from tallyhouse.plans.view import sales_view
from tallyhouse.reports import queries as reports
from tallyhouse.sources.extracts import read_extracts
from tallyhouse.streaming import queries as streaming
from tests.support import make_large_extracts, order, table, values
from tests.traffic import WriteRecorder

LINE_COUNT = 3000
SMALL_ROW_LIMIT = LINE_COUNT // 10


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


def test_sales_view_from_csv_shuffles_once_to_build_and_once_to_join(
    spark, data, traffic
):
    assert (
        traffic.rows_with("incoterms", plans.sales_view(spark, data)) == 2 * LINE_COUNT
    )


def test_stream_shuffles_new_lines_once(spark, data, traffic, monkeypatch):
    monkeypatch.setattr("tallyhouse.streaming.io.scratch_scope", nullcontext)
    assert streaming.stream_clean_lines(spark, data).count() == LINE_COUNT
    assert traffic.rows_with("incoterms") == LINE_COUNT


def test_detail_records_shuffles_only_tied_lines_after_sort(
    spark, data, traffic, tmp_path
):
    folder = shutil.copytree(data, str(tmp_path / "tied"))
    extra_fulfillment_df = (
        read_extracts(spark, data)
        .fulfillment.filter("sales_document = 1")
        .replace("P1", "P2")
    )
    extra_fulfillment_df.write.parquet(
        f"{folder}/erp_fulfillment.parquet", mode="append"
    )
    detail_df = reports.detail_records(spark, folder)
    assert traffic.rows_with("incoterms", detail_df) < 2 * LINE_COUNT + SMALL_ROW_LIMIT
    assert values(detail_df.filter("sales_id < 3"), "row_no") == {1: 1, 2: 2, 4: 1}


def test_export_shuffles_once_to_clean_and_once_to_sort(spark, data, traffic):
    assert (
        traffic.rows_with("incoterms", reports.export_detail_csv(spark, data))
        == 2 * LINE_COUNT
    )


def test_fact_sales_is_written_sorted_with_one_shuffle(
    spark, data, traffic, monkeypatch
):
    monkeypatch.setattr(key_ranges, "_MIN_ROWS", 10)
    paths = sorted(plans.fact_sales(spark, data).inputFiles())
    assert traffic.rows_with("incoterms") == LINE_COUNT and len(paths) == 3
    assert [
        sales_id
        for path in paths
        for sales_id in pq.read_table(path)["sales_id"].to_pylist()
    ] == [*range(LINE_COUNT)]


@pytest.mark.parametrize("column", ["incoterms", "plant"])
def test_cleaning_shuffles_orders_and_fulfillment_once(spark, data, traffic, column):
    assert traffic.rows_with(column, plans.clean_lines(spark, data)) == LINE_COUNT


def test_legacy_lookup_does_not_shuffle_lines_by_customer(spark, data, traffic):
    assert (
        traffic.rows_with("incoterms", plans.fact_sales_fanout(spark, data))
        == LINE_COUNT
    )


def test_legacy_report_shuffles_once_to_clean_and_once_for_lookup(spark, data, traffic):
    df = reports.legacy_report_comparison(spark, data)
    assert [
        traffic.rows_with(column, df) for column in ("net_unit_price", "shipping_days")
    ] == [LINE_COUNT, LINE_COUNT]


def test_raw_orders_join_all_three_extracts_with_one_shuffle(spark, data, traffic):
    assert (
        traffic.rows_with("incoterms", plans.staging_lines(spark, data)) == LINE_COUNT
    )
