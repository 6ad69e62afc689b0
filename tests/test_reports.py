"""Test reports with non-default settings on synthetic data."""

import csv

import pytest
from tallyhouse.plans.star import load_star
from tallyhouse.plans.view import sales_view
from tallyhouse.reports import breakdowns, kpis
from tallyhouse.reports.detail import export_detail
from tallyhouse.reports.selection import Selection
from tallyhouse.schemas import ORDERS
from tests.support import table, values


def test_totals_within_floating_point_error_rank_by_name(spark):
    lines_df = spark.sql(
        "VALUES ('b', 0.1D), ('b', 0.2D), ('a', 0.3D), ('B', 0.3D), (NULL, 9D) AS t(plant, amount)"
    )
    assert [
        row.plant for row in breakdowns.revenue_by(lines_df, "plant").collect()
    ] == ["B", "a", "b"]


def test_formatted_kpis_use_exact_sums_regardless_of_row_order(spark):
    lines_df = spark.range(0, 10_002, 1, 1).selectExpr(
        "id AS sales_id",
        "CASE id WHEN 0 THEN 1e300 WHEN 5001 THEN -1e300 ELSE 0.25D END AS amount",
        "if(id = 0, 1e18, 50D) AS profit",
        "0.0000004D AS discount_amount",
        "1 AS shipping_days",
    )
    expected = {
        "Revenue": "2,500.00",
        "Profit": f"{1e18 + 500_050:,.2f}",
        "Discount Amount": "0.00",
    }
    for sorted_df in (lines_df, lines_df.orderBy("sales_id", ascending=False)):
        assert (
            dict(kpis.formatted_kpis(sorted_df).collect()).items() >= expected.items()
        )
