"""Tests for analyses whose thresholds need more order lines than the worked example has. All rows are synthetic."""

import math
from collections import Counter

import pytest

from tallyhouse.analytics.pricing import discount_response, price_outliers
from tallyhouse.analytics.products import frequent_material_sets
from tallyhouse.plans.lines import clean_lines
from tallyhouse.plans.view import to_sales_view
from tallyhouse.reports.browsing import build_page_index
from tests.support import extracts, order, values


def test_price_outliers_differ_from_lower_median_by_more_than_factor_of_four(spark):
    prices = ["2.4", "2.5", "10", "11", "40", "41"]
    small_group = [
        order(9, item, material_id="M2", net_unit_price=price)
        for item, price in enumerate(prices[2:])
    ]
    rows = [
        order(1, item, net_unit_price=price) for item, price in enumerate(prices)
    ] + small_group
    outliers = price_outliers(clean_lines(extracts(spark, rows)))
    assert values(outliers, "net_unit_price", "median_price", "group_lines") == Counter(
        [(2.4, 10, 6), (41, 10, 6)]
    )


def test_discount_response_fits_log_linear_quantity(spark):
    samples = [("0", "3"), ("0.1", "6"), ("0.2", "12"), ("1", "999")] * 10
    rows = [
        order(i, discount_pct=discount, order_quantity=quantity)
        for i, (discount, quantity) in enumerate(samples)
    ]
    (fit,) = discount_response(clean_lines(extracts(spark, rows))).collect()
    assert fit[2:] == pytest.approx((30, math.log(3), 10 * math.log(2), 1))


def test_frequent_material_sets_require_five_documents(spark):
    baskets = ["ABCD"] * 4 + ["ABCC", "AB", "D", "E"]
    rows = [
        (document, item) for document, basket in enumerate(baskets) for item in basket
    ]
    itemsets = frequent_material_sets(
        spark.createDataFrame(rows, "sales_document long, material_id string")
    ).collect()
    assert {"".join(row.material_ids): row.support for row in itemsets} == {
        "AB": 6 / 8
    } | dict.fromkeys(("AC", "BC", "ABC"), 5 / 8)


@pytest.mark.usefixtures("many_partitions")
def test_lines_with_equal_sort_keys_stay_on_same_page(spark):
    tied_orders = [
        order(2, distribution_channel=channel)
        for channel in ("Web", "Shop", "Fair", "Post")
    ]
    view = to_sales_view(
        clean_lines(extracts(spark, [order(1), *tied_orders, order(3), order(4)]))
    )
    empty_filters = (
        f"array() AS selected_{name}"
        for name in ("years", "categories", "segments", "channels")
    )
    pages = build_page_index(
        view, spark.range(1).selectExpr("id AS request_id", *empty_filters), page_size=2
    )
    expected = [(1, 1, 2, 1, 5), (3, 6, 6, 3, 1), (4, 7, 7, 4, 1)]
    assert values(
        pages, "page_no", "first_row_no", "last_row_no", "first_sales_id", "line_count"
    ) == Counter(expected)
