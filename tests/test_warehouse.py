"""Test order line cleaning and the star schema build, validation and refresh on synthetic data."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyhouse import schemas
from tallyhouse.plans.lines import clean_lines
from tallyhouse.plans.star import load_star
from tallyhouse.plans.view import sales_view
from tests.support import extracts, make_four_line_extracts, order, table, values


def with_order(spark, row):
    base = make_four_line_extracts(spark)
    return base.with_orders(base.orders.union(table(spark, [row], schemas.ORDERS)))


def test_measures_match_hand_calculated_values(spark):
    lines = (
        clean_lines(make_four_line_extracts(spark))
        .orderBy(*schemas.LINE_KEY)
        .toArrow()
        .to_pydict()
    )
    assert lines["amount"] == [180, 50, 141, 0]
    assert lines["unit_cost"] == [58, 29, 20.44, 21.32]
    assert lines["profit"] == pytest.approx([64, 21, 59.24, -42.64])
    assert lines["shipping_days"] == [6, 0, None, 9]
    assert lines["date_key"] == [20230101, 20230101, 20240229, 20241230]


def test_drops_invalid_and_duplicate_rows(spark):
    invalid = [
        *({"order_quantity": text} for text in ("0", "-1", "NaN", "")),
        *({"net_unit_price": text} for text in ("-0.01", "abc")),
        *({"discount_pct": text} for text in ("-0.1", "1.5")),
        {"order_date": "2023-02-30"},
    ]
    valid = [
        {"net_unit_price": "0"},
        {"discount_pct": "1"},
        {"discount_pct": "abc"},
        {"sold_to_customer": None},
    ]
    rows = [order(1, item, **fields) for item, fields in enumerate(invalid)] + [
        order(2, **fields) for fields in valid
    ]
    rows += [
        order(3),
        order(3),
        order(3, incoterms=" DDP\t", order_quantity="2.0"),
        order(None),
    ]
    assert values(clean_lines(extracts(spark, rows)), "sales_document") == {
        2: len(valid),
        3: 1,
    }


def test_error_lists_all_missing_columns(spark):
    base = make_four_line_extracts(spark)
    incomplete = base._replace(
        orders=base.orders.drop("incoterms"), fulfillment=base.fulfillment.drop("plant")
    )
    with pytest.raises(
        ValueError, match=r"erp_orders\.incoterms, erp_fulfillment\.plant"
    ):
        clean_lines(incomplete)


def test_item_number_is_required_only_for_valid_lines(spark):
    assert (
        clean_lines(
            extracts(spark, [order(1), order(2, None, order_quantity="0")])
        ).count()
        == 1
    )
    with pytest.raises(
        PySparkException, match="document 2 has a line without an item number"
    ):
        clean_lines(extracts(spark, [order(1), order(2, None)])).count()
