"""Tests that stored tables reach the same state regardless of how changes are batched, ordered or replayed."""

import pytest

from tallyhouse.changes import customers, restatement
from tallyhouse.plans.dimensions import CUSTOMER
from tallyhouse.plans.star import load_star
from tallyhouse.plans.view import sales_view
from tallyhouse.schemas import ORDER_CHANGES
from tallyhouse.sources.extracts import read_table
from tallyhouse.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    change,
    run_sql_definition,
    extracts,
    make_four_line_extracts,
    order,
    table,
    values,
)


def overlapping_batches(changes):
    return [changes.filter("change_id % 3 != 0"), changes.filter("change_id % 3 != 2")]


def test_customer_upsert_is_idempotent_across_overlapping_batches(
    spark, odd_data, tmp_path
):
    store_dir = str(tmp_path)
    changes = read_table(spark, str(odd_data), "erp_customer_changes")
    customers.store_customers(
        read_table(spark, str(odd_data), "erp_customers"), store_dir
    )
    for batch in (*overlapping_batches(changes), changes):
        customers.upsert_customers(batch, store_dir)
    assert_same_rows(
        customers.read_customers(spark, store_dir).toArrow(),
        run_sql_definition("upsert_customers", odd_data),
    )
    assert TableStore(spark, store_dir).release == 3


def test_customer_history_matches_sql_across_many_partitions(
    spark, odd_data, many_partitions
):
    master, changes = (
        read_table(spark, str(odd_data), name)
        for name in ("erp_customers", "erp_customer_changes")
    )
    history = customers.customer_history(
        customers.build_customer_states(master, changes)
    )
    assert_same_rows(
        history.toArrow(), run_sql_definition("customer_history", odd_data)
    )


def test_monthly_totals_are_restated_as_change_feed_grows(spark, tmp_path):
    store_dir = str(tmp_path)
    base_extracts = make_four_line_extracts(spark)
    restatement.store_monthly_totals(base_extracts, store_dir)

    def restate_and_read(*changes):
        restatement.restate_monthly_totals(
            base_extracts, table(spark, changes, ORDER_CHANGES), store_dir
        )
        return sorted(
            values(
                TableStore(spark, store_dir)
                .read(restatement.MONTHLY_TABLE)
                .drop("profit")
            ).elements()
        )

    to_march = change(1, "2025-01-01", order(2, order_date="2024-03-01"))
    to_february = change(
        2, "2025-01-02", order(2, order_date="2024-02-01", order_quantity="1")
    )
    assert restate_and_read(to_march) == [
        (2023, 1, 2, 230),
        (2024, 3, 1, 200),
        (2024, 12, 1, 0),
    ]
    assert restate_and_read(to_march, to_february) == [
        (2023, 1, 2, 230),
        (2024, 2, 1, 100),
        (2024, 12, 1, 0),
    ]


def test_correcting_extreme_quantity_preserves_precision(spark, tmp_path):
    base_extracts = extracts(
        spark, [order(1, order_quantity="1e18"), order(2, net_unit_price="0.125")]
    )
    restatement.store_monthly_totals(base_extracts, str(tmp_path))
    changes = table(spark, [change(1, "2025-01-01", order(1))], ORDER_CHANGES)
    assert values(
        restatement.restate_monthly_totals(base_extracts, changes, str(tmp_path)),
        "new_revenue",
    ) == {200.25: 1}
