"""Tests comparing sketch- and sample-based estimates with exact results."""

import pytest

from tallyhouse.analytics import queries
from tallyhouse.quality.profiling import find_heavy_hitters
from tallyhouse.quality.queries import approx_heavy_hitters
from tests.support import run_sql_definition, extracts, values


@pytest.fixture(scope="module")
def lines(odd_data):
    return run_sql_definition("clean_lines", odd_data).to_pandas()


@pytest.fixture(scope="module")
def many_lines(spark):
    """Generate enough order lines to put the sketches into estimation mode."""
    return spark.range(0, 120_000, 1, 6).selectExpr(
        "id DIV 2 AS sales_document",
        "concat('C', id % 50021) AS sold_to_customer",
        "'Tools' AS product_category",
        "'Trade' AS customer_segment",
        "make_date(2024, int(1 + id % 3), 1) AS order_date",
        "double(id * 7919 % 120000) AS amount",
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN ' just enough' WHEN id % 252 = 1 THEN 'too rare' ELSE string(id) END"
    orders = spark.range(0, 200_000, 1, 5).selectExpr(
        f"{id_expr} AS sold_to_customer", "'N/A' AS material_id"
    )
    (heavy_hitter,) = find_heavy_hitters(orders).collect()
    assert (
        heavy_hitter.id_value == "just enough"
        and heavy_hitter.approx_rows == pytest.approx(1000, abs=200)
    )
