"""Test data builders and comparison helpers. All rows are synthetic."""

import math
from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.functions import col, format_string, lit

from tallyhouse import schemas, sql_definitions
from tallyhouse.sources.extracts import Extracts

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def order(document=1, item=10, **overrides):
    return {
        "sales_document": document,
        "document_type": "STD",
        "sales_document_item": item,
        "order_date": "2023-01-01",
        "company_code": "0110",
        "sales_organization": "North",
        "distribution_channel": "Web",
        "sold_to_customer": "C1",
        "material_id": "M1",
        "order_priority": "Routine",
        "payment_terms": "D30",
        "incoterms": "DDP",
        "order_quantity": "2",
        "net_unit_price": "100",
        "discount_pct": "0",
    } | overrides


def customer(identifier="C1", **overrides):
    return {
        "sold_to_customer": identifier,
        "customer_name": "Alder Works",
        "customer_city": "Elmton",
        "customer_country": "Norland",
        "customer_segment": "Trade",
        "customer_group": "Crafts",
    } | overrides


def material(identifier="M1", **overrides):
    return {
        "material_id": identifier,
        "material_description": "Claw Hammer",
        "product_category": "Tools",
        "brand": "Anvil",
        "material_group": "Striking",
        "division": "Workshop",
    } | overrides


def delivery(document=1, item=10, **overrides):
    return {
        "sales_document": document,
        "sales_document_item": item,
        "requested_delivery_date": "2023-01-07",
        "plant": "P1",
        "storage_location": "0001",
        "shipping_condition": "Ground",
    } | overrides


def change(change_id, changed_at, row, change_type="U", received_at=None):
    return row | {
        "change_id": change_id,
        "changed_at": datetime.fromisoformat(changed_at),
        "received_at": datetime.fromisoformat(received_at or changed_at),
        "change_type": change_type,
    }


def arrow_table(rows, columns):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def table(spark, rows, columns):
    return spark.createDataFrame(arrow_table(rows, columns), schemas.to_ddl(columns))


def extracts(
    spark, orders, customers=(customer(),), materials=(material(),), fulfillment=()
):
    table_rows = (orders, customers, materials, fulfillment)
    return Extracts._make(
        table(spark, rows, columns)
        for rows, columns in zip(table_rows, schemas.EXTRACTS.values())
    )


def make_four_line_extracts(spark):
    """Build extracts with four order lines whose metrics are easy to verify by hand."""
    other_sales_area = {"sales_organization": "South", "distribution_channel": "Shop"}
    free_order_values = {
        "sold_to_customer": "C2",
        "material_id": "M2",
        "discount_pct": "1",
    }
    return extracts(
        spark,
        [
            order(1, 10, discount_pct="0.10"),
            order(1, 20, material_id="M2", order_quantity="1", net_unit_price="50"),
            order(
                2,
                10,
                order_date="2024-02-29",
                order_quantity="4",
                net_unit_price="35.25",
                **other_sales_area,
            ),
            order(
                3,
                10,
                order_date="2024-12-30",
                net_unit_price="36.75",
                **free_order_values,
            ),
        ],
        [
            customer("C1"),
            customer(
                "C2", customer_name='Birch, "Ltd"\nEast \\', customer_segment="Private"
            ),
        ],
        [
            material("M1"),
            material("M2", material_description="Desk Lamp", product_category="Lights"),
        ],
        [
            delivery(1, 10),
            delivery(1, 20, requested_delivery_date="2022-12-30"),
            delivery(3, 10, requested_delivery_date="2025-01-08"),
        ],
    )


def make_large_extracts(spark, lines, ids):
    """Build extracts with `lines` single-line documents spread over `ids` customers and `ids` materials."""

    def generate_rows(count, template, **overrides):
        return spark.range(count).select(
            *(lit(value).alias(name) for name, value in (template | overrides).items())
        )

    row_id = col("id")
    customer_id = format_string("C%d", row_id % ids)
    material_id = format_string("M%d", row_id * 7 % ids)
    return Extracts(
        generate_rows(
            lines,
            order(),
            sales_document=row_id,
            sold_to_customer=customer_id,
            material_id=material_id,
        ),
        generate_rows(ids, customer(), sold_to_customer=customer_id),
        generate_rows(ids, material(), material_id=material_id),
        generate_rows(lines, delivery(), sales_document=row_id),
    )


def values(df, *columns):
    """Collect rows into a Counter of tuples, or of scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def run_sql_definition(name, data_dir):
    """Run the named SQL definition in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql_definitions.build_statement(name)).to_arrow_table()


def _sorted_rows(result):
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 4) for value in row if isinstance(value, float)
        ]

    return sorted((tuple(row.values()) for row in result.to_pylist()), key=sort_key)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected):
    """Assert two Arrow tables have the same columns, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def executed_plan(df):
    """Execute the DataFrame and return its final adaptive (AQE) physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_sizes(df):
    """Execute the DataFrame and return the partition sizes in bytes for each shuffle."""

    def iter_shuffle_sizes(node):
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_sizes(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(index))

    df.collect()
    return list(
        iter_shuffle_sizes(df._jdf.queryExecution().executedPlan().executedPlan())
    )
