"""Synthetic edge-case rows to append to the sample tables. Their text is intentionally malformed."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import change, customer, delivery, material, order

_NULL_CUSTOMER_ATTRIBUTES = dict.fromkeys(list(customer())[1:])
_FREE_ORDER_VALUES = {
    "material_id": "FREE",
    "sold_to_customer": "LONE",
    "discount_pct": "1",
    "sales_organization": "Gifts",
}


def _make_request(request_id, **fields):
    return {"request_id": request_id, **fields}


EDGE_CASE_ROWS = {
    "erp_orders": [
        *[order(1)] * 40,
        order(
            1,
            distribution_channel="\tWeb\N{NO-BREAK SPACE}",
            order_quantity="+2.0",
            order_date="2023-1-1",
        ),
        order(1, document_type="RUSH"),
        order(1, payment_terms=None, incoterms="X"),
        order(1, payment_terms="X", incoterms=None),
        order(2, sold_to_customer="C1 ", material_id=" M1"),
        order(3, sold_to_customer="BLANK"),
        order(3, sold_to_customer=" BLANK"),
        order(4, sold_to_customer="NULL", material_id=""),
        order(4, 20, sold_to_customer=" NULL ", material_id=None),
        order(5, sold_to_customer="TWICE", material_id="TWICE"),
        order(6, sold_to_customer="c1", material_id="m1", distribution_channel="n/a"),
        order(7, net_unit_price="-0", discount_pct="-0.0"),
        order(7, net_unit_price="0", discount_pct="none"),
        order(8, order_quantity="1e999"),
        order(8, 20, order_date="2262-04-12"),
        order(8, 30, sold_to_customer="REJECTED", order_quantity="0"),
        order(None),
        order(
            -9,
            order_date="2019-12-31",
            sold_to_customer="\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
        ),
        order(2**63 - 1, sold_to_customer="\N{WRENCH}"),
        order(10, order_date="2022-03-01", **_FREE_ORDER_VALUES),
        order(11, order_date="2023-03-01", **_FREE_ORDER_VALUES),
        order(12, order_date="2020-06-15"),
        order(13, order_date="2024-03-10", sold_to_customer="LATE"),
        order(14, order_date="2024-03-11", sold_to_customer="LATE"),
        *(
            order(15, item, material_id="FLAT", discount_pct=f"0.0{item % 3}")
            for item in range(35)
        ),
        order(15, 99, material_id="FLAT", net_unit_price="400"),
        order(15, 98, material_id="FLAT", net_unit_price="24.99"),
        *(order(16, item, material_id=f"A{item:08d}") for item in range(300)),
    ],
    "erp_customers": [
        customer("C1"),
        customer("C1", customer_name=" Alder Works\n"),
        customer("BLANK", **_NULL_CUSTOMER_ATTRIBUTES),
        customer("N/A", customer_name="Walk-in"),
        customer("TWICE", customer_name="ALDER  WORK", customer_segment=None),
        customer("TWICE", customer_name='Quoted "name",\r\nwith a break\\'),
        customer(
            "LONE", customer_name="Alder Wor\N{WRENCH}", customer_country="Giftland"
        ),
        customer("REJECTED", customer_name="Alder Wor\N{WRENCH}"),
    ],
    "erp_materials": [
        material("M1"),
        material("TWICE", brand=None),
        material("TWICE", division=None),
        material("FREE", product_category="Samples", division="Gifts"),
        material("FLAT", product_category="Flat"),
        material("nan"),
    ],
    "erp_fulfillment": [
        *[delivery(1)] * 40,
        delivery(1, plant=" P1 "),
        delivery(1, plant="P2", requested_delivery_date="2026-01-01"),
        delivery(
            2,
            requested_delivery_date="soon",
            plant=None,
            storage_location="",
            shipping_condition="NaN",
        ),
        delivery(5, requested_delivery_date="2022-12-01"),
        delivery(5, 11),
        delivery(99),
    ],
    "erp_order_changes": [
        *[change(1, "2025-03-09 02:30:00", order(20), "I")] * 3,
        change(
            2,
            "2025-03-09 02:30:00",
            order(20, order_quantity="3"),
            received_at="2025-03-09 02:29:59.5",
        ),
        change(
            3,
            "2025-03-08 23:59:59.999999",
            order(20, order_quantity="9"),
            received_at="2025-03-12",
        ),
        change(4, "2025-02-01", order(12), "D"),
        change(5, "2025-02-01", order(1, order_date="2025-06-01")),
        change(
            6,
            "2025-02-02",
            order(2, sold_to_customer="C1 ", material_id=" M1", incoterms="DDP "),
        ),
        change(7, "2025-02-03", {"sales_document": 21, "sales_document_item": 10}, "D"),
        change(
            8, "2025-02-04", order(21, sold_to_customer="NEW", material_id="NEW"), "I"
        ),
        change(9, "2025-02-05", order(5, order_quantity="many"), "d"),
        change(10, "2025-03-09 01:45:00", order(22), received_at="2025-03-09 02:15:00"),
    ],
    "erp_customer_changes": [
        change(1, "2024-03-10", customer("LATE")),
        change(2, "2024-03-10 02:30:00", customer(" LATE", customer_segment="Private")),
        change(3, "2024-03-11 00:00:00.000001", customer("LATE")),
        change(4, "2023-01-01", customer("C1", customer_segment="Lost")),
        *[change(5, "2023-01-01", customer("C1"))] * 2,
        change(6, "2024-01-01", customer("TWICE", **_NULL_CUSTOMER_ATTRIBUTES)),
        change(7, "2024-01-01", customer("null")),
    ],
    "erp_fulfillment_changes": [
        *[
            change(
                1,
                "2025-03-09 02:30:00",
                delivery(1, requested_delivery_date="2023-1-9"),
            )
        ]
        * 3,
        change(
            2,
            "2025-03-09 02:30:00",
            delivery(1, requested_delivery_date="2023-01-09", plant=" P3"),
        ),
        change(
            3,
            "2025-01-16",
            delivery(1, requested_delivery_date="2022-12-24"),
            received_at="2025-03-12",
        ),
        change(4, "2025-01-16", {"sales_document": 5, "sales_document_item": 10}, "D"),
        change(5, "2025-01-17", delivery(20, requested_delivery_date="soon"), "I"),
        change(6, "2025-01-18", delivery(20), "d"),
    ],
    "erp_manual_orders": [
        order(31, order_date="2023-01-04", order_quantity="2.0"),
        *[order(32, 20, order_date="2023-01-04", sold_to_customer=" C1")] * 2,
        order(33, order_date="2023-01-08"),
        *(order(document, material_id=None) for document in (34, 35)),
        order(36, net_unit_price="0.0"),
    ],
    "erp_order_files": [],
    "report_requests": [
        _make_request(-1, selected_categories=["Samples", "Samples", None]),
        _make_request(63, selected_years=[2019], top_n=20),
        _make_request(
            2**63 - 1, selected_channels=["Web"], dimension_name="City", top_n=5
        ),
        _make_request(100, dimension_name="Plant"),
    ],
}


def write_with_edge_cases(source_dir, target_dir):
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), target_dir / f"{name}.parquet"
        )
