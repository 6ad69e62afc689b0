"""Column names and types for the extracts, the change feeds and the star schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def _all(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


LINE_KEY = ("sales_document", "sales_document_item")
DATE_COLUMNS = ("order_date", "requested_delivery_date")
NUMBER_COLUMNS = ("order_quantity", "net_unit_price", "discount_pct")

CUSTOMER_ATTRIBUTES = (
    "customer_name",
    "customer_city",
    "customer_country",
    "customer_segment",
    "customer_group",
)
MATERIAL_ATTRIBUTES = (
    "material_description",
    "product_category",
    "brand",
    "material_group",
    "division",
)
DELIVERY_ATTRIBUTES = (
    "requested_delivery_date",
    "plant",
    "storage_location",
    "shipping_condition",
)
SALES_AREA = ("sales_organization", "distribution_channel")

# Raw extract schemas from the source system: all columns except the line key are strings.
ORDERS = {
    "sales_document": "bigint",
    "document_type": "string",
    "sales_document_item": "bigint",
    **_all(
        "string",
        "order_date",
        "company_code",
        *SALES_AREA,
        "sold_to_customer",
        "material_id",
    ),
    **_all("string", "order_priority", "payment_terms", "incoterms", *NUMBER_COLUMNS),
}
CUSTOMERS = _all("string", "sold_to_customer", *CUSTOMER_ATTRIBUTES)
MATERIALS = _all("string", "material_id", *MATERIAL_ATTRIBUTES)
FULFILLMENT = _all("bigint", *LINE_KEY) | _all("string", *DELIVERY_ATTRIBUTES)
EXTRACTS = {
    "erp_orders": ORDERS,
    "erp_customers": CUSTOMERS,
    "erp_materials": MATERIALS,
    "erp_fulfillment": FULFILLMENT,
}
JOINED_EXTRACTS = ORDERS | CUSTOMERS | MATERIALS | FULFILLMENT

# Each change record carries the full after-image of the row.
_CHANGE_HEADER = {"change_id": "bigint"} | _all(
    "timestamp_ntz", "changed_at", "received_at"
)
ORDER_CHANGES = _CHANGE_HEADER | {"change_type": "string"} | ORDERS
FULFILLMENT_CHANGES = _CHANGE_HEADER | {"change_type": "string"} | FULFILLMENT
CUSTOMER_CHANGES = _CHANGE_HEADER | CUSTOMERS

DIM_CUSTOMER = {"customer_key": "bigint"} | CUSTOMERS | _all("string", *SALES_AREA)
DIM_PRODUCT = {"product_key": "bigint"} | MATERIALS
DIM_DATE = {
    "date_key": "int",
    "full_date": "date",
    **_all("int", "year", "quarter", "month"),
    "month_name": "string",
    "day": "int",
    "day_name": "string",
    "week_of_year": "int",
}
FACT_SALES = {
    **_all("bigint", "sales_id", "sales_document_item", "customer_key", "product_key"),
    "date_key": "int",
    **_all(
        "string",
        "company_code",
        *SALES_AREA,
        "plant",
        "storage_location",
        "shipping_mode",
    ),
    **_all("string", "order_priority", "payment_terms", "incoterms"),
    **_all("double", "quantity", "unit_price", "discount_pct"),
    **_all(
        "double", "gross_amount", "discount_amount", "amount", "cost_amount", "profit"
    ),
    "shipping_days": "int",
}
STAR = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

FACT_LINE_KEY = ("sales_id", "sales_document_item")
# Maps source columns to the business names used in the fact table and reports.
BUSINESS_NAMES = {
    "sales_document": "sales_id",
    "order_quantity": "quantity",
    "net_unit_price": "unit_price",
    "shipping_condition": "shipping_mode",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(
    tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]]
) -> None:
    """Raise a single error listing all missing required columns. The check is case-sensitive."""
    missing = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column in required[name]
        if column not in df.columns
    ]
    if missing:
        raise ValueError(f"required columns not found: {', '.join(missing)}")
