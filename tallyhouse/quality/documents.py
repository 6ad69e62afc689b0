"""Document-level audit checks for sales orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    expr,
    inline,
    lit,
    struct,
    try_subtract,
)

from tallyhouse.functions.hashing import checksum
from tallyhouse.operators.ordering import (
    WindowAggregate,
    aggregate_preceding,
    sort_into_blocks,
    with_previous,
)
from tallyhouse.schemas import SALES_AREA

# Fields stored once per document in the source system but repeated on every line of the extract.
_HEADER_FIELDS = (
    "document_type",
    "company_code",
    *SALES_AREA,
    "sold_to_customer",
    "payment_terms",
    "incoterms",
)


def find_header_conflicts(orders: DataFrame) -> DataFrame:
    """Find documents whose typed lines conflict on a header field, and report that field's minimum and maximum.

    Any report grouped by that field splits such a document across groups. Nulls do not count as conflicts.
    """
    field_bounds = (
        struct(
            lit(field).alias("field_name"),
            F.min(field).alias("least_value"),
            F.max(field).alias("greatest_value"),
        )
        for field in _HEADER_FIELDS
    )
    documents = orders.groupBy("sales_document").agg(
        array(*field_bounds).alias("fields")
    )
    return documents.select("sales_document", inline("fields")).filter(
        "least_value != greatest_value"
    )


def document_number_gaps(orders: DataFrame) -> DataFrame:
    """Find the ranges of missing document numbers between the minimum and maximum in the orders.

    The source system numbers documents consecutively, so a gap indicates orders that never reach the warehouse.
    """
    number = col("sales_document")
    blocks = sort_into_blocks(orders.select(number).dropna().distinct(), [number])
    gaps = aggregate_preceding(
        blocks, [], previous=WindowAggregate(F.max, number)
    ).filter(col("previous") + 1 < number)
    first_missing = col("previous") + 1
    return gaps.select(
        first_missing.alias("first_missing"),
        (number - 1).alias("last_missing"),
        try_subtract(number, first_missing).alias("missing_documents"),
    )


def find_duplicate_orders(orders: DataFrame, within_days: int = 3) -> DataFrame:
    """Find orders placed at most ``within_days`` days after the customer's previous order with the same content.

    An order consists of the valid rows for one document and customer, and takes their earliest date. Its content is
    the set of (material, quantity, price) tuples, so item numbers, line order and duplicate rows are ignored.
    Content is compared by a 128-bit checksum, so an order's lines never have to be collected in one place.
    """
    order_key = ["sales_document", "sold_to_customer"]
    content = ["material_id", "order_quantity", "net_unit_price"]
    earliest_date = F.min("order_date").alias("order_date")
    gross_amount = expr("sum(order_quantity * net_unit_price) AS gross_amount")
    lines = (
        orders.dropna(subset="sold_to_customer")
        .groupBy(*order_key, *content)
        .agg(earliest_date)
    )
    order_summaries = lines.groupBy(*order_key).agg(
        earliest_date, checksum(content).alias("content"), gross_amount
    )
    sort_columns = ["order_date", "sales_document"]
    pairs = with_previous(
        order_summaries,
        ["sold_to_customer", "content"],
        sort_columns,
        struct(*sort_columns),
    )
    days_apart = datediff("order_date", "previous.order_date")
    return pairs.filter(days_apart <= within_days).select(
        *order_key,
        "order_date",
        col("previous.sales_document").alias("earlier_document"),
        days_apart.alias("days_apart"),
        col("content.rows").alias("content_size"),
        "gross_amount",
    )
