"""Line-level sales detail listing and CSV export."""

from pyspark.sql import DataFrame

from tallyhouse.operators.ordering import rank_rows, sort_balanced
from tallyhouse.reports.selection import Selection
from tallyhouse.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_LINE_KEY,
    FACT_SALES,
)
from tallyhouse.sources.csv_files import read_back, write_csv_tables

# Columns of the listing and the export, in display order.
DETAIL_COLUMNS = (
    "sales_id",
    "sales_document_item",
    "full_date",
    "company_code",
    "sales_organization",
    "distribution_channel",
    "customer_name",
    "customer_segment",
    "customer_country",
    "material_description",
    "product_category",
    "brand",
    "plant",
    "storage_location",
    "payment_terms",
    "incoterms",
    "quantity",
    "gross_amount",
    "discount_amount",
    "amount",
    "profit",
)
EXPORT_NAME = "sales_detail"

_VIEW_TYPES = FACT_SALES | DIM_CUSTOMER | DIM_PRODUCT | DIM_DATE


def detail_records(lines: DataFrame) -> DataFrame:
    """Return all lines with a ``row_no`` for pagination, ascending by date, document and item. Ties share a number.

    The result is unordered; sort it by ``row_no``, or use ``browsing.get_listing_page`` to fetch a range.
    """
    listing = lines.select(*DETAIL_COLUMNS).withColumnRenamed("full_date", "order_date")
    return rank_rows(listing, ["order_date", *FACT_LINE_KEY], "row_no")


def export_detail(
    view: DataFrame, folder: str, selection: Selection = Selection()
) -> DataFrame:
    """Write the selected lines in date order to ``sales_detail.csv`` in ``folder`` and return the exported rows."""
    listing = sort_balanced(
        selection.apply(view).select(*DETAIL_COLUMNS), ["full_date", *FACT_LINE_KEY]
    )
    write_csv_tables({EXPORT_NAME: listing}, folder)
    return read_back(
        view.sparkSession,
        folder,
        EXPORT_NAME,
        {column: _VIEW_TYPES[column] for column in DETAIL_COLUMNS},
    )
