"""Report parameters: four filters, a metric, a dimension and a top-N limit."""

from collections.abc import Sequence
from enum import Enum
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

# User-facing labels mapped to their sales view columns.
METRICS = {
    "Revenue": "amount",
    "Profit": "profit",
    "Quantity": "quantity",
    "Discount Amount": "discount_amount",
}
DIMENSIONS = {
    "Product Category": "product_category",
    "Brand": "brand",
    "Material": "material_description",
    "Country": "customer_country",
    "City": "customer_city",
    "Customer Segment": "customer_segment",
    "Distribution Channel": "distribution_channel",
    "Sales Organization": "sales_organization",
    "Payment Terms": "payment_terms",
}
DEFAULT_METRIC = "Revenue"
DEFAULT_DIMENSION = "Product Category"
MIN_TOP_N, DEFAULT_TOP_N, MAX_TOP_N = 5, 10, 20

FILTER_COLUMNS = (
    "year",
    "product_category",
    "customer_segment",
    "distribution_channel",
)


class FilterChoice(Enum):
    """``ALL_OPTIONS`` selects every value returned by ``filter_options``, which excludes null."""

    ALL_OPTIONS = "all options"


class Selection(NamedTuple):
    """The four report filters.

    Each filter defaults to all of its options, which excludes lines with a null in that column. An empty list
    disables the filter, so those lines are included too.
    """

    years: Sequence[int] | FilterChoice = FilterChoice.ALL_OPTIONS
    categories: Sequence[str] | FilterChoice = FilterChoice.ALL_OPTIONS
    segments: Sequence[str] | FilterChoice = FilterChoice.ALL_OPTIONS
    channels: Sequence[str] | FilterChoice = FilterChoice.ALL_OPTIONS

    def apply(self, view: DataFrame) -> DataFrame:
        """Return the rows of the sales view that match all four filters."""
        for column, selected_values in zip(FILTER_COLUMNS, self):
            if selected_values is FilterChoice.ALL_OPTIONS:
                view = view.filter(col(column).isNotNull())
            elif selected_values:
                view = view.filter(col(column).isin(*selected_values))
        return self.in_years(view)

    def in_years(self, lines: DataFrame) -> DataFrame:
        """Filter by year on the fact table's ``date_key``, so predicate pushdown skips the files of other years."""
        if self.years and self.years is not FilterChoice.ALL_OPTIONS:
            year_starts = (lit(year) * 10000 for year in self.years)
            lines = lines.filter(
                reduce(
                    or_,
                    (
                        col("date_key").between(start, start + 9999)
                        for start in year_starts
                    ),
                )
            )
        return lines


def filter_options(view: DataFrame) -> DataFrame:
    """Return each filter's available values, numbered in ascending order: years numerically, strings by code point."""
    combinations = (
        view.select(*FILTER_COLUMNS)
        .distinct()
        .withColumn("year", col("year").cast("string"))
    )
    options = (
        combinations.unpivot([], list(FILTER_COLUMNS), "field_name", "option_value")
        .dropna()
        .distinct()
    )
    numeric_year = when(
        col("field_name") == "year", col("option_value").try_cast("int")
    )
    window = Window.partitionBy("field_name").orderBy(numeric_year, "option_value")
    return options.withColumn("row_no", row_number().over(window))
