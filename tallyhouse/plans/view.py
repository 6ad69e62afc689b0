"""The denormalized reporting view: one row per sales line with its customer, product and calendar attributes."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyhouse.functions.calendar import calendar_attributes
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.key_ranges import look_up_all
from tallyhouse.plans.star import DIMENSION_KEYS, StarSchema
from tallyhouse.schemas import BUSINESS_NAMES, FACT_LINE_KEY, SALES_AREA


def sales_view(
    star: StarSchema,
    required_columns: Collection[str] | None = None,
    whole: bool = False,
) -> DataFrame:
    """Left-join the fact table to its dimensions. Unmatched fact rows get null attributes.

    Sales organization and channel come from the fact table; the customer dimension's columns get a ``_customer``
    suffix. Spark cannot eliminate unused joins because it does not know that the keys are unique, so pass
    ``required_columns`` to skip them.

    Set ``whole`` when reading the entire stored fact table to shuffle it once instead of once per dimension. This
    scans all its keys several times, with no pushdown of later filters, and shuffles all its columns.
    """
    renames = {column: f"{column}_customer" for column in SALES_AREA}
    dimensions = {}
    for name, key in DIMENSION_KEYS.items():
        dim = star.by_name()[name].withColumnsRenamed(renames)
        if required_columns is None or any(
            column in required_columns for column in dim.columns if column != key
        ):
            dimensions[key] = dim
    view = star.fact_sales
    if whole:
        return look_up_all(view, FACT_LINE_KEY, dimensions, whole)
    for key, dim in dimensions.items():
        view = join_on(view, dim, [key], "left")
    return view


def register_views(star: StarSchema) -> None:
    """Register the four tables and ``sales_view`` as temporary views for ``spark.sql``."""
    for name, table in (star.by_name() | {"sales_view": sales_view(star)}).items():
        table.createOrReplaceTempView(name)


def to_sales_view(lines: DataFrame) -> DataFrame:
    """Map clean lines to the ``sales_view`` column names, to report on extracts without building a star schema."""
    renamed = lines.withColumnsRenamed(BUSINESS_NAMES | {"order_date": "full_date"})
    return renamed.withColumns(calendar_attributes("full_date"))
