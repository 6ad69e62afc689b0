"""Filter options and detail listing pagination for report pages backed by a stored star schema."""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    min_by,
    unix_date,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.key_ranges import RANGE_COLUMN, KeyRanges, join_in_ranges
from tallyhouse.plans.star import load_star
from tallyhouse.plans.view import sales_view
from tallyhouse.reports.detail import detail_records
from tallyhouse.reports.requests import match_requests
from tallyhouse.reports.selection import FILTER_COLUMNS, Selection, filter_options
from tallyhouse.schemas import FACT_LINE_KEY
from tallyhouse.sources.scratch import COMPRESSION, materialize

PAGE_SIZE = 200

_SORT_COLUMNS = ["full_date", *FACT_LINE_KEY]


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("line_count", "revenue")]


def load_filter_options(spark: SparkSession, star_folder: str) -> DataFrame:
    """Return the available values of each filter for the star schema in ``star_folder``."""
    return filter_options(sales_view(load_star(spark, star_folder)))


def get_listing_page(
    spark: SparkSession,
    star_folder: str,
    selection: Selection,
    first_row_no: int,
    last_row_no: int,
) -> DataFrame:
    """Return the selected lines within an inclusive ``row_no`` range, sorted by ``row_no``.

    Lines are counted per day first, so only the days that overlap the range are fully read and sorted.
    """
    lines = selection.apply(sales_view(load_star(spark, star_folder)))
    daily_counts = lines.groupBy("full_date").agg(
        count("*").alias("lines"), collect_set("date_key").alias("date_keys")
    )
    daily_counts = daily_counts.orderBy("full_date").collect()
    offsets = accumulate((day.lines for day in daily_counts), initial=0)
    page_days = {
        offset: day
        for offset, day in zip(offsets, daily_counts)
        if first_row_no - day.lines <= offset < last_row_no
    }
    date_keys = [key for day in page_days.values() for key in day.date_keys]
    listing = detail_records(lines.filter(col("date_key").isin(date_keys)))
    listing = listing.withColumn("row_no", col("row_no") + min(page_days, default=0))
    return listing.filter(col("row_no").between(first_row_no, last_row_no)).orderBy(
        "row_no"
    )


def _numbered_lines(view: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the date, line key, line count and revenue for each ``row_no`` in each request's listing."""
    lines = view.select(
        *_SORT_COLUMNS,
        *FILTER_COLUMNS,
        lit(1).alias("line_count"),
        col("amount").alias("revenue"),
    )
    lines = materialize(lines, compression=COMPRESSION).withColumn(
        "day", unix_date("full_date")
    )
    cells = match_requests(lines.groupBy(*FILTER_COLUMNS).count(), requests)
    cells = materialize(
        cells.groupBy(*FILTER_COLUMNS, "count").agg(
            collect_list("request_id").alias("requests")
        )
    )
    (avg_fanout,) = cells.selectExpr("sum(count * size(requests)) / sum(count)").first()
    cells = cells.drop("count")
    request_id = explode("requests")

    ranges = KeyRanges(lines, ["day", *FACT_LINE_KEY], growth=ceil(avg_fanout or 1))
    if ranges.has_hot_keys:
        lines = lines.groupBy("day", *_SORT_COLUMNS, *FILTER_COLUMNS).agg(
            *_sum_aggregates()
        )
    bucketed = ranges.dealt(lines)
    range_counts = materialize(
        bucketed.groupBy(*FILTER_COLUMNS, RANGE_COLUMN).agg(
            F.sum("line_count").alias("line_count")
        )
    )

    def count_preceding(partition_by: list[str], order_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("line_count").over(window) - col("line_count")

    group_keys = ["request_id", RANGE_COLUMN]
    range_starts = join_on(range_counts, cells, FILTER_COLUMNS).withColumn(
        "request_id", request_id
    )
    range_starts = range_starts.groupBy(*group_keys).agg(
        F.sum("line_count").alias("line_count")
    )
    range_starts = ranges.gathered(
        range_starts.select(
            *group_keys,
            (count_preceding(["request_id"], [RANGE_COLUMN]) + 1).alias("start"),
        )
    )
    selected = ranges.look_up(
        ranges.gathered(bucketed), range_counts, cells, FILTER_COLUMNS
    ).withColumn("request_id", request_id)
    entries = (
        selected.groupBy(*group_keys, *_SORT_COLUMNS)
        .agg(*_sum_aggregates())
        .withColumn("earlier", count_preceding(group_keys, _SORT_COLUMNS))
    )
    joined = join_in_ranges(
        entries, range_starts.hint("shuffle_hash"), ["request_id"], "inner"
    )
    return joined.withColumn("row_no", col("start") + col("earlier"))


def build_page_index(
    view: DataFrame, requests: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``row_no`` range, first line, line count and revenue of every page in each saved request's listing.

    Lines with the same ``row_no`` fall on the same page. All listings use the same sort order, so lines are
    range-partitioned in a single shuffle and only then exploded into one row per matching request.
    """
    numbered = _numbered_lines(view, requests)
    first_line_cols = dict(
        zip(("first_order_date", "first_sales_id", "first_item"), _SORT_COLUMNS)
    )
    return numbered.groupBy(
        "request_id", expr(f"(row_no - 1) DIV {page_size} + 1 AS page_no")
    ).agg(
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        *(
            min_by(column, "row_no").alias(name)
            for name, column in first_line_cols.items()
        ),
        *_sum_aggregates(),
    )
