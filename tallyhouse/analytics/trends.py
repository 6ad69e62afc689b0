"""Revenue time series. All windows run over daily or monthly aggregates, so the date range bounds partition size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    lag,
    lead,
    least,
    try_divide,
    when,
    year,
)

from tallyhouse.functions.calendar import month_start
from tallyhouse.operators.series import fill_gaps

_ACTIVE_WINDOW_DAYS = 28


def monthly_category_revenue(lines: DataFrame) -> DataFrame:
    """Sum revenue per category and month. Months with no lines are omitted."""
    by_category_month = lines.dropna(subset="product_category").groupBy(
        "product_category", month_start("order_date").alias("month_start")
    )
    return by_category_month.agg(F.sum("amount").alias("revenue"))


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute gap-filled monthly revenue per category, with prior-month, prior-year and year-to-date revenue."""
    monthly_revenue = fill_gaps(
        monthly_category_revenue(lines), ["product_category"], "month_start", "MONTH"
    )
    category_window = Window.partitionBy("product_category").orderBy("month_start")
    ytd_window = Window.partitionBy("product_category", year("month_start")).orderBy(
        "month_start"
    )
    prior_year_revenue = lag("revenue", 12).over(category_window)
    return monthly_revenue.withColumns(
        {
            "prior_month_revenue": lag("revenue").over(category_window),
            "prior_year_revenue": prior_year_revenue,
            "year_ratio": try_divide("revenue", prior_year_revenue),
            "ytd_revenue": F.sum("revenue").over(ytd_window),
        }
    )


def rolling_daily_sales(lines: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue, 7- and 28-day rolling sums and 28-day active customers per organization.

    The distinct count is exact without collecting sets. Each order date opens an active interval that ends at the
    customer's next order date or after 28 days, whichever is first. The count is the running sum of +1/-1 events
    at the interval starts and ends.
    """
    daily_customer_revenue = (
        lines.dropna(subset="sales_organization")
        .groupBy("sales_organization", "sold_to_customer", "order_date")
        .agg(F.sum("amount").alias("revenue"))
    )
    customer_window = Window.partitionBy(
        "sales_organization", "sold_to_customer"
    ).orderBy("order_date")
    active_intervals = daily_customer_revenue.withColumns(
        {
            "ends": least(
                lead("order_date").over(customer_window),
                date_add("order_date", _ACTIVE_WINDOW_DAYS),
            ),
            "counts": col("sold_to_customer").isNotNull().cast("int"),
        }
    )
    events_expr = "stack(2, order_date, revenue, counts, 1, ends, 0D, -counts, 0) AS (full_date, revenue, arrivals, orders)"
    daily_totals = (
        active_intervals.selectExpr("sales_organization", events_expr)
        .groupBy("sales_organization", "full_date")
        .agg(*(F.sum(name).alias(name) for name in ("revenue", "arrivals", "orders")))
    )
    organization_window = Window.partitionBy("sales_organization")
    date_window = organization_window.orderBy("full_date")

    def sum_rolling_revenue(window_days: int) -> Column:
        return F.sum("revenue").over(
            date_window.rowsBetween(1 - window_days, Window.currentRow)
        )

    series = fill_gaps(
        daily_totals, ["sales_organization"], "full_date", "DAY"
    ).withColumns(
        {
            "revenue_7d": sum_rolling_revenue(7),
            "revenue_28d": sum_rolling_revenue(_ACTIVE_WINDOW_DAYS),
            "customers_28d": F.sum("arrivals").over(date_window),
            "last_order_date": F.max(when(col("orders") > 0, col("full_date"))).over(
                organization_window
            ),
        }
    )
    return series.filter("full_date <= last_order_date").drop(
        "arrivals", "orders", "last_order_date"
    )
