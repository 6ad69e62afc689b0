"""Pricing and discount analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
    year,
)

from tallyhouse.functions.measures import round_for_comparison, margin_pct, total
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.percentiles import compute_lower_medians
from tallyhouse.sources.scratch import materialize

# Inclusive upper bounds; each discount is assigned to the first matching band.
_DISCOUNT_BANDS = {
    "none": 0.0,
    "up_to_5": 0.05,
    "up_to_10": 0.1,
    "up_to_20": 0.2,
    "over_20": 1.0,
}


def margin_by_discount(lines: DataFrame) -> DataFrame:
    """Compute line counts, loss-making line counts, totals and margin per customer segment and discount band."""
    band = coalesce(
        *(
            when(col("discount_pct") <= limit, name)
            for name, limit in _DISCOUNT_BANDS.items()
        )
    )
    # Check the sign first to short-circuit the expensive rounding for profitable lines.
    is_loss = (col("profit") < 0) & (round_for_comparison("profit") < 0)
    band_totals = (
        lines.dropna(subset="customer_segment")
        .groupBy("customer_segment", band.alias("discount_band"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_loss).alias("loss_lines"),
            F.sum("gross_amount").alias("gross_amount"),
            F.sum("discount_amount").alias("discount_amount"),
            F.sum("amount").alias("revenue"),
            F.sum("profit").alias("profit"),
        )
    )
    return band_totals.withColumn("margin_pct", margin_pct())


def price_volume_bridge(lines: DataFrame) -> DataFrame:
    """Break down each category's year-over-year revenue change into volume, price, new and lost materials.

    For a material sold in both years, the volume effect is the quantity change times the prior-year average price,
    and the price effect is the average price change times the current-year quantity.
    """
    material_keys = ["product_category", "material_id"]
    yearly_sales = (
        lines.dropna(subset=material_keys)
        .groupBy(*material_keys, year("order_date").alias("sold_in"))
        .agg(
            F.sum("order_quantity").alias("quantity"), F.sum("amount").alias("revenue")
        )
    )
    # Each year is the current year in its own bridge and the prior year in the next.
    is_current_year = col("year") == col("sold_in")
    yoy_sales = (
        yearly_sales.withColumn("year", explode(array("sold_in", col("sold_in") + 1)))
        .groupBy(*material_keys, "year")
        .agg(
            *(
                F.max(when(is_current_year, col(name))).alias(name)
                for name in ("quantity", "revenue")
            ),
            *(
                F.max(when(~is_current_year, col(name))).alias(f"prior_{name}")
                for name in ("quantity", "revenue")
            ),
        )
    )
    quantity = col("quantity")
    prior_quantity = col("prior_quantity")
    price = col("revenue") / quantity
    prior_price = col("prior_revenue") / prior_quantity
    bridges = yoy_sales.groupBy("product_category", "year").agg(
        F.sum("prior_revenue").alias("prior_revenue"),
        F.sum("revenue").alias("revenue"),
        total((quantity - prior_quantity) * prior_price).alias("volume_effect"),
        total((price - prior_price) * quantity).alias("price_effect"),
        total("revenue", prior_quantity.isNull()).alias("new_revenue"),
        total("prior_revenue", quantity.isNull()).alias("lost_revenue"),
    )
    return bridges.dropna(subset=["prior_revenue", "revenue"])


def price_outliers(
    lines: DataFrame, factor: float = 4.0, min_lines: int = 5
) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below the exact median for their material and year.

    Free goods are excluded, as are materials with fewer than ``min_lines`` lines in the year.
    """
    output_columns = [
        "sales_document",
        "sales_document_item",
        "material_id",
        "order_date",
        "net_unit_price",
    ]
    price = col("net_unit_price")
    median = col("median")
    group_keys = ["material_id", "year"]
    priced_lines = materialize(
        lines.select(*output_columns).filter(price > 0).dropna()
    ).withColumn("year", year("order_date"))
    median_prices = materialize(
        compute_lower_medians(priced_lines, group_keys, "net_unit_price").filter(
            col("size") >= min_lines
        )
    )
    outliers = join_on(priced_lines, median_prices, group_keys).filter(
        (price > median * factor) | (price < median / factor)
    )
    return outliers.select(
        *output_columns,
        median.alias("median_price"),
        (price / median).alias("price_ratio"),
        col("size").alias("group_lines"),
    )


def discount_response(lines: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on discount per category and segment, excluding free goods.

    Regression results are null for groups with fewer than ``min_lines`` lines or only one distinct discount.
    """
    group_keys = ["product_category", "customer_segment"]
    log_quantity = ln("order_quantity")
    discount = col("discount_pct")
    can_fit = (count("*") >= min_lines) & (F.min(discount) < F.max(discount))
    quantity_varies = F.min("order_quantity") < F.max("order_quantity")
    return (
        lines.dropna(subset=group_keys)
        .filter(discount < 1)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("line_count"),
            when(can_fit, regr_intercept(log_quantity, discount)).alias("intercept"),
            when(can_fit & quantity_varies, regr_slope(log_quantity, discount))
            .when(can_fit, 0.0)
            .alias("slope"),
            when(can_fit & quantity_varies, regr_r2(log_quantity, discount)).alias(
                "r_squared"
            ),
        )
    )
