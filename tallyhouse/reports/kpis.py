"""Calculation and formatting of the six sales KPIs."""

import math
import sys
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_distinct, format_number, lit, when

from tallyhouse.functions.display import format_display_number
from tallyhouse.functions.measures import COMPARISON_DECIMALS, margin_pct, total
from tallyhouse.plans.dimensions import Members
from tallyhouse.plans.legacy import with_legacy_fanout_count
from tallyhouse.sources.scratch import materialize

# Maps each monetary KPI to the column it sums.
MONEY_KPIS = {
    "revenue": "amount",
    "profit": "profit",
    "discount_amount": "discount_amount",
}
KPIS = (*MONEY_KPIS, "document_count", "margin_pct", "avg_shipping_days")

_MAX_DOUBLE = sys.float_info.max


def kpi_overview(lines: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return one row with revenue, profit, discounts, distinct document count, margin and average shipping days.

    Each line counts ``weight`` times. For empty input, the average is null and the other KPIs are 0.
    """
    total_days, dated_line_count = lead_time_sums(weight).values()
    kpis = lines.agg(
        *(
            total(col(column) * weight).alias(name)
            for name, column in MONEY_KPIS.items()
        ),
        count_distinct("sales_id").alias("document_count"),
        (total_days / dated_line_count).alias("avg_shipping_days"),
    )
    return kpis.withColumn("margin_pct", margin_pct()).select(*KPIS)


def lead_time_sums(weight: Column | int = 1) -> dict[str, Column]:
    """Return the numerator and denominator of average shipping days. Unlike an average, both are additive."""
    shipping_days = col("shipping_days")
    return {
        "days": F.sum(shipping_days * weight),
        "dated_lines": F.sum(when(shipping_days.isNotNull(), weight)),
    }


def _exact_totals(lines: DataFrame) -> dict[str, float]:
    """Sum each monetary column exactly, with values rounded to six decimals, and return the nearest doubles.

    No decimal type covers the full double range, so values are bucketed by binary magnitude and scaled down before
    summing. This yields at most a thousand partial sums per column, which are added as fractions on the driver.
    """
    unpivoted = lines.unpivot([], list(MONEY_KPIS.values()), "name", "value").dropna()
    shift_expr = "if(abs(value) < double('Infinity'), int(log2(greatest(abs(value) / power(2, 56), 1))), NULL) AS shift"
    # Doubles of magnitude 2**52 or more are integers, and casting them to decimal would lose their last digits.
    scaled_expr = (
        f"if(abs(value) < power(2, 52), try_cast(value AS decimal(25,{COMPARISON_DECIMALS})), "
        "try_cast(value / power(2, shift) AS bigint))"
    )
    partial_sums = (
        unpivoted.selectExpr("*", shift_expr)
        .groupBy("name", "shift")
        .agg(F.sum(F.expr(scaled_expr)), F.sum("value"))
    )
    totals: dict[str, Fraction | float] = dict.fromkeys(MONEY_KPIS.values(), Fraction())
    for name, shift, scaled_sum, float_sum in partial_sums.collect():
        totals[name] += float_sum if shift is None else Fraction(scaled_sum) * 2**shift
    overflows = {
        name: math.inf * (1 if value > 0 else -1)
        for name, value in totals.items()
        if abs(value) > _MAX_DOUBLE
    }
    return {name: float(value) for name, value in (totals | overflows).items()}


def formatted_kpis(lines: DataFrame) -> DataFrame:
    """Format the KPIs as labelled display strings that are deterministic across runs."""
    format_exprs = {
        "Revenue": format_display_number(col("revenue"), 2),
        "Profit": format_display_number(col("profit"), 2),
        "Margin %": concat(format_display_number(col("margin_pct"), 1), lit("%")),
        "Count": format_number("document_count", 0),
        "Discount Amount": format_display_number(col("discount_amount"), 2),
        "Avg Shipping Days": format_display_number(col("avg_shipping_days"), 1),
    }
    lines = materialize(lines.select("sales_id", "shipping_days", *MONEY_KPIS.values()))
    totals = _exact_totals(lines)
    kpis = kpi_overview(lines).withColumns(
        {name: lit(totals[column]) for name, column in MONEY_KPIS.items()}
    )
    formatted = kpis.withColumn("margin_pct", margin_pct()).select(
        *(expr.alias(label) for label, expr in format_exprs.items())
    )
    return formatted.unpivot([], list(format_exprs), "kpi_label", "kpi_text")


def legacy_kpi_comparison(lines: DataFrame, members: Members) -> DataFrame:
    """Compare current and legacy KPIs under the default selection, with one row per ``basis``.

    In the legacy fact table, a line fans out to every pair of a matching customer row with a non-null segment and a
    matching product row with a non-null category. The fan-out is applied as a weight rather than materialized.
    """
    filtered_members = {
        "dim_customer": members["dim_customer"].dropna(subset="customer_segment"),
        "dim_product": members["dim_product"].dropna(subset="product_category"),
    }
    is_selected = "customer_segment IS NOT NULL AND product_category IS NOT NULL"
    weighted = (
        with_legacy_fanout_count(
            lines.dropna(subset="distribution_channel"), filtered_members
        )
        .selectExpr(
            "*",
            f"stack(2, 'current', bigint({is_selected}), 'legacy', copies) AS (basis, weight)",
        )
        .filter("weight > 0")
    )
    weight = col("weight")
    kpis = weighted.groupBy("basis").agg(
        *(
            F.sum(weight * col(column)).alias(name)
            for name, column in MONEY_KPIS.items()
        ),
        count_distinct("sales_id").alias("document_count"),
        F.expr(
            "sum(weight * shipping_days) / sum(weight) FILTER (WHERE shipping_days >= 0) AS avg_shipping_days"
        ),
    )
    return kpis.withColumn("margin_pct", margin_pct()).select("basis", *KPIS)
