"""Monetary and lead-time measures for order lines, and their aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, try_divide, when

# The extracts have no cost data, so cost is estimated as this fraction of the price before discount.
COST_SHARE = 0.58

# Totals are compared to this many decimal places; further digits depend on floating-point summation order.
COMPARISON_DECIMALS = 6


def money_measures() -> dict[str, Column]:
    """Return expressions for a typed order line's gross amount, discount, revenue (``amount``), cost and profit.

    Only the unit cost is rounded: scaled to cents, rounded half to even, and scaled back, all in doubles. Spark's
    ``round`` and ``bround`` use the decimal representation instead and differ by a cent on prices such as 35.25.
    """
    gross = "(order_quantity * net_unit_price)"
    discount = f"({gross} * discount_pct)"
    revenue = f"({gross} - {discount})"
    unit_cost = f"(rint(net_unit_price * {COST_SHARE}D * 100) / 100)"
    cost = f"(order_quantity * {unit_cost})"
    formulas = {
        "gross_amount": gross,
        "discount_amount": discount,
        "amount": revenue,
        "unit_cost": unit_cost,
        "cost_amount": cost,
        "profit": f"{revenue} - {cost}",
    }
    return {name: expr(formula) for name, formula in formulas.items()}


def shipping_days() -> Column:
    """Return the days from order to requested delivery: 0 if backdated, and null (not 0) without a delivery date."""
    days = datediff("requested_delivery_date", "order_date")
    return when(days < 0, 0).otherwise(days)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over all rows, or only those matching ``condition``. Return 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def margin_pct(
    profit: Column | str = "profit", revenue: Column | str = "revenue"
) -> Column:
    """Return profit as a percentage of revenue, or 0 if revenue is zero or null."""
    return coalesce(try_divide(profit, revenue) * 100, lit(0.0))


def round_for_comparison(amount: Column | str) -> Column:
    """Round a total to remove floating-point noise before ranking or detecting ties."""
    return F.round(amount, COMPARISON_DECIMALS)
