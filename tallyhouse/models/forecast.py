"""Top-down revenue forecast by category and month.

A single category is too noisy for estimating seasonality. Trend and seasonality are therefore estimated from the
monthly total across categories, and the forecast total is allocated by each category's historical share.
"""

import math
from collections.abc import Mapping
from datetime import date
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, inline, lit, struct, year

from tallyhouse.analytics.trends import monthly_category_revenue
from tallyhouse.functions.measures import total
from tallyhouse.sources.scratch import materialize

GROWTH_MONTHS = 120

# Half-life, in months, of the exponential decay weights used to compute each category's share.
_SHARE_HALF_LIFE = 12


def extrapolate(
    history: Mapping[int, float], month: int, growth_months: int = GROWTH_MONTHS
) -> float:
    """Forecast a series keyed by month number by applying the median growth rate to the same month of prior years.

    Medians make the result robust to an outlier month. A calendar month with no history falls back to all months.
    Growth compounds for at most ``growth_months``, so that an isolated old order cannot inflate the forecast.
    """
    log_values = {
        t: math.log(value) for t, value in history.items() if 0 < value < math.inf
    }
    if not log_values:
        return 0.0
    growth = median(
        [
            (log_values[t] - log_values[t - 12]) / 12
            for t in log_values
            if t - 12 in log_values
        ]
        or [0.0]
    )
    reference_months = [t for t in log_values if (month - t) % 12 == 0] or log_values
    return math.exp(
        median(
            log_values[t] + growth * min(month - t, growth_months)
            for t in reference_months
        )
    )


def forecast_monthly_revenue(
    lines: DataFrame, cutoff: date, months: int = 6, growth_months: int = GROWTH_MONTHS
) -> DataFrame:
    """Return forecast, actual and baseline revenue per category and month, starting with the month of ``cutoff``.

    The baseline is the category's mean over the preceding twelve months. For ``growth_months`` see ``extrapolate``.
    """
    month = col("month")
    months_since_cutoff = (
        (year("month_start") - cutoff.year) * 12 + F.month("month_start") - cutoff.month
    )
    monthly = materialize(
        monthly_category_revenue(lines).withColumn("month", months_since_cutoff)
    )
    history = dict(
        monthly.filter(month < 0).groupBy(month).agg(F.sum("revenue")).collect()
    )
    weighted_total = sum(
        revenue * 2 ** (t / _SHARE_HALF_LIFE) for t, revenue in history.items()
    )
    weighted_revenue = total(
        col("revenue") * F.pow(2, month / _SHARE_HALF_LIFE), month < 0
    )
    share = weighted_revenue / weighted_total if weighted_total else lit(0.0)

    forecasts = (
        struct(
            add_months(lit(cutoff.replace(day=1)), horizon).alias("month_start"),
            total("revenue", month == horizon).alias("actual_revenue"),
            (total("revenue", month.between(-12, -1)) / 12).alias("baseline_revenue"),
            (share * extrapolate(history, horizon, growth_months)).alias(
                "forecast_revenue"
            ),
        )
        for horizon in range(months)
    )
    categories = monthly.groupBy("product_category").agg(
        F.min(month).alias("first"), array(*forecasts).alias("outlook")
    )
    return categories.filter("first < 0").select("product_category", inline("outlook"))
