"""Number formatting for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_number, isnan, when


def format_display_number(value: Column, decimals: int) -> Column:
    """Format a double like ``1,234.50`` regardless of locale, rounding from its exact value. Null becomes ``nan``.

    ``format_number`` prints only the digits needed to identify a double, which can lose cent precision from one
    trillion upward. Such values are first rebuilt as exact decimals from their integer and fractional parts.
    """
    exact_value = value.try_cast("bigint").cast("decimal(19,0)") + (value % 1).try_cast(
        "decimal(16,15)"
    )
    is_large = (F.abs(value) >= 1e12) & exact_value.isNotNull()
    formatted = when(is_large, format_number(exact_value, decimals)).otherwise(
        format_number(value, decimals)
    )
    return when(value.isNull() | isnan(value), "nan").otherwise(formatted)
