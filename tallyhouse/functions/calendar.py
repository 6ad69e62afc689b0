"""Calendar attributes that do not depend on the session's time zone or locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    element_at,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    quarter,
    split,
    substring,
    trunc,
    weekday,
    weekofyear,
    year,
)

_MONTH_NAMES = "January February March April May June July August September October November December"
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def _lookup_name(names: str, index: Column) -> Column:
    # Avoid date_format: it casts to a timestamp in the session time zone, and some zones have skipped a whole day.
    return element_at(split(lit(names), " "), index)


def date_key(date_column: str) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return expr(
        f"year({date_column}) * 10000 + month({date_column}) * 100 + day({date_column})"
    )


def calendar_attributes(date_column: str) -> dict[str, Column]:
    """Return the date dimension attributes. The week follows ISO 8601, while the year is the calendar year."""
    return {
        "year": year(date_column),
        "quarter": quarter(date_column),
        "month": month(date_column),
        "month_name": _lookup_name(_MONTH_NAMES, month(date_column)),
        "day": dayofmonth(date_column),
        "day_name": _lookup_name(_DAY_NAMES, weekday(date_column) + 1),
        "week_of_year": weekofyear(date_column),
    }


def period_label() -> Column:
    """Build a label such as ``Jan 2023`` from the ``month_name`` and ``year`` columns."""
    return concat(substring("month_name", 1, 3), lit(" "), col("year").cast("string"))


def month_start(date_column: str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def day_of(timestamp_column: str) -> Column:
    """Return the date of a ``timestamp_ntz`` column."""
    return col(timestamp_column).cast("date")


def hour_start(timestamp_column: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour. ``date_trunc`` would shift times that fall in a DST gap."""
    day = day_of(timestamp_column)
    return make_timestamp_ntz(
        year(day), month(day), dayofmonth(day), hour(timestamp_column), lit(0), lit(0)
    )
