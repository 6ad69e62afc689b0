"""Column profiling for the extracts. Each extract is scanned once, with partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions import parsing
from tallyhouse.functions.measures import total
from tallyhouse.plans.lines import MASTERS, typed_values
from tallyhouse.schemas import DATE_COLUMNS, EXTRACTS, NUMBER_COLUMNS
from tallyhouse.sources.extracts import Extracts

_COLUMN_KEY = ["extract_name", "column_name"]


def _value_counts(
    extracts: Extracts, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the ``rows`` for each distinct ``value``, cast to string, in each of the given columns."""

    def count_values(name: str, table: DataFrame) -> DataFrame:
        string_values = array(*(col(column).cast("string") for column in columns[name]))
        counts = table.select(posexplode(string_values)).groupBy("pos", "col").count()
        return counts.select(
            lit(name), lit(list(columns[name]))[col("pos")], "col", "count"
        )

    return reduce(
        DataFrame.union, starmap(count_values, extracts.by_name().items())
    ).toDF(*_COLUMN_KEY, "value", "rows")


def _fill_missing_column_stats(
    statistics: DataFrame, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add zero-filled statistics for the columns of empty extracts."""
    values_sql = ", ".join(
        f"('{name}', '{column}')" for name in columns for column in columns[name]
    )
    expected = statistics.sparkSession.sql(
        f"VALUES {values_sql} AS expected({', '.join(_COLUMN_KEY)})"
    )
    return expected.join(statistics, _COLUMN_KEY, "left").fillna(0)


def column_totals(extracts: Extracts) -> DataFrame:
    """Count rows, nulls, distinct values and characters per column, to verify that a transfer lost no data."""
    columns = {name: list(schema) for name, schema in EXTRACTS.items()}
    totals = (
        _value_counts(extracts, columns)
        .groupBy(*_COLUMN_KEY)
        .agg(
            total("rows").alias("row_count"),
            total("rows", isnull("value")).alias("missing_count"),
            count("value").alias("distinct_count"),
            total(col("rows") * length("value")).alias("total_chars"),
        )
    )
    return _fill_missing_column_stats(totals, columns)


def profile_extracts(extracts: Extracts) -> DataFrame:
    """Profile each string column for missing, padded, unparseable, distinct and most frequent values.

    Each distinct raw value is cleaned once, regardless of how many rows contain it.
    """
    columns = {
        name: [column for column in schema if schema[column] == "string"]
        for name, schema in EXTRACTS.items()
    }
    cleaned_counts = (
        _value_counts(extracts, columns)
        .withColumn("trimmed", expr(parsing.trimmed("value")))
        .groupBy(*_COLUMN_KEY, expr(parsing.unless_missing("trimmed")).alias("text"))
        .agg(
            F.sum("rows").alias("rows"),
            total("rows", col("trimmed") != col("value")).alias("padded"),
        )
    )
    column_name = col("column_name")
    is_present = col("text").isNotNull()
    is_invalid_date = (
        column_name.isin(*DATE_COLUMNS) & expr(parsing.as_date("text")).isNull()
    )
    is_invalid_number = (
        column_name.isin(*NUMBER_COLUMNS) & expr(parsing.as_number("text")).isNull()
    )
    most_frequent = F.min(when(is_present, struct(-col("rows"), "text")))
    profile = cleaned_counts.groupBy(*_COLUMN_KEY).agg(
        total("rows").alias("row_count"),
        total("rows", ~is_present).alias("missing_count"),
        total("padded").alias("padded_count"),
        total("rows", is_present & (is_invalid_date | is_invalid_number)).alias(
            "unreadable_count"
        ),
        count("text").alias("distinct_count"),
        most_frequent["text"].alias("top_value"),
        F.max(when(is_present, col("rows"))).alias("top_count"),
    )
    return _fill_missing_column_stats(profile, columns)


def find_heavy_hitters(
    orders: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find customer and material ids that occur in at least ``share`` of all order rows, with approximate counts.

    No id below ``share - tolerance`` is reported, and the count error is less than ``tolerance`` times the total
    row count. Each task emits only one frequent-items sketch per column, regardless of id cardinality.
    """
    id_columns = [master.id for master in MASTERS]
    # This many counters bounds the sketch error to a third of the tolerance. Reserve one extra top-k slot for null.
    counters = round(8 / tolerance)
    k = int(1 / (share - tolerance)) + 1
    sketches = (
        expr(f"approx_top_k({column}, {k}, {max(counters, k)})").alias(column)
        for column in id_columns
    )
    summary = typed_values(orders.select(*id_columns)).agg(
        count("*").alias("total_rows"), *sketches
    )
    return (
        summary.unpivot("total_rows", id_columns, "field_name", "items")
        .select(
            "field_name", inline("items").alias("id_value", "approx_rows"), "total_rows"
        )
        .filter(
            col("id_value").isNotNull()
            & (col("approx_rows") >= (share - tolerance / 2) * col("total_rows"))
        )
    )
