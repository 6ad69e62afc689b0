"""The legacy key lookup, retained for reconciliation during a migration.

It looks up dimension keys by customer id and material id alone. A customer has one dimension row per sales
organization and channel, so the join fans out each line across those rows and overstates every total.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    month,
    try_divide,
    year,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.key_ranges import look_up_all
from tallyhouse.plans.dimensions import (
    CUSTOMER,
    KEYED_DIMENSIONS,
    PRODUCT,
    Members,
    build_dimensions,
    find_members,
)
from tallyhouse.plans.fact import as_fact
from tallyhouse.plans.lines import LineLayout, clean_lines
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources.extracts import Extracts


def build_fanout_fact(
    lines: DataFrame,
    dimensions: Mapping[str, DataFrame],
    layout: LineLayout | None = None,
) -> DataFrame:
    """Build the legacy fact table, with one row per line and pair of customer and product rows matching its ids.

    Lines cleaned with a ``layout`` fan out within their partitions, which spreads a skewed customer across all tasks.
    """
    look_up = layout.look_up if layout else partial(join_on, how="left")
    # Join customers last: they cause the largest fan-out, so the expanded rows are never shuffled.
    for dimension in (PRODUCT, CUSTOMER):
        key_lookup = dimensions[dimension.table].select(
            dimension.master.id, dimension.key
        )
        lines = look_up(lines, key_lookup, [dimension.master.id])
    return as_fact(lines)


def legacy_star(extracts: Extracts) -> StarSchema:
    """Build the star schema with the legacy fact table, so that reports reproduce their legacy figures."""
    dimensions = build_dimensions(find_members(extracts))
    layout = LineLayout(extracts)
    return StarSchema(
        **dimensions,
        fact_sales=build_fanout_fact(clean_lines(extracts, layout), dimensions, layout),
    )


def with_legacy_fanout_count(lines: DataFrame, members: Members) -> DataFrame:
    """Add ``copies``, the number of rows that the legacy lookup against ``members`` would produce for each line."""
    lines = lines.withColumn("copies", lit(1))
    for dimension in KEYED_DIMENSIONS:
        dim_rows = members[dimension.table].select(*dimension.attributes).distinct()
        joined = join_on(
            lines,
            dim_rows.groupBy(dimension.master.id).count(),
            [dimension.master.id],
            "left",
        )
        lines = joined.withColumn(
            "copies", col("copies") * coalesce("count", lit(0))
        ).drop("count")
    return lines


def build_legacy_lines(lines: DataFrame, members: Members) -> DataFrame:
    """Join lines to the master attributes of every dimension row matching their ids, as the legacy fact does.

    Only attributes already present in ``lines`` are looked up. Matches with identical values are collapsed into one
    row and counted in ``copies``. The input is shuffled once, by ``sales_id``, but scanned several times, so it
    should be materialized.
    """
    lookups = {}
    for dimension in KEYED_DIMENSIONS:
        id_column = dimension.master.id
        attributes = [
            name for name in dimension.master.attributes if name in lines.columns
        ]
        dim_rows = members[dimension.table].select(*dimension.attributes).distinct()
        lookups[id_column] = dim_rows.groupBy(id_column, *attributes).agg(
            count("*").alias(f"_rows_of_{id_column}")
        )
        lines = lines.drop(*attributes)
    count_columns = [f"_rows_of_{id_column}" for id_column in lookups]
    matched = look_up_all(lines, ["sales_id"], lookups).dropna(subset=count_columns)
    return matched.withColumn("copies", expr(" * ".join(count_columns))).drop(
        *count_columns
    )


def fanout_overstatement(lines: DataFrame, members: Members) -> DataFrame:
    """Compare actual and legacy row counts and revenue by month, without materializing the fan-out."""
    weighted = with_legacy_fanout_count(lines, members)
    monthly_totals = weighted.groupBy(
        year("order_date").alias("year"), month("order_date").alias("month")
    ).agg(
        count("*").alias("line_count"),
        F.sum("amount").alias("revenue"),
        F.sum("copies").alias("fanout_rows"),
        F.sum(col("amount") * col("copies")).alias("fanout_revenue"),
    )
    return monthly_totals.withColumn(
        "overstatement", try_divide("fanout_revenue", "revenue")
    )
