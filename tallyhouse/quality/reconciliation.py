"""Load reconciliation and rejected-row quarantine for the order extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, struct

from tallyhouse.functions.measures import total
from tallyhouse.operators.cleaning import filter_parsed
from tallyhouse.operators.joins import join_on
from tallyhouse.plans.lines import (
    COMPLETENESS_RULES,
    MASTERS,
    RANGE_RULES,
    clean_lines,
    rejection_reason,
    typed_values,
    with_raw_ids,
)
from tallyhouse.schemas import LINE_KEY
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.store import publish_table

QUARANTINE_TABLE = "rejected_lines"


def rejected_lines(orders: DataFrame) -> DataFrame:
    """Return the raw order rows that fail validation, each with its first matching rejection reason."""
    flagged = typed_values(orders.withColumn("delivered", struct("*"))).withColumn(
        "reason", rejection_reason()
    )
    return filter_parsed(flagged, col("reason").isNotNull()).select(
        "delivered.*", "reason"
    )


def quarantine(orders: DataFrame, folder: str) -> DataFrame:
    """Write the rejected rows to a quarantine table for correction and return the table."""
    return publish_table(rejected_lines(orders), folder, QUARANTINE_TABLE)


def _orders_with_join_counts(extracts: Extracts) -> DataFrame:
    """Return each order row's rejection ``reason`` and its join fan-out as ``joined``."""
    tables = extracts.by_name()
    key_counts = [
        with_raw_ids(tables[master.table], [master]).groupBy(master.raw_id).count()
        for master in MASTERS
    ]
    key_counts.append(extracts.fulfillment.groupBy(*LINE_KEY).count())
    orders = typed_values(with_raw_ids(extracts.orders)).withColumns(
        {"reason": rejection_reason(), "joined": lit(1)}
    )
    for counts in key_counts:
        # A left join with zero or one match does not fan out, so only duplicate keys need to be joined.
        joined = join_on(
            orders, counts.filter("count > 1"), counts.columns[:-1], "left"
        )
        orders = joined.withColumn(
            "joined", col("joined") * coalesce("count", lit(1))
        ).drop("count")
    return orders.select("reason", "joined")


def load_reconciliation(extracts: Extracts) -> DataFrame:
    """Return one row that splits the joined row count into incomplete, out-of-range, duplicate and clean rows.

    Also includes the line count and revenue that reports exclude by default due to a null category, segment or channel.
    The joined row count is derived from key counts, so duplicate keys cannot cause a join explosion.
    """
    has_null_attribute = (
        isnull("product_category")
        | isnull("customer_segment")
        | isnull("distribution_channel")
    )
    lines = clean_lines(extracts).select(
        has_null_attribute.alias("is_hidden"), "amount"
    )
    reason = col("reason")
    is_hidden = col("is_hidden")
    return (
        _orders_with_join_counts(extracts)
        .unionByName(lines, allowMissingColumns=True)
        .agg(
            count("joined").alias("order_rows"),
            total("joined").alias("joined_rows"),
            total("joined", reason.isin(*COMPLETENESS_RULES)).alias("incomplete_rows"),
            total("joined", reason.isin(*RANGE_RULES)).alias("out_of_range_rows"),
            (total("joined", reason.isNull()) - count(is_hidden)).alias(
                "duplicate_rows"
            ),
            count(is_hidden).alias("clean_rows"),
            count_if(is_hidden).alias("hidden_rows"),
            total("amount").alias("revenue"),
            total("amount", is_hidden).alias("hidden_revenue"),
        )
    )
