"""Streaming jobs that consume order rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.calendar import period_label
from tallyhouse.functions.measures import shipping_days
from tallyhouse.operators.joins import KeyPrefilter, join_on, build_key_prefilter
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.plans.lines import (
    clean_lines,
    typed_values,
    valid_orders,
    build_versioned_lines,
)
from tallyhouse.plans.view import to_sales_view
from tallyhouse.reports.kpis import MONEY_KPIS
from tallyhouse.reports.selection import Selection
from tallyhouse.schemas import FULFILLMENT, LINE_KEY, ORDERS
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.io import (
    RESULT_TABLE,
    add_to_totals,
    append_new,
    start_foreach_batch,
)


def _extracts_for_batch(
    extracts: Extracts, orders: DataFrame, prefilter: KeyPrefilter
) -> Extracts:
    return extracts._replace(orders=orders, fulfillment=prefilter(extracts.fulfillment))


def start_clean_lines(
    extracts: Extracts, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct clean line once. ``extracts.orders`` is a stream; the other extracts are static.

    Only rows whose key (document and item) may already exist are deduplicated against the result table. The rest are
    written directly from the range partitions in which they were cleaned.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        batch_keys = batch_df.select(*LINE_KEY)
        prefilter = build_key_prefilter(batch_keys)
        if RESULT_TABLE not in store.tables:
            append_new(
                store,
                RESULT_TABLE,
                clean_lines(_extracts_for_batch(extracts, batch_df, prefilter)),
                LINE_KEY,
                prefilter,
            )
            return
        existing_keys = materialize(
            join_on(
                prefilter(store.read(RESULT_TABLE)).select(*LINE_KEY),
                batch_keys,
                LINE_KEY,
                "left_semi",
            )
        )
        if not existing_keys.isEmpty():
            bloom_filter = BloomFilter(existing_keys)

            def filter_candidates(df: DataFrame) -> DataFrame:
                return bloom_filter.caught(prefilter(df))

            append_new(
                store,
                RESULT_TABLE,
                clean_lines(
                    _extracts_for_batch(
                        extracts, filter_candidates(batch_df), filter_candidates
                    )
                ),
                LINE_KEY,
                filter_candidates,
            )
            batch_df = bloom_filter.passed(batch_df)
        store.append(
            RESULT_TABLE,
            clean_lines(_extracts_for_batch(extracts, batch_df, prefilter)),
            ranged=True,
        )

    return start_foreach_batch(extracts.checked().orders, folder, process_batch, every)


def start_monthly_trend(
    extracts: Extracts, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate line count, revenue, profit and discounts by month, using the default report filters.

    A narrow table of the lines already counted is committed together with the totals to prevent double counting.
    """
    month_columns = ["year", "month", "period"]

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        prefilter = build_key_prefilter(batch_df.select(*LINE_KEY))
        sales_view = to_sales_view(
            build_versioned_lines(_extracts_for_batch(extracts, batch_df, prefilter))
        ).withColumn("period", period_label())
        filtered_sales = (
            Selection()
            .apply(sales_view)
            .withColumnRenamed("sales_id", "sales_document")
        )
        batch_lines = filtered_sales.select(
            *LINE_KEY, "line_version", *month_columns, *MONEY_KPIS.values()
        )
        new_lines = append_new(store, "counted_lines", batch_lines, LINE_KEY, prefilter)
        increments = new_lines.select(
            *month_columns, lit(1), *MONEY_KPIS.values()
        ).toDF(*month_columns, "line_count", *MONEY_KPIS)
        add_to_totals(store, increments, month_columns)

    return start_foreach_batch(extracts.checked().orders, folder, process_batch, every)


def start_fulfillment_matching(
    orders: DataFrame, fulfillment: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Join valid order rows to fulfillment rows on the line key and append each distinct match.

    Distinct rows from both streams are stored indefinitely, so either side may arrive first and late rows still match.
    Only the new rows of each side are joined to the other, so every match is emitted exactly once.
    """

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        prefilter = build_key_prefilter(batch_df.select(*LINE_KEY))
        batch_orders = valid_orders(batch_df.filter("is_order")).select(
            *LINE_KEY, "order_date", "material_id", "order_quantity"
        )
        batch_fulfillment = typed_values(
            batch_df.filter("NOT is_order").select(*FULFILLMENT)
        )
        existing_orders = (
            prefilter(store.read("ordered"))
            if "ordered" in store.tables
            else batch_orders.limit(0)
        )
        new_orders = append_new(
            store, "ordered", batch_orders.distinct(), LINE_KEY, prefilter
        )
        new_fulfillment = append_new(
            store, "planned", batch_fulfillment.distinct(), LINE_KEY, prefilter
        )
        new_order_matches = join_on(
            new_orders, prefilter(store.read("planned")), LINE_KEY
        )
        matches = new_order_matches.union(
            join_on(existing_orders, new_fulfillment, LINE_KEY)
        )
        save = store.append if RESULT_TABLE in store.tables else store.write
        save(RESULT_TABLE, matches.withColumn("shipping_days", shipping_days()))

    tagged_orders = orders.select(*ORDERS, lit(True).alias("is_order"))
    tagged_fulfillment = fulfillment.select(*FULFILLMENT, lit(False).alias("is_order"))
    return start_foreach_batch(
        tagged_orders.unionByName(tagged_fulfillment, allowMissingColumns=True),
        folder,
        process_batch,
        every,
    )
