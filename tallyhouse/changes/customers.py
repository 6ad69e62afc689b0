"""Customer change processing: current state, SCD Type 2 history, point-in-time revenue and dimension backfills."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    isnull,
    last,
    lit,
    struct,
    year,
)

from tallyhouse.changes.feed import (
    LAST_CHANGE_COLUMNS,
    get_latest_changes,
    initial_change_columns,
)
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordering import (
    WindowAggregate,
    aggregate_preceding,
    aggregate_following,
    with_previous,
)
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.sieve import semi_join_keys
from tallyhouse.plans.lines import CUSTOMER_MASTER, clean_master_rows
from tallyhouse.plans.star import read_star
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, CUSTOMERS, DIM_CUSTOMER
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore, publish_table

CUSTOMER_TABLE = "customers"
HISTORY_TABLE = "customer_history"
_CUSTOMER_KEY = ["sold_to_customer"]


def _clean_customers(df: DataFrame) -> DataFrame:
    return clean_master_rows(df, CUSTOMER_MASTER)


def _deduplicate_master(customers: DataFrame) -> DataFrame:
    """Clean and deduplicate the master data, keeping each customer's first row ordered by attributes, nulls last."""
    sort_order = [asc_nulls_last(attribute) for attribute in CUSTOMER_ATTRIBUTES]
    return first_per_group(
        _clean_customers(customers.select(*CUSTOMERS)), _CUSTOMER_KEY, sort_order
    )


def store_customers(customers: DataFrame, store_dir: str) -> None:
    """Publish the cleaned master data, one row per customer, as the target table for upserts."""
    initial_snapshot = _deduplicate_master(customers).withColumns(
        initial_change_columns() | {"in_master": lit(True)}
    )
    publish_table(initial_snapshot, store_dir, CUSTOMER_TABLE)


def upsert_customers(changes: DataFrame, store_dir: str) -> None:
    """Upsert a batch of changes into the customer table. Batches may be replayed or arrive out of order.

    A change overwrites all five attributes, even where its values are null.
    """
    store = TableStore(changes.sparkSession, store_dir)
    existing = store.read(CUSTOMER_TABLE)
    latest_changes = get_latest_changes(
        _clean_customers(changes), _CUSTOMER_KEY, applied=existing
    ).withColumnsRenamed(LAST_CHANGE_COLUMNS)
    updates = materialize(
        latest_changes.join(
            existing.select(*_CUSTOMER_KEY, "in_master"), _CUSTOMER_KEY, "left"
        ).fillna({"in_master": False})
    )
    if not updates.isEmpty():
        store.upsert(CUSTOMER_TABLE, updates, _CUSTOMER_KEY)
        store.publish()


def read_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each customer's current row, with its last change id and whether it exists in the master data."""
    return (
        TableStore(spark, store_dir)
        .read(CUSTOMER_TABLE)
        .select(*CUSTOMERS, "last_change_id", "in_master")
    )


def build_customer_states(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the master rows with the latest change per customer and timestamp. Master rows have a null ``valid_from``."""
    latest_changes = get_latest_changes(
        _clean_customers(changes), [*_CUSTOMER_KEY, "changed_at"]
    ).withColumnRenamed("changed_at", "valid_from")
    return latest_changes.select(*CUSTOMERS, "valid_from").unionByName(
        _deduplicate_master(customers), allowMissingColumns=True
    )


def get_current_customers(states: DataFrame) -> DataFrame:
    """Return the latest state for each customer."""
    return first_per_group(
        states, _CUSTOMER_KEY, [desc_nulls_last("valid_from")]
    ).select(*CUSTOMERS)


def customer_history(states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of numbered versions with contiguous ``[valid_from, valid_to)`` intervals.

    Consecutive identical states collapse into one version, while reverting to an earlier state creates a new one.
    """
    state = struct(*CUSTOMER_ATTRIBUTES)
    states_with_previous = with_previous(states, _CUSTOMER_KEY, ["valid_from"], state)
    versions = materialize(
        states_with_previous.filter(~state.eqNullSafe(col("previous"))).drop("previous")
    )
    numbered_versions = aggregate_preceding(
        versions, _CUSTOMER_KEY, earlier_versions=WindowAggregate(F.sum, lit(1))
    )
    return aggregate_following(
        numbered_versions,
        _CUSTOMER_KEY,
        valid_to=WindowAggregate(F.min, col("valid_from")),
    ).select(
        *_CUSTOMER_KEY,
        (coalesce("earlier_versions", lit(0)) + 1).cast("int").alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def segment_revenue_as_of(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by year, customer segment as of the start of the order date, and current segment.

    ``states`` may also be an SCD Type 2 history. Sales and states are each aggregated to one row per customer and day,
    then unioned. This avoids a range join and limits each customer's window partition to two rows per calendar day.
    """
    daily_sales = lines.groupBy(*_CUSTOMER_KEY, col("order_date").alias("day")).agg(
        count("*").alias("line_count"), F.sum("amount").alias("revenue")
    )
    effective_date = expr(
        "date_add(CAST(valid_from - INTERVAL 1 MICROSECOND AS date), 1)"
    )
    daily_segments = states.groupBy(*_CUSTOMER_KEY, effective_date.alias("day")).agg(
        F.max(struct("valid_from", "customer_segment")).alias("state")
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEY).orderBy("day", isnull("state"))
    as_of_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_state = last("state", ignorenulls=True)
    return (
        daily_sales.unionByName(daily_segments, allowMissingColumns=True)
        .withColumns(
            {
                "then": last_state.over(as_of_window),
                "now": last_state.over(unbounded_window),
            }
        )
        .filter(isnull("state"))
        .groupBy(
            year("day").alias("year"),
            col("then.customer_segment").alias("segment_then"),
            col("now.customer_segment").alias("segment_now"),
        )
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))
    )


def backfill_unknown_customers(
    current_customers: DataFrame, star_dir: str
) -> DataFrame:
    """Backfill stored dimension rows that have a customer id but no attributes from ``current_customers``.

    Surrogate keys and the fact table are unchanged. Return the backfilled rows with their line counts and revenue.
    """
    store = TableStore(current_customers.sparkSession, star_dir)
    star = read_star(store)
    all_attributes_null = coalesce(*CUSTOMER_ATTRIBUTES).isNull()
    unknown_customers = star.dim_customer.filter(all_attributes_null).drop(
        *CUSTOMER_ATTRIBUTES
    )
    backfilled = materialize(
        join_on(
            unknown_customers,
            current_customers.dropna(subset=_CUSTOMER_KEY).filter(~all_attributes_null),
            _CUSTOMER_KEY,
        ).select(*DIM_CUSTOMER)
    )
    if not backfilled.isEmpty():
        store.upsert("dim_customer", backfilled, ["customer_key"])
        store.publish()
    sales = (
        semi_join_keys(star.fact_sales, backfilled.select("customer_key"))
        .groupBy("customer_key")
        .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
    )
    return backfilled.join(sales, "customer_key", "left").fillna(0)
