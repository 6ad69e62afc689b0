"""Build, export and load the star schema, and compute its control totals."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tallyhouse.functions.measures import total
from tallyhouse.operators.ordering import sort_balanced
from tallyhouse.plans.dimensions import build_dimensions
from tallyhouse.plans.fact import build_fact, parse_extracts
from tallyhouse.schemas import FACT_LINE_KEY, STAR, require_columns
from tallyhouse.sources.csv_files import read_typed_csv_tables, write_csv_tables
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.store import TableStore

DIMENSION_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_date": "date_key",
}


class StarSchema(NamedTuple):
    """The three dimension tables and the sales fact table."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    fact_sales: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return self._asdict()


def build_star(extracts: Extracts) -> StarSchema:
    """Build the star schema without publishing it. Keys are assigned eagerly; the fact table is evaluated lazily."""
    parsed = parse_extracts(extracts)
    dimensions = build_dimensions(parsed.members)
    return StarSchema(**dimensions, fact_sales=build_fact(parsed, dimensions))


def write_csv_star(star: StarSchema, folder: str, ranged: bool = False) -> None:
    """Export the four tables as CSV, overwriting any previous export, with the fact table sorted by line key.

    Set ``ranged`` to skip the shuffle if the fact table is already range-partitioned by ascending line key, as
    returned by ``build_star``.
    """
    if TableStore(star.fact_sales.sparkSession, folder).release:
        raise ValueError(
            f"{folder} holds a published star, which readers would go on loading instead of the CSV"
        )
    fact = star.fact_sales
    sorted_fact = (
        fact.sortWithinPartitions(*FACT_LINE_KEY)
        if ranged
        else sort_balanced(fact, FACT_LINE_KEY)
    )
    write_csv_tables(star.by_name() | {"fact_sales": sorted_fact}, folder)


def read_star(store: TableStore) -> StarSchema:
    """Read the star schema from a store, raising an error that lists all missing tables or all missing columns."""
    missing_tables = [name for name in STAR if name not in store.tables]
    if missing_tables:
        raise FileNotFoundError(
            f"tables not found in {store.folder}: {', '.join(missing_tables)}"
        )
    tables = {name: store.read(name) for name in STAR}
    require_columns(tables, STAR)
    return StarSchema(**tables)


def load_star(spark: SparkSession, folder: str) -> StarSchema:
    """Load the star schema published in a folder, falling back to the folder's four CSV tables."""
    store = TableStore(spark, folder)
    return (
        read_star(store)
        if store.release
        else StarSchema(**read_typed_csv_tables(spark, folder, STAR))
    )


def control_totals(star: StarSchema) -> DataFrame:
    """Compute each table's row count, key count, key range and the revenue attributed to its keys.

    In a consistent star schema, all four tables show the same revenue. The fact table is scanned once, with no joins.
    """
    keys = DIMENSION_KEYS | {"fact_sales": "sales_id"}
    fact_keys = star.fact_sales.unpivot("amount", list(keys.values()), "key", "value")
    fact_keys = fact_keys.select(
        "key", "value", "amount", (col("key") == "sales_id").cast("int").alias("rows")
    )
    dims = (
        star.by_name()[name].select(lit(key), key, lit(0.0), lit(1))
        for name, key in DIMENSION_KEYS.items()
    )
    sums = (F.sum(name).alias(name) for name in ("amount", "rows"))
    per_key = (
        reduce(DataFrame.union, dims, fact_keys)
        .groupBy("key", "value")
        .agg(*sums)
        .filter("rows > 0")
    )

    def summarize(name: str, key: str) -> Column:
        is_table_key = col("key") == key
        key_value = when(is_table_key, col("value"))
        return struct(
            lit(name).alias("table_name"),
            total("rows", is_table_key).alias("row_count"),
            count(key_value).alias("key_count"),
            F.min(key_value).alias("min_key"),
            F.max(key_value).alias("max_key"),
            total(
                col("amount") * (col("rows") if name in DIMENSION_KEYS else 1),
                is_table_key,
            ).alias("revenue"),
        )

    return per_key.agg(
        array(*(summarize(*table) for table in keys.items())).alias("all")
    ).select(inline("all"))
