"""Build the customer, product and date dimensions.

The dimensions contain exactly the attribute combinations found in the clean lines, but are not derived from them:
orders are first reduced to their distinct ids, and only those ids are joined to the master tables.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from tallyhouse.functions.calendar import calendar_attributes, date_key
from tallyhouse.operators.grouping import summaries
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.plans.lines import (
    CUSTOMER_MASTER,
    MATERIAL_MASTER,
    MasterSpec,
    prepare_orders_for_join,
    master_versions,
)
from tallyhouse.schemas import SALES_AREA
from tallyhouse.session import in_parallel
from tallyhouse.sources.extracts import Extracts


class Dimension(NamedTuple):
    """Definition of a surrogate-keyed dimension built from master columns and optional order columns."""

    table: str
    key: str
    master: MasterSpec
    order_attributes: tuple[str, ...] = ()

    @property
    def attributes(self) -> list[str]:
        """The columns that define the dimension's grain, in the sort order used to assign surrogate keys."""
        return [self.master.id, *self.master.attributes, *self.order_attributes]

    @property
    def lookup_columns(self) -> list[str]:
        """The order columns used to look up a dimension row without joining the master table."""
        return [self.master.raw_id, *self.order_attributes]

    @property
    def order_columns(self) -> list[str]:
        """All order columns needed to build the dimension."""
        return [self.master.id, *self.lookup_columns]


CUSTOMER = Dimension("dim_customer", "customer_key", CUSTOMER_MASTER, SALES_AREA)
PRODUCT = Dimension("dim_product", "product_key", MATERIAL_MASTER)
KEYED_DIMENSIONS = (CUSTOMER, PRODUCT)

# Maps each dimension table name to the members referenced by the orders.
Members = dict[str, DataFrame]


def _join_master(
    order_keys: DataFrame, extracts: Extracts, dimension: Dimension
) -> DataFrame:
    master = dimension.master
    return join_on(
        order_keys,
        master_versions(extracts, master).drop(master.version),
        [master.raw_id],
        "left",
    )


def get_dimension_members(extracts: Extracts, dimension: Dimension) -> DataFrame:
    """Return the dimension attributes for each distinct raw id in the valid orders."""
    order_keys = (
        prepare_orders_for_join(extracts).select(*dimension.order_columns).distinct()
    )
    return _join_master(order_keys, extracts, dimension)


def find_members(extracts: Extracts, parsed: DataFrame | None = None) -> Members:
    """Find the members of all three dimensions in one pass over the orders, reusing ``parsed`` orders if given."""
    grains = {dim.table: dim.order_columns for dim in KEYED_DIMENSIONS} | {
        "dim_date": ["order_date"]
    }
    members = summaries(
        prepare_orders_for_join(extracts) if parsed is None else parsed, grains
    )
    return members | {
        dim.table: _join_master(members[dim.table], extracts, dim)
        for dim in KEYED_DIMENSIONS
    }


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, first_key: int = 1
) -> DataFrame:
    """Assign deterministic, consecutive keys to the distinct members, sorted by all attributes with nulls last."""
    sort_order = [asc_nulls_last(attribute) for attribute in dimension.attributes]
    return number_rows(
        members.select(*dimension.attributes),
        sort_order,
        dimension.key,
        first_key,
        distinct=True,
    )


def prefilter_dimension(
    members: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Bloom-filter an existing dimension by member id without shuffling it. A few false positives may remain."""
    return BloomFilter(members.select(dimension.master.id)).caught(existing)


def assign_new_member_keys(
    members: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return rows for members missing from the existing dimension, with keys continuing from its maximum key."""
    max_key = existing.agg(F.max(dimension.key)).first()[0] or 0
    new_members = join_on(
        members,
        prefilter_dimension(members, existing, dimension),
        dimension.attributes,
        "left_anti",
    )
    return assign_surrogate_keys(new_members, dimension, max_key + 1)


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row of calendar attributes per ``order_date``. Dates without orders are not included."""
    dates = orders.select(col("order_date").alias("full_date")).distinct()
    return dates.select(date_key("full_date").alias("date_key"), "*").withColumns(
        calendar_attributes("full_date")
    )


def build_dimension(extracts: Extracts, dimension: Dimension) -> DataFrame:
    """Build a single dimension (customer or product) from the extracts."""
    return assign_surrogate_keys(get_dimension_members(extracts, dimension), dimension)


def build_dimensions(members: Members) -> dict[str, DataFrame]:
    """Build all three dimensions with newly assigned keys and return them by table name."""
    dates = members["dim_date"]
    keyed_dimensions = in_parallel(
        dates.sparkSession,
        lambda dim: (dim.table, assign_surrogate_keys(members[dim.table], dim)),
        KEYED_DIMENSIONS,
    )
    return dict(keyed_dimensions) | {"dim_date": build_date_dimension(dates)}
