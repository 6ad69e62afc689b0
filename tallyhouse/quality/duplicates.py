"""Detect duplicate companies in the customer master by fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regexp_replace

from tallyhouse.functions.text import lower_ascii
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.near_match import find_one_edit_links
from tallyhouse.plans.lines import CUSTOMER_MASTER, clean_master_rows
from tallyhouse.sources.scratch import materialize

_LOCATION_COLUMNS = ["customer_country", "customer_city"]


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Label each customer id with the minimum id and the size of its duplicate group.

    Two ids are linked if they are in the same city and their names are within an edit distance of 1 after
    normalizing case and whitespace. Groups are the connected components of these links.
    """
    name = regexp_replace(lower_ascii("customer_name"), r"(?U)\s+", " ")
    match_key = [*_LOCATION_COLUMNS, "name"]
    cleaned = clean_master_rows(customers, CUSTOMER_MASTER)
    nodes = materialize(
        cleaned.select(
            col("sold_to_customer").alias("node"),
            *_LOCATION_COLUMNS,
            name.alias("name")
        )
    )
    # Link exact matches to their minimum id, so that only this representative goes through fuzzy matching.
    names = materialize(
        nodes.dropna().groupBy(*match_key).agg(F.min("node").alias("first_id"))
    )
    exact_links = join_on(nodes, names, match_key).select("node", "first_id")
    members = connected_components(
        exact_links.union(
            find_one_edit_links(names, _LOCATION_COLUMNS, "name", "first_id")
        )
    )

    group_sizes = members.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    node_roots = nodes.select("node").distinct().join(members, "node", "left")
    labelled = node_roots.select(
        col("node").alias("sold_to_customer"),
        coalesce("root", "node").alias("group_id"),
    )
    return join_on(labelled, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )
