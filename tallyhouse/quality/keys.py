"""Key uniqueness checks within each extract and referential integrity checks between extracts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.hashing import fingerprint
from tallyhouse.functions.parsing import as_text
from tallyhouse.functions.text import upper_ascii
from tallyhouse.operators.cleaning import parse_columns
from tallyhouse.operators.joins import join_on
from tallyhouse.plans.lines import MASTERS, rejection_reason, typed_values, with_raw_ids
from tallyhouse.schemas import EXTRACTS, LINE_KEY
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.scratch import materialize


def _referenced_ids(orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot each order row's customer and material ids into two rows of ``master_name`` and ``id``."""
    pairs = ", ".join(f"'{master.table}', {master.id}" for master in MASTERS)
    return orders.selectExpr(
        f"stack({len(MASTERS)}, {pairs}) AS (master_name, id)", *extra_columns
    )


def _master_ids(extracts: Extracts) -> DataFrame:
    """Return the ``master_name`` and raw ``id`` of every row in the master tables."""
    tables = extracts.by_name()
    ids = (
        tables[spec.table].selectExpr(
            f"'{spec.table}' AS master_name", f"{spec.id} AS id"
        )
        for spec in MASTERS
    )
    return reduce(DataFrame.union, ids)


def orphan_references(extracts: Extracts) -> DataFrame:
    """Find raw customer and material ids in the orders that match no master row, with their order row counts.

    ``suggested_id`` is a master id that differs only in padding and case, if there is one.
    """
    references = _referenced_ids(extracts.orders).withColumn("in_master", lit(False))
    raw_ids = (
        references.union(_master_ids(extracts).withColumn("in_master", lit(True)))
        .groupBy("master_name", "id")
        .agg(
            count_if(~col("in_master")).alias("order_rows"),
            bool_or("in_master").alias("in_master"),
        )
    )
    ids = materialize(
        raw_ids.withColumn("folded", upper_ascii(expr(as_text("id"))))
    ).dropna(subset="folded")
    suggestions = (
        ids.filter("in_master")
        .groupBy("master_name", "folded")
        .agg(F.min("id").alias("suggested_id"))
    )
    orphans = join_on(
        ids.filter("NOT in_master"), suggestions, ["master_name", "folded"], "left"
    )
    return orphans.select(
        "master_name", col("id").alias("raw_id"), "order_rows", "suggested_id"
    )


def unordered_masters(extracts: Extracts) -> DataFrame:
    """Find customers and materials that have no valid order line, with their rejected order row counts."""
    orders = typed_values(extracts.orders).withColumn(
        "is_valid", rejection_reason().isNull()
    )
    masters = parse_columns(_master_ids(extracts), {"id": as_text})
    id_counts = (
        _referenced_ids(orders, "is_valid")
        .unionByName(masters, allowMissingColumns=True)
        .groupBy("master_name", col("id").alias("master_id"))
        .agg(
            bool_or(isnull("is_valid")).alias("in_master"),
            count_if("is_valid").alias("valid_rows"),
            count_if(~col("is_valid")).alias("rejected_rows"),
        )
    )
    return id_counts.filter(
        "in_master AND valid_rows = 0 AND master_id IS NOT NULL"
    ).drop("in_master", "valid_rows")


def key_conflicts(extracts: Extracts) -> DataFrame:
    """Find duplicate keys in each extract, with their row counts and number of distinct versions after cleaning.

    A single version means harmless exact duplicates. Multiple versions fan out the key's lines and inflate revenue.
    """

    def find_repeats(name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        versions = (
            typed_values(df)
            .groupBy(*key_columns, fingerprint(EXTRACTS[name]).alias("version"))
            .count()
        )
        counts = versions.groupBy(*key_columns).agg(
            F.sum("count").alias("row_count"), count("*").alias("version_count")
        )
        return (
            counts.dropna(subset=key_columns)
            .filter("row_count > 1")
            .select(
                lit(name).alias("extract_name"),
                concat_ws("/", *key_columns).alias("key_value"),
                "*",
            )
            .drop(*key_columns)
        )

    tables = extracts.by_name()
    line_dups = (
        find_repeats(name, tables[name], LINE_KEY)
        for name in ("erp_orders", "erp_fulfillment")
    )
    master_dups = (
        find_repeats(
            spec.table, with_raw_ids(tables[spec.table], [spec]), [spec.raw_id]
        )
        for spec in MASTERS
    )
    return reduce(DataFrame.union, (*line_dups, *master_dups))


def fulfillment_gaps(orders: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Find lines that appear in either the orders or the fulfillment extract, but not both.

    ``document_in_other`` is true if the other extract has the same document with different items, which suggests a
    wrong item number or a partially planned order.
    """
    tables = {"erp_orders": orders, "erp_fulfillment": fulfillment}
    line_keys = reduce(
        DataFrame.union,
        (
            table.select(*LINE_KEY, lit(name == "erp_orders").alias("is_order"))
            for name, table in tables.items()
        ),
    ).dropna(subset="sales_document")
    in_both = F.min("is_order") != F.max("is_order")
    found_in = when(F.max("is_order"), "erp_orders").otherwise("erp_fulfillment")
    lines = line_keys.groupBy(*LINE_KEY).agg(
        found_in.alias("found_in"),
        count("*").alias("row_count"),
        in_both.alias("in_both"),
    )
    documents = line_keys.groupBy("sales_document").agg(
        in_both.alias("document_in_other")
    )
    return join_on(
        lines.filter("NOT in_both").drop("in_both"), documents, ["sales_document"]
    )
