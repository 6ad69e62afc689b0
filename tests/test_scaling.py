"""Test query plans for large, skewed tables using small tables and lowered size thresholds."""

import re
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, when

from tallyhouse.analytics.products import material_pairs
from tallyhouse.operators import itemsets
from tallyhouse.operators.joins import join_on, join_salted, build_key_prefilter
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.plans import queries
from tallyhouse.plans.lines import clean_lines, join_order_masters
from tallyhouse.plans.star import build_star
from tallyhouse.quality.reconciliation import load_reconciliation
from tallyhouse.sources.scratch import materialize
from tests.support import executed_plan, make_large_extracts, shuffle_sizes


@pytest.fixture
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Build extracts where one customer, one material and one line key each account for a third of the order rows."""
    base = make_large_extracts(spark, 90_000, 3000)
    bucket = col("sales_document") % 3
    hot_keys = {"sold_to_customer": "C1", "material_id": "M1", "sales_document": 1}
    exprs = {
        name: when(bucket == i, key).otherwise(col(name))
        for i, (name, key) in enumerate(hot_keys.items())
    }
    exprs["order_quantity"] = (col("sales_document") + 1).cast("string")
    return base._make(
        map(materialize, base.with_orders(base.orders.withColumns(exprs)))
    )


@pytest.mark.usefixtures("nothing_is_small")
class TestHotKeys:
    @staticmethod
    def assert_even(df, shuffles):
        """Assert that each large shuffle's partitions are under 3x its median size, even before AQE splits any."""
        large_shuffles = [sizes for sizes in shuffle_sizes(df) if sum(sizes) > 200_000]
        assert len(large_shuffles) >= shuffles and all(
            max(sizes) < 3 * median(sizes) for sizes in large_shuffles
        )

    def test_clean_lines_avoids_skew_in_all_three_joins(self, skewed):
        result_df = (
            clean_lines(skewed)
            .groupBy("customer_segment", "brand")
            .agg(count("*"), F.sum("amount"))
        )
        self.assert_even(result_df, shuffles=4)
        assert result_df.first() == ("Trade", "Anvil", 90_000, 100 * sum(range(90_001)))

    def test_fact_sales_avoids_skew_in_all_three_joins(self, skewed):
        self.assert_even(build_star(skewed).fact_sales.agg(F.sum("amount")), shuffles=3)

    def test_lines_are_deduplicated_before_master_data_join(self, skewed):
        df = (
            skewed.orders.limit(1)
            .withColumn("copy", explode(sequence(lit(1), lit(30_000))))
            .drop("copy")
        )
        assert join_order_masters(skewed.with_orders(df)).count() == 1

    def test_salted_join_balances_partitions_and_preserves_rows(self, skewed):
        joined_df = join_salted(
            skewed.orders,
            skewed.materials,
            ["material_id"],
            "left",
            col("order_quantity"),
        )
        result_df = joined_df.agg(count("brand"), F.max("order_quantity"))
        self.assert_even(result_df, shuffles=1)
        assert result_df.first()[0] == 90_000

    def test_skew_join_applies_between_aggregations_on_join_key(self, skewed):
        counts_df = skewed.orders.groupBy("material_id").count()
        grouped = join_on(skewed.orders, counts_df, ["material_id"]).groupBy(
            "material_id"
        )
        assert "Join(skew=true)" in executed_plan(
            grouped.agg(F.sum(col("sales_document") * col("count")))
        )


def test_unused_columns_are_pruned_before_shuffle(skewed, nothing_is_small, capsys):
    clean_lines(skewed).groupBy("customer_segment").agg(F.sum("amount")).explain(
        "formatted"
    )
    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    )
    assert "net_unit_price" in shuffle_inputs
    assert not any(
        unused in shuffle_inputs
        for unused in ("incoterms", "customer_name", "brand", "storage_location")
    )


def test_duplicates_on_both_sides_do_not_cause_join_explosion(spark):
    base = make_large_extracts(spark, lines=1, ids=1)
    copy_id = explode(sequence(lit(1), lit(20_000)))
    duplicated = base._make(
        materialize(extract.withColumn("copy", copy_id).drop("copy"))
        for extract in base
    )
    totals = load_reconciliation(duplicated).first()
    assert (totals.joined_rows, totals.clean_rows) == (20_000**4, 1)


def test_large_baskets_are_counted_without_enumerating_pairs(spark):
    large_baskets_df = spark.range(100_000).selectExpr(
        "id % 2 AS sales_document", "string(id DIV 2) AS material_id"
    )
    pairs_df = material_pairs(
        large_baskets_df.union(spark.sql("VALUES (2, '7'), (2, '8')"))
    )
    assert [pair[:3] for pair in pairs_df.collect()] == [("7", "8", 3)]


def test_one_large_basket_does_not_materialize_all_infrequent_pairs(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    small_baskets_df = spark.range(3000).selectExpr("id DIV 30 AS basket", "id AS item")
    large_basket_df = spark.range(300).selectExpr("-1", "id + 2997")
    assert itemsets.find_frequent_pairs(
        small_baskets_df.union(large_basket_df), 3
    ).isEmpty()
    assert [df.count() for df in materialized if "item_a" in df.columns] == [3]


def test_prefilter_pushes_down_separate_range_for_outlier_key(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    keys_df = spark.sql("VALUES (3L), (9001L), (9005L), (NULL) AS t(id)")
    filtered_df = build_key_prefilter(keys_df)(
        materialize(spark.range(10_000).union(keys_df))
    )
    (filters,) = re.findall(r"PushedFilters: \[(.*?)\]", executed_plan(filtered_df))
    assert (
        filtered_df.count() == 7
        and "LessThanOrEqual(id,3)" in filters
        and "GreaterThanOrEqual(id,9001)" in filters
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = executed_plan(
        top_per_group(skewed.orders, ["material_id"], ["sales_document"], 2).select(
            "rank_no"
        )
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_dim_date_scans_only_validation_columns(spark, odd_data):
    (scan,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        executed_plan(queries.dim_date(spark, str(odd_data))),
    )
    expected = "sales_document,sales_document_item,order_date,order_quantity,net_unit_price,discount_pct"
    assert re.sub(r"#\w+", "", scan) == expected


def test_clean_lines_codegen_stays_under_jit_method_size_limit(
    skewed, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    clean_lines(skewed).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
