"""Tests that range-partitioned and prefiltered joins match plain joins. All rows are synthetic."""

import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.operators import key_ranges, sieve
from tallyhouse.operators.joins import join_on
from tallyhouse.plans import queries
from tests.support import values


@pytest.fixture
def small_ranges(monkeypatch, configure):
    monkeypatch.setattr(key_ranges, "_MIN_ROWS", 10)
    configure({"spark.sql.shuffle.partitions": "8"})


def test_hot_key_is_split_across_ranges_without_losing_matches(spark, small_ranges):
    left_df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id - 450 END AS key"
    )
    right_df = spark.sql(
        "VALUES (7L, 'a'), (7L, 'b'), (NULL, 'c'), (-449L, 'd'), (9999L, 'e') AS t(key, name)"
    )
    ranges = key_ranges.KeyRanges(left_df, ["key"], right_df)
    join_sides = ranges.dealt(left_df, xxhash64("id")), ranges.repeated(right_df)
    joined = key_ranges.join_in_ranges(
        *map(ranges.gathered, join_sides), ["key"], "left"
    )
    assert values(joined, "id", "name") == values(
        join_on(left_df, right_df, ["key"], "left"), "id", "name"
    )
    assert max(values(join_sides[0], key_ranges.RANGE_COLUMN).values()) < 300


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_semi_and_anti_joins_are_exact_with_saturated_prefilter(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(sieve, "_WORDS", 2)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key")
    keys = spark.range(40).selectExpr(f"CAST(nullif(id * 3, 0) AS {key_type}) AS key")
    assert values(sieve.semi_join_keys(df, keys)) == values(
        join_on(df, keys, ["key"], "left_semi")
    )
    assert values(sieve.anti_join_keys(df, keys)) == values(
        join_on(df, keys, ["key"], "left_anti")
    )
