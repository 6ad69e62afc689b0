"""Test packed shuffles on synthetic data."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.operators import packing
from tests.traffic import shuffled_bytes


def test_packed_shuffle_preserves_values_and_partition_assignment(
    spark, monkeypatch, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "9"})
    monkeypatch.setattr(packing, "_ROWS_PER_PACK", 4)
    monkeypatch.setattr(packing, "_BUFFER_BYTES", 500)
    df = (
        spark.range(0, 210, numPartitions=3)
        .filter("id >= 70")
        .selectExpr(
            f"array({2**63 - 1}L, {-(2**63)}L, NULL, 0)[id % 4] AS `a.b`",
            "int(id % 3) AS target",
            "array(-0D, 0D, double('NaN'), double('-Infinity'), NULL)[id % 5] AS c0",
            "array('', NULL, ' é\\n', string(X'FF00'))[id % 4] AS text",
            "array(DATE'0001-01-01', DATE'1582-10-10', NULL, DATE'9999-12-31')[id % 4] AS day",
            "array(true, false, NULL, true)[id % 4] AS flag",
            "array(TIMESTAMP_NTZ'0001-01-01', TIMESTAMP_NTZ'2025-03-09 02:30:00.000001', NULL)[id % 3] AS moment",
            "tinyint(id - 100) AS tiny",
            "int(NULL) AS nothing",
        )
    )

    def snapshot(shuffled_df):
        annotated_df = shuffled_df.withColumns(
            {"text": F.hex("text"), "partition": spark_partition_id()}
        )
        return shuffled_df.dtypes, sorted(map(repr, annotated_df.collect()))

    assert snapshot(packing.repartition_packed(df, 4, "target")) == snapshot(
        df.repartitionById(4, col("target"))
    )


def test_packing_uses_one_shuffle_under_a_third_of_unpacked_size(spark):
    code_exprs = (
        f"concat('code ', pmod(hash(id, {seed}), 5)) AS code_{seed}"
        for seed in range(6)
    )
    df = spark.range(30_000).selectExpr("id", "int(id % 3) AS part", *code_exprs)
    (unpacked_bytes,) = shuffled_bytes(df.repartitionById(3, col("part")).distinct())
    (packed_bytes,) = shuffled_bytes(
        packing.repartition_packed(df, 3, "part").distinct()
    )
    assert packed_bytes < unpacked_bytes / 3


def test_unsupported_types_are_not_packed(spark):
    assert packing.should_pack(spark.range(1), 10**6)
    assert not packing.should_pack(
        spark.range(1).selectExpr("id", "map(1, NULL) AS extra"), 10**6
    )
