"""Bounded sampling for tuning choices that only affect performance, such as rule order, shards and dictionaries."""

from pyspark.sql import DataFrame


def sample_rows(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Sample about ``sample_size`` of the ``total_rows`` rows uniformly across all partitions."""
    return df.sample(fraction=min(1.0, sample_size / max(total_rows, 1)), seed=0)
