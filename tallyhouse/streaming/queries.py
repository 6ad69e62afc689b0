"""Query wrappers for the streaming jobs. Each streams a directory's Parquet tables and returns the result table."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.streaming.io import read_result
from tallyhouse.streaming.jobs import start_job


def _run_to_completion(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    output_dir = scratch_folder(spark, job_name)
    start_job(spark, job_name, data_dir, output_dir).awaitTermination()
    return read_result(spark, output_dir)


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich order rows as they arrive, and append each distinct line once."""
    return _run_to_completion(spark, data_dir, "clean_lines")


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly revenue and profit trend from the order stream."""
    return _run_to_completion(spark, data_dir, "monthly_trend")


def stream_match_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order stream to the fulfillment stream."""
    return _run_to_completion(spark, data_dir, "fulfillment_matches")


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of every changed order line."""
    return _run_to_completion(spark, data_dir, "order_state")


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new order lines and their value by hour and channel."""
    return _run_to_completion(spark, data_dir, "hourly_intake")


def stream_daily_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked and reversed order value by day."""
    return _run_to_completion(spark, data_dir, "daily_bookings")
