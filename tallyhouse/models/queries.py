"""Queries that run the models on a directory of Parquet extracts, backtesting on the second half of 2024."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.customers import customer_activity
from tallyhouse.models import (
    categories,
    clusters,
    forecast,
    lapse,
    lead_times,
    recommendations,
)
from tallyhouse.plans.queries import clean_lines, valid_orders
from tallyhouse.sources.extracts import read_table

CUTOFF = date(2024, 7, 1)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and revenue."""
    return clusters.cluster_customers(
        customer_activity(clean_lines(spark, data_dir, whole=False))
    )


def forecast_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue per category, alongside the actuals."""
    return forecast.forecast_monthly_revenue(
        clean_lines(spark, data_dir, whole=False), CUTOFF
    )


def predict_shipping_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lead times for lines ordered on or after the cutoff and for lines without a delivery date."""
    return lead_times.predict_shipping_days(
        clean_lines(spark, data_dir, whole=False), CUTOFF
    )


def predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's risk of placing no orders in the next six months."""
    return lapse.predict_customer_lapse(valid_orders(spark, data_dir), CUTOFF)


def recommend_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five materials that each customer has not ordered yet."""
    return recommendations.recommend_materials(valid_orders(spark, data_dir), CUTOFF)


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every material, to fill missing values and detect errors in the master data."""
    return categories.predict_product_category(
        read_table(spark, data_dir, "erp_materials")
    )
