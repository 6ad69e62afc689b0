"""A Spark sales data warehouse that builds a star schema and reports from ERP extracts."""

__version__ = "0.1.0"
