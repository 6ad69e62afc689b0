"""The four ERP extracts, read from Parquet or from a CSV staging folder."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.parsing import as_identifier
from tallyhouse.operators.cleaning import parse_columns
from tallyhouse.schemas import EXTRACTS, LINE_KEY, require_columns
from tallyhouse.session import in_parallel
from tallyhouse.sources import files
from tallyhouse.sources.csv_files import read_csv_tables, write_csv_tables


class Extracts(NamedTuple):
    """Raw order lines, customer and material master data, and fulfillment data."""

    orders: DataFrame
    customers: DataFrame
    materials: DataFrame
    fulfillment: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the extracts keyed by table name."""
        return dict(zip(EXTRACTS, self))

    def checked(self) -> "Extracts":
        """Validate and return the extracts, raising a single error that lists all missing required columns."""
        require_columns(self.by_name(), EXTRACTS)
        return self

    def with_orders(self, orders: DataFrame) -> "Extracts":
        """Return a copy with ``orders`` replaced, keeping the master and fulfillment data."""
        return self._replace(orders=orders)


def table_path(folder: str, name: str) -> str:
    """Return the path of a Parquet table, which may be a single file or a folder of part files."""
    return files.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table."""
    return spark.read.parquet(table_path(folder, name))


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """Read the extracts from Parquet. Validation reports all missing tables first, then all missing columns."""
    files.require_paths(spark, [table_path(folder, name) for name in EXTRACTS])
    return Extracts(
        *in_parallel(spark, lambda name: read_table(spark, folder, name), EXTRACTS)
    ).checked()


def write_staging(extracts: Extracts, folder: str) -> None:
    """Write the extracts to a staging folder as CSV, overwriting existing ones. The folder is created if needed."""
    write_csv_tables(extracts.by_name(), folder)


def read_staging(
    spark: SparkSession, folder: str, line_breaks: bool = True
) -> Extracts:
    """Read the extracts from a CSV staging folder; see ``read_csv_tables``.

    The document and item join keys are parsed as integers, so ``10`` in one extract matches ``10.0`` in the other.
    All other columns remain raw strings to preserve leading zeros in codes.
    """
    extracts = Extracts(*read_csv_tables(spark, folder, EXTRACTS, line_breaks).values())
    key_parsers = dict.fromkeys(LINE_KEY, as_identifier)
    return extracts._replace(
        orders=parse_columns(extracts.orders, key_parsers),
        fulfillment=parse_columns(extracts.fulfillment, key_parsers),
    )
