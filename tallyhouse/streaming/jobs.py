"""Entry points for streaming jobs over a folder of Parquet tables, where new files arrive under each table's path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.schemas import EXTRACTS, FULFILLMENT, ORDER_CHANGES, ORDERS
from tallyhouse.sources.extracts import Extracts, read_table, table_path
from tallyhouse.streaming import order_changes, orders
from tallyhouse.streaming.io import BYTES_PER_BATCH, read_stream


class _JobInputs:
    """Reads a folder's tables as streaming or static DataFrames."""

    def __init__(
        self, spark: SparkSession, data_dir: str, bytes_per_batch: int
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._bytes_per_batch = bytes_per_batch

    def _stream(self, name: str, columns: dict[str, str]) -> DataFrame:
        return read_stream(
            self._spark,
            table_path(self._data_dir, name),
            columns,
            self._bytes_per_batch,
        )

    def orders(self) -> DataFrame:
        return self._stream("erp_orders", ORDERS)

    def fulfillment(self) -> DataFrame:
        return self._stream("erp_fulfillment", FULFILLMENT)

    def changes(self) -> DataFrame:
        return self._stream("erp_order_changes", ORDER_CHANGES)

    def static_orders(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "erp_orders")

    def extracts(self) -> Extracts:
        return Extracts(
            self.orders(),
            *(
                read_table(self._spark, self._data_dir, name)
                for name in list(EXTRACTS)[1:]
            )
        )


# Maps each job name to its start function, followed by its input readers.
JOBS = {
    "clean_lines": (orders.start_clean_lines, _JobInputs.extracts),
    "monthly_trend": (orders.start_monthly_trend, _JobInputs.extracts),
    "fulfillment_matches": (
        orders.start_fulfillment_matching,
        _JobInputs.orders,
        _JobInputs.fulfillment,
    ),
    "order_state": (order_changes.start_order_state, _JobInputs.changes),
    "hourly_intake": (order_changes.start_hourly_intake, _JobInputs.changes),
    "daily_bookings": (
        order_changes.start_daily_bookings,
        _JobInputs.changes,
        _JobInputs.static_orders,
    ),
}


def start_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    folder: str,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start or resume one of the ``JOBS``, storing its checkpoint and result table in ``folder``."""
    start_query, *readers = JOBS[name]
    inputs = _JobInputs(spark, data_dir, bytes_per_batch)
    return start_query(*(read(inputs) for read in readers), folder, every)
