"""Parquet streaming sources, and sinks with exactly-once semantics across restarts.

A job keeps its checkpoint and its tables in one folder, which must be on storage shared by all executors.
Restarting the job with the same folder resumes from its checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.dedup import filter_new_versions
from tallyhouse.operators.joins import KeyPrefilter
from tallyhouse.schemas import to_ddl
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import TableStore

RESULT_TABLE = "result"
BYTES_PER_BATCH = 2 * 2**30

BatchStep = Callable[[TableStore, DataFrame], None]


def read_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a folder of incoming Parquet files, or a single file, as a stream with an explicit schema.

    Each micro-batch reads up to ``bytes_per_batch``, but at least one file. Remaining files go to later batches.
    """
    files.require_paths(spark, [path])
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Spark rejects a single-file path but accepts a glob pattern that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def start_foreach_batch(
    df: DataFrame, folder: str, batch_step: BatchStep, every: str | None = None
) -> StreamingQuery:
    """Run ``batch_step`` on each micro-batch and publish its table changes as a single release.

    ``batch_step`` must be idempotent, because a batch is replayed if the job stops right after publishing it.
    ``every`` is the trigger interval; if omitted, the job processes all available data and then stops. A new job
    first publishes an empty batch to initialize its tables, so its result is readable before any data arrives.
    """

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        store = TableStore(df.sparkSession, folder)
        with scratch_scope():
            batch_step(store, batch)
        store.publish()

    if not TableStore(df.sparkSession, folder).release:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in df.schema
        )
        publish_batch(df.sparkSession.range(0).select(*null_columns).limit(0), 0)
    writer = df.writeStream.foreachBatch(publish_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", files.join(folder, "checkpoint")).start()


def append_new(
    store: TableStore,
    name: str,
    df: DataFrame,
    key: Sequence[str],
    prefilter: KeyPrefilter,
) -> DataFrame:
    """Append and return the rows not yet in the table, sorted by key. ``df`` must already be deduplicated."""
    if name not in store.tables:
        return store.write(name, df, sort_by=key)
    return store.append(name, filter_new_versions(df, prefilter(store.read(name)), key))


def add_to_totals(store: TableStore, df: DataFrame, key: Sequence[str]) -> None:
    """Merge ``df`` into the result table's running totals, grouping by ``key`` and summing all other columns."""
    if RESULT_TABLE in store.tables:
        df = df.unionByName(store.read(RESULT_TABLE))
    store.write(
        RESULT_TABLE,
        df.groupBy(*key).agg(
            *(F.sum(name).alias(name) for name in df.drop(*key).columns)
        ),
    )


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read a job's result table as of its last completed micro-batch."""
    return TableStore(spark, folder).read(RESULT_TABLE)
