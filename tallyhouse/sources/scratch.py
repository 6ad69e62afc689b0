"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import with_setting
from tallyhouse.sources import files

# Compresses the numbers and codes in order line tables far better than Spark's default codec.
COMPRESSION = "zstd"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a session without executors of its own may lack one."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``scratch_root``, deleted when the ``scratch_scope`` or the application exits."""
    folder = files.TemporaryFolder(spark, scratch_root(spark), f"tallyhouse-{label}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up a block's scratch space on exit, for long-running sessions. Consume results inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch space as Parquet and read it back, by default in its own session.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also enables column pruning on
    later reads and gives the planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    path = files.join(scratch_folder(spark, "step"), "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. For long arrays, this is far faster than writing Parquet."""
    spark = rows.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        folder = files.TemporaryFolder(
            spark, scratch_root(spark), "tallyhouse-checkpoints"
        )
        spark.sparkContext.setCheckpointDir(folder.path)
    return rows.checkpoint()


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the small result of a disk-intensive computation and clean up its intermediate data.

    Intermediate tables are deleted at the end. Each step's shuffle files are deleted once its output is written.
    """
    path = files.join(scratch_folder(spark, "result"), "rows")
    with scratch_scope(), with_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
