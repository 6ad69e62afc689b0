"""Helpers for running this package's Python code on executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tallyhouse
from tallyhouse.sources import files
from tallyhouse.sources.scratch import scratch_root

_BATCH_ROWS = 128
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package to current and future executors, unless it was already deployed as an archive."""
    package_dir = Path(tallyhouse.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.join(
        files.TemporaryFolder(spark, scratch_root(spark), "tallyhouse-code").path,
        "tallyhouse-code.zip",
    )
    files.create_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _batch_to_numpy(batch: pa.Array) -> Iterable[Any]:
    if pa.types.is_string(batch.type) or pa.types.is_large_string(batch.type):
        return (
            text if text is None else text.decode(errors="replace")
            for text in _batch_to_numpy(batch.cast(pa.binary()))
        )
    return batch.to_numpy(zero_copy_only=False)


def make_arrow_udf(
    spark: SparkSession,
    return_type: str,
    func_factory: Callable[[], Callable[[Any], Any]],
) -> Callable[[Column], Column]:
    """Create a single-column UDF that transfers values to Python in Arrow batches.

    Each non-empty task calls ``func_factory`` once and applies the returned function to every value. Only a small
    slice is held as Python objects at a time. Arrays are passed as NumPy arrays and structs as dicts; structs may be
    returned as tuples.
    """
    ship_library(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for offset in range(0, len(batch), _BATCH_ROWS):
                yield pa.array(
                    [
                        func(value)
                        for value in _batch_to_numpy(batch.slice(offset, _BATCH_ROWS))
                    ],
                    arrow_type,
                )

    return arrow_udf(apply, data_type)
