"""Shuffle rows as compressed columnar batches ("packs").

Spark's row-based shuffle takes three to four times as many bytes as a columnar format needs for order lines. Each task
therefore batches its rows by target partition and serializes each batch as a small Parquet file in one binary value.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    inline_outer,
    monotonically_increasing_id,
)

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

_PACKED_TYPES = (*INTEGER_TYPES, "boolean", "double", "date", "timestamp_ntz", "string")
# As bytes and integers, these types round-trip through NumPy losslessly, even invalid UTF-8 and dates after year 9999.
_SERIALIZED_TYPES = {
    "string": ("binary", "string({})"),
    "date": ("int", "date_from_unix_date({})"),
    "timestamp_ntz": (
        "bigint",
        "TIMESTAMP_NTZ'1970-01-01' + {} * INTERVAL 1 MICROSECOND",
    ),
}
# Below this row count, packing is not worth the Python worker overhead.
_MIN_ROWS = 20_000
_ROWS_PER_PACK = 20_000
_BUFFER_BYTES = 32 * 2**20


def should_pack(rows: DataFrame, size: int) -> bool:
    """Return whether ``size`` rows are enough to benefit from packing and all column types round-trip losslessly."""
    return size >= _MIN_ROWS and all(dtype in _PACKED_TYPES for _, dtype in rows.dtypes)


def repartition_packed(
    rows: DataFrame, num_partitions: int, partition: str
) -> DataFrame:
    """Repartition by a non-null int column like ``repartitionById``, but shuffle fewer bytes.

    Spark cannot prune columns or push filters into a pack, so pass only the rows and columns that are needed.
    """
    payload = rows.drop(partition)
    names = [f"c{i}" for i in range(len(payload.columns))]
    dtypes = {name: dtype for name, (_, dtype) in zip(names, payload.dtypes)}
    integer_columns = [name for name in names if dtypes[name] in INTEGER_TYPES]
    serialized_types = {
        name: _SERIALIZED_TYPES.get(dtype, (dtype, "{}"))
        for name, dtype in dtypes.items()
    }
    parquet_options = {
        "compression": "zstd",
        "compression_level": 3,
        "use_dictionary": [name for name in names if name not in integer_columns],
        "column_encoding": dict.fromkeys(integer_columns, "DELTA_BINARY_PACKED"),
        "write_statistics": False,
        "store_schema": False,
    }

    # These functions are nested so that they are serialized with the job and executors do not need this package.
    def serialize_batches(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("target")
        targets, starts = np.unique(table["target"].to_numpy(), return_index=True)
        for target, start, end in zip(targets, starts, [*starts[1:], len(table)]):
            for offset in range(start, end, _ROWS_PER_PACK):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    table.slice(offset, min(_ROWS_PER_PACK, end - offset)).select(
                        names
                    ),
                    sink,
                    **parquet_options,
                )
                yield pa.record_batch(
                    {
                        "target": pa.array([target], pa.int32()),
                        "pack": [bytes(sink.getvalue())],
                    }
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield from serialize_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from serialize_batches(buffer)

    def to_numpy(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
        if dtype == "string":
            return column.cast(pa.large_binary()).to_numpy()
        if dtype in _SERIALIZED_TYPES:
            column = column.cast(pa.int32() if dtype == "date" else pa.int64())
        if not column.null_count:
            return column.to_numpy()
        with_nulls = np.full(len(column), None, object)
        with_nulls[column.is_valid().to_numpy()] = column.drop_null().to_numpy()
        return with_nulls

    fields = ", ".join(
        f"{name}: array<{dtype}>" for name, (dtype, _) in serialized_types.items()
    )

    @arrow_udf(f"array<struct<{fields}>>")
    def unpack(group: pa.Array) -> list:
        (packed,) = group
        table = pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(
            use_threads=False
        )
        return [{name: to_numpy(table[name], dtype) for name, dtype in dtypes.items()}]

    renamed = rows.select(partition, *(f"`{name}`" for name in payload.columns)).toDF(
        "target", *names
    )
    packs = renamed.mapInArrow(pack, "target int, pack binary").withColumn(
        "serial", monotonically_increasing_id()
    )
    # Each pack is its own group: Spark tracks output partitioning through an aggregate, but not through a scalar UDF.
    deserialized = (
        packs.repartitionById(num_partitions, col("target"))
        .groupBy("target", "serial")
        .agg(unpack("pack").alias("pack"))
    )
    zipped = arrays_zip(*(col("pack")[0][name] for name in names))
    unpacked = deserialized.select("target", inline_outer(zipped)).toDF(
        "target", *names
    )
    restored = unpacked.selectExpr(
        "target",
        *(
            cast_template.format(name)
            for name, (_, cast_template) in serialized_types.items()
        ),
    )
    return restored.toDF(partition, *payload.columns).selectExpr(
        *(f"`{name}`" for name in rows.columns)
    )
