"""Order files delivered by branch offices, represented as rows of ``file_id``, ``file_name`` and CSV ``content``.

Each file has its own header. Spark's CSV reader is unsuitable because it applies one header to all files and silently
repairs bad quoting. The files are parsed with regular expressions instead, with no shuffle or Python UDFs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.plans.lines import typed_values
from tallyhouse.schemas import ORDERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import TableStore

ORDER_TABLE = "delivered_orders"
REJECTED_TABLE = "rejected_files"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# RFC 4180. All quantifiers are possessive, so matching takes linear time and constant stack space for any file size.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:"[^"]*+"?|[^"\r\n]++|\r(?!\n))++'


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read a folder's CSV files, one row per file. ``file_id`` is a hash of the file path."""
    binary_files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return binary_files.select(
        xxhash64("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string"),
    )


def _content_without_bom() -> Column:
    return regexp_replace(coalesce("content", lit("")), _BYTE_ORDER_MARK, "")


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(record.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(record, ",")
    )


def _parse(order_files: DataFrame) -> DataFrame:
    """Add each file's ``header``, data ``records``, ``status``, ``missing_columns`` and ``record_count``."""
    text = col("text")
    lines = col("lines")
    header = col("header")
    parsed = (
        order_files.withColumn("text", _content_without_bom())
        .withColumn(
            "lines",
            transform(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), _fields),
        )
        .withColumns(
            {"header": get(lines, 0), "records": F.slice(lines, 2, size(lines))}
        )
    )
    missing_columns = array_except(lit(list(ORDERS)), header)
    has_extra_fields = exists("records", lambda record: size(record) > size(header))
    status = (
        when(header.isNull(), "empty")
        .when(~text.rlike(_VALID_QUOTING_PATTERN) | has_extra_fields, "malformed")
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    is_parseable = col("status").isin("ok", "missing_columns")
    return parsed.withColumn("status", status).withColumns(
        {
            "missing_columns": when(is_parseable, missing_columns),
            "record_count": when(is_parseable, size("records").cast("bigint")),
        }
    )


def audit_order_files(order_files: DataFrame) -> DataFrame:
    """Classify each file as ``empty``, ``malformed``, ``missing_columns`` or ``ok``, and count its records.

    A file is malformed if a quote is unclosed or misplaced, or a record has more fields than the header. A
    byte-order mark, empty lines, short records and extra columns are all acceptable.
    """
    return _parse(order_files).select(
        "file_id", "file_name", "status", "missing_columns", "record_count"
    )


def resent_order_files(order_files: DataFrame) -> DataFrame:
    """Find files whose records duplicate those of a file with a lower ID and would be loaded twice.

    Ignores file names, byte-order marks, line endings and empty lines. Files without records are never duplicates.
    """
    lines = regexp_extract_all(_content_without_bom(), lit(_RECORD_PATTERN), 0)
    digest = when(size(lines) > 1, sha2(array_join(lines, "\n"), 256))
    digests = materialize(
        order_files.select("file_id", "file_name", digest.alias("digest"))
    ).dropna(subset="digest")
    originals = digests.groupBy("digest").agg(
        F.min("file_id").alias("original_file_id")
    )
    return (
        join_on(digests, originals, ["digest"])
        .filter("file_id != original_file_id")
        .drop("digest")
    )


def _parse_records(valid_files: DataFrame) -> DataFrame:
    """Map fields to typed columns using each file's header. For duplicate column names, use the first occurrence."""
    positions = transform(
        lit(list(ORDERS)), lambda name: array_position("header", name).cast("int") - 1
    )
    records = valid_files.withColumn("places", positions).select(
        "file_id", "places", posexplode("records")
    )
    field_exprs = (
        f"get(col, places[{index}]) AS {name}" for index, name in enumerate(ORDERS)
    )
    return typed_values(
        records.selectExpr("file_id", "pos + 1 AS record_no", *field_exprs)
    )


def split_files_by_status(
    order_files: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse once and return file statuses, typed records from valid files, and rejected files with their content."""
    is_ok = col("status") == "ok"
    audit_columns = ["file_id", "file_name", "status", "missing_columns"]
    parsed = materialize(
        _parse(order_files).select(
            *audit_columns,
            "header",
            when(is_ok, col("records")).alias("records"),
            when(~is_ok, col("content")).alias("content"),
        )
    )
    rejected_files = parsed.filter(~is_ok).select(*audit_columns, "content")
    return (
        parsed.select("file_id", "status"),
        _parse_records(parsed.filter(is_ok)),
        rejected_files,
    )


def ingest_order_files(order_files: DataFrame, folder: str) -> DataFrame:
    """Load the records from all valid files into one typed order table, and return it.

    Invalid files are quarantined in full, with their rejection reason, in a second table of the same release.
    Records with invalid values are not dropped here; that is left to the cleaning step.
    """
    _, records, rejected_files = split_files_by_status(order_files)
    store = TableStore(order_files.sparkSession, folder)
    store.write(ORDER_TABLE, records)
    store.write(REJECTED_TABLE, rejected_files)
    store.publish()
    return store.read(ORDER_TABLE)
