"""Read and write web pages as dictionary-compressed WARC archives with deduplicated payloads.

Tasks only serialize and parse bytes. File I/O goes through Spark's own writer and reader, so any Hadoop file system
is supported, and the commit protocol discards the output of failed or duplicate task attempts.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_format
from tallyhouse.llm.documents import whole_text
from tallyhouse.llm.sampling import sample_rows
from tallyhouse.llm.workers import ship_library
from tallyhouse.operators.joins import join_salted
from tallyhouse.session import in_parallel
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize

_EXTENSION = ".warc.zst"
_UNKNOWN_URL = "urn:x-url:unknown"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLED_PAYLOAD_BYTES = 2**14
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.string(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "captured_at": pa.string(),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def _escape_field_value(text: str | None) -> str | None:
    return text and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), text)


def _make_record_id(page_id: object, url: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, ascii((page_id, url, digest))).urn}>"


def _build_record(page: dict, captured_at: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], page["sha1"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _escape_field_value(page["url"]) or _UNKNOWN_URL,
        "WARC-Payload-Digest": f"sha1:{page['sha1']}",
        "WARC-Page-ID": (
            None
            if page["page_id"] is None
            else _escape_field_value(str(page["page_id"]))
        ),
        "Content-Type": "application/http;msgtype=response",
    }
    if original := page["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], page["sha1"]
            ),
            "WARC-Refers-To-Target-URI": _escape_field_value(original["url"])
            or _UNKNOWN_URL,
            "WARC-Refers-To-Date": captured_at,
        }
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return warc_format.format_record(
        fields, headers.encode() + (b"" if original else page["payload"])
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = 2**25,
    compression_level: int = 3,
    dictionary_bytes: int = 112_640,
    sample_size: int = 1000,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``.warc.zst`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` gets a response record and
    the others get revisit records that refer to it. Rows tied on that id are all responses, and null ids sort
    lowest. Null html becomes an empty payload, and a null or empty url is read back as null. Spaces and control
    characters in a url are percent-encoded. Duplicate rows produce identical records, other columns are ignored,
    and empty input produces no archive.

    Archives roll over once they reach ``archive_bytes``, which bounds memory use on write and read. All archives
    share one dictionary, trained on the records of about ``sample_size`` pages with payloads truncated to 16 KiB.
    """
    spark = pages.sparkSession
    ship_library(spark)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = whole_text("html").cast("binary")
    size = F.length(payload)
    pages = pages.select(
        "page_id",
        make_valid_utf8(col("url").cast("string")).alias("url"),
        payload.alias("payload"),
        size.alias("size"),
        sha1(payload).alias("sha1"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    keys = materialize(
        pages.select("content", "size", struct("page_id", "url").alias("page"))
    )
    by_content = keys.where(col("size") >= min_revisit_bytes).groupBy("content")
    originals = by_content.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    records = join_salted(
        pages, originals.drop("copies"), ["content"], "left", struct("page_id", "url")
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    records = records.withColumn("original", when(is_revisit, col("original"))).drop(
        "content"
    )

    sample = sample_rows(pages, sample_size, keys.count()).dropDuplicates(["content"])
    sample = sample.withColumns(
        {
            "payload": substring("payload", 1, _SAMPLED_PAYLOAD_BYTES),
            "original": lit(None),
        }
    )
    training_records = sorted(
        _build_record(page.asDict(), warc_date) for page in sample.collect()
    )
    dictionary = warc_format.train_dictionary(
        training_records, dictionary_bytes, compression_level
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = warc_format.build_record_compressor(dictionary, compression_level)
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        frames = (compressor.compress(_build_record(page, warc_date)) for page in rows)
        for first_frame in frames:
            archive = bytearray(
                warc_format.build_dictionary_frame(dictionary) + first_frame
            )
            while len(archive) < archive_bytes and (frame := next(frames, None)):
                archive += frame
            archive += warc_format.LINE_FEED_FRAME
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    archives = records.mapInArrow(build_archives, "archive binary").select(
        col("archive").cast("string")
    )
    archives.write.options(maxRecordsPerFile=1, lineSep="\n", compression="none").text(
        output_dir
    )

    def rename_part_file(part: str) -> None:
        files.rename(
            spark,
            files.join(output_dir, part),
            files.join(output_dir, part.removesuffix(".txt") + _EXTENSION),
        )

    in_parallel(spark, rename_part_file, files.list_names(spark, output_dir))


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, archive in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        rows, buffered_bytes = [], 0
        for offset, length, record in warc_format.read_frames(
            memoryview(archive.as_buffer())
        ):
            fields, block = warc_format.parse_record(record)
            url = fields.get("warc-target-uri")
            is_http = fields.get("content-type", "").startswith("application/http")
            meta = (
                fields.get(f"warc-{name}")
                for name in ("type", "record-id", "refers-to", "date", "payload-digest")
            )
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            values = (
                fields.get("warc-page-id"),
                None if url == _UNKNOWN_URL else url,
                *meta,
                payload,
                path,
                offset,
                length,
            )
            rows.append(dict(zip(_RECORD_SCHEMA.names, values)))
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into one row per record, with its ``payload`` and location in its ``archive``.

    ``page_id`` is a string. A revisit has an empty payload, and its ``refers_to`` is the ``record_id`` of its response.
    """
    ship_library(spark)
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{_EXTENSION}")
        .load(input_dir)
    )
    return archives.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add the response's ``page_id`` as ``original_page_id``.

    These values are null if the response is missing from ``records``. The records are materialized and then
    shuffled, so pass digests instead of payloads where possible.
    """
    records = materialize(records)
    referenced_ids = records.select(col("refers_to").alias("key")).distinct()
    responses = records.select(
        col("record_id").alias("key"), struct("page_id", *columns).alias("response")
    )
    responses = responses.dropDuplicates(["key"]).join(referenced_ids, "key", "semi")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn("key", col("refers_to"))
    revisits = join_salted(revisits, responses, ["key"], "left", col("record_id"))
    resolved = {name: col("response")[name] for name in columns} | {
        "original_page_id": col("response.page_id")
    }
    revisits = revisits.withColumns(resolved).drop("key", "response")
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
