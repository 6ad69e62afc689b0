import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tallyhouse.llm import queries, warc_format
from tallyhouse.llm.warc import read_archives, resolve_revisits, write_archives
from tests.support import values

SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "payload": pa.string(),
    }
)

# Synthetic pages, some of which contain text that mimics WARC syntax.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"http://example.com/{page_id}", "é" * 500)
        for page_id in (*range(1000, 1600), None)
    ),
    *((page_id, "http://example.com/small", "x" * 999) for page_id in (2000, 2001)),
    *[(2002, "http://example.com/twice", "y" * 1000)] * 2,
    (2003, None, None),
    (2004, "http://example.com/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (2**63 - 1, "http://example.com/long", "".join(map(str, range(200_000)))),
]


def page_table(rows):
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def pages(sample_data):
    sample_pages = pq.read_table(sample_data / "sf0.01" / "pages.parquet").to_pylist()
    return [*(tuple(row.values()) for row in sample_pages), *EDGE_CASE_PAGES]


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    write_archives(
        spark.createDataFrame(page_table(pages)),
        str(archive_dir),
        archive_bytes=200_000,
        sample_size=200,
    )
    return archive_dir


def test_round_trip_preserves_all_pages(spark, pages, folder):
    records = resolve_revisits(read_archives(spark, str(folder))).collect()
    actual = (
        (row.page_id and int(row.page_id), row.url, row.payload.decode())
        for row in records
    )
    assert Counter(actual) == Counter(
        (page_id, url, html or "") for page_id, url, html in pages
    )
    assert all(
        row.declared_digest == f"sha1:{hashlib.sha1(row.payload).hexdigest()}"
        for row in records
    )
    assert Counter(
        row.original_page_id for row in records if row.record_type == "revisit"
    ) == {"1599": 600}


def test_records_decompress_independently_with_archive_dictionary(spark, folder):
    archives = {path.name: path.read_bytes() for path in folder.glob("*.warc.zst")}
    bytes_with_dict = bytes_without_dict = 0
    for row in (
        read_archives(spark, str(folder))
        .filter("length(payload) BETWEEN 1001 AND 100000")
        .collect()
    ):
        archive = archives[row.archive.rpartition("/")[2]]
        assert archive[:4] == bytes.fromhex("5D2A4D18") and archive[
            8:12
        ] == bytes.fromhex("37A430EC")
        dictionary = zstandard.ZstdCompressionDict(
            archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
        )
        frame = archive[row.offset : row.offset + row.length]
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            row.payload + b"\r\n\r\n"
        )
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        bytes_with_dict = bytes_with_dict + len(frame)
        bytes_without_dict = bytes_without_dict + len(zstandard.compress(record))
    assert len(archives) > 2 and bytes_with_dict < 0.85 * bytes_without_dict


def test_truncated_or_corrupted_archive_raises(folder):
    archive = max((path.read_bytes() for path in folder.glob("*.warc.zst")), key=len)
    # Deliberately truncate one copy of the archive and flip a bit in another.
    for corrupted in (
        archive[:-20],
        archive[:-12] + bytes([archive[-12] ^ 1]) + archive[-11:],
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc_format.read_frames(corrupted))


def test_write_prevents_url_header_injection_and_directory_overwrite(spark, tmp_path):
    pages_df = spark.createDataFrame(
        page_table([(1, "http://a/ b\r\nWARC-Type: x", "")])
    )
    archive_dir = str(tmp_path / "new")
    write_archives(pages_df, archive_dir)
    (record,) = read_archives(spark, archive_dir).collect()
    assert (record.url, record.record_type) == (
        "http://a/%20b%0D%0AWARC-Type:%20x",
        "response",
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_archives(pages_df, archive_dir)


@pytest.mark.parametrize("count", [0, 2])
def test_archived_pages_query_summarizes_round_trip(spark, tmp_path, count):
    pq.write_table(
        page_table([(9, "a", "z" * 1000), (10, "b", "z" * 1000)][:count]),
        tmp_path / "pages.parquet",
    )
    digest = hashlib.sha1(b"z" * 1000).hexdigest()
    expected = [(9, 1000, digest, "revisit", 10), (10, 1000, digest, "response", None)]
    assert values(queries.archived_pages(spark, str(tmp_path))) == Counter(
        expected[:count]
    )
