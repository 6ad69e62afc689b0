"""Test order file ingestion against a reference character-by-character CSV parser. Malformed files are synthetic."""

import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.lines import typed_values
from tallyhouse.schemas import ORDERS
from tallyhouse.sources import order_files, queries
from tallyhouse.sources.store import TableStore
from tests.support import arrow_table, table, values

HEADER = ",".join(ORDERS)
FILE_COLUMNS = {"file_id": "bigint", "file_name": "string", "content": "string"}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_csv(content):
    """Parse CSV content into records, or return None if its quoting is malformed."""
    text = (content or "").removeprefix(BYTE_ORDER_MARK)
    records = []
    fields = []
    field = ""
    state = "start"
    for pos, char in enumerate([*text, None]):
        if state == "quoted":
            if char is None:
                return None
            field, state = (
                (field, "closed") if char == '"' else (field + char, "quoted")
            )
        elif text[pos : pos + 2] == "\r\n":
            continue
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in ("\n", None):
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif char == '"' and state != "bare":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            field, state = field + char, "bare"
    return records


def verdict(content):
    records = parse_csv(content)
    if records == []:
        return "empty", None, None
    if records is None or any(len(record) > len(records[0]) for record in records):
        return "malformed", None, None
    missing = [name for name in ORDERS if name not in records[0]]
    return "missing_columns" if missing else "ok", missing, len(records) - 1


@pytest.fixture(scope="module")
def contents(sample_data):
    rng = random.Random(7)
    headers = [
        HEADER,
        f"{HEADER},order_date",
        f'"x,y",{HEADER}',
        HEADER.replace("incoterms", " incoterms"),
        "a,b",
        "",
    ]
    tokens = [
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        '"a,""b""\n"',
        "7",
        " ",
        "x",
        "\n\n",
        "," * 8,
    ]
    fuzzed = [
        rng.choice(["", "\n", BYTE_ORDER_MARK])
        + rng.choice(headers)
        + rng.choice(["\n", "\r\n"])
        + "".join(body)
        for body in (rng.choices(tokens, k=rng.randrange(9)) for _ in range(1500))
    ]
    long_files = [
        HEADER + '\n1,"' + 'say ""hi"", ' * 5000 + '"',
        HEADER + "\n1,STD,10" * 5000,
    ]
    sample = pq.read_table(sample_data / "sf0.01" / "erp_order_files.parquet")[
        "content"
    ].to_pylist()
    return [None, "", BYTE_ORDER_MARK, HEADER, *long_files, *fuzzed, *sample]


@pytest.fixture(scope="module")
def data_dir(contents, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    rows = (
        {"file_id": file_id, "file_name": "f.csv", "content": content}
        for file_id, content in enumerate(contents)
    )
    pq.write_table(arrow_table(rows, FILE_COLUMNS), folder / "erp_order_files.parquet")
    return str(folder)


def test_audit_matches_reference_parser(spark, contents, data_dir):
    actual = {
        row.file_id: tuple(row[2:])
        for row in queries.order_file_audit(spark, data_dir).collect()
    }
    assert actual == dict(enumerate(map(verdict, contents)))
    assert len({status for status, _, _ in actual.values()}) == 4


def test_columns_map_to_first_matching_header(spark, contents, data_dir):
    expected = []
    for file_id, content in enumerate(contents):
        if verdict(content)[0] == "ok":
            header, *records = parse_csv(content)
            for record_no, record in enumerate(records, start=1):
                fields = {
                    name: dict(enumerate(record)).get(header.index(name))
                    for name in ORDERS
                }
                expected.append({"file_id": file_id, "record_no": record_no, **fields})
    raw_df = table(
        spark,
        expected,
        {"file_id": "bigint", "record_no": "bigint"} | dict.fromkeys(ORDERS, "string"),
    )
    assert values(queries.ingest_order_files(spark, data_dir)) == values(
        typed_values(raw_df)
    )


def test_detects_resent_files_regardless_of_line_endings(spark):
    original = f"{HEADER}\n1,STD,10"
    reformatted = BYTE_ORDER_MARK + original.replace("\n", "\r\n\r\n")
    texts = [
        original,
        f"{original}0",
        reformatted,
        f"{original}\n",
        HEADER,
        HEADER,
        None,
        None,
    ]
    rows = (
        {"file_id": file_id, "file_name": f"{file_id}.csv", "content": text}
        for file_id, text in enumerate(texts)
    )
    resent_df = order_files.resent_order_files(table(spark, rows, FILE_COLUMNS))
    assert values(resent_df) == Counter([(2, "2.csv", 0), (3, "3.csv", 0)])


def test_resent_files_match_original_records(spark, contents, data_dir):
    originals = dict(
        queries.resent_order_files(spark, data_dir).drop("file_name").collect()
    )
    assert all(
        parse_csv(contents[file_id]) == parse_csv(contents[original])
        for file_id, original in originals.items()
    )
    duplicate_ids = {
        file_id
        for file_id, content in enumerate(contents)
        if contents.index(content) < file_id
    }
    assert {
        file_id for file_id in duplicate_ids if verdict(contents[file_id])[2]
    } <= set(originals)


def test_ingests_folder_and_quarantines_entire_malformed_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "intake")
    input_dir.mkdir()
    malformed = f'{HEADER}\n2,"cut off'
    (input_dir / "good.csv").write_text(
        f"{HEADER}\n123456789012345678, STD ,10.7,2024-1-2\n", encoding="utf-8-sig"
    )
    (input_dir / "broken.csv").write_text(malformed)
    (line,) = order_files.ingest_order_files(
        order_files.read_order_files(spark, str(input_dir)), output_dir
    ).collect()
    assert line[1:7] == (1, 123456789012345678, "STD", 10, date(2024, 1, 2), None)
    assert line.discount_pct == 0
    rejected_df = TableStore(spark, output_dir).read(order_files.REJECTED_TABLE)
    assert values(rejected_df, "file_name", "status", "content") == Counter(
        [("broken.csv", "malformed", malformed)]
    )
