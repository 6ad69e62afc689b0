"""Helpers for building small document DataFrames. All texts are synthetic, and some are deliberately corrupted."""

import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n"),
    (None, "a row without an id, but with more than ten plain words in it"),
    (None, None),
    *[(9004, "the very same row, which is delivered twice\nwith its two lines")] * 2,
    (9004, "another text under the same id"),
    (
        -(2**63),
        "İSTANBUL ẞ naïve e\N{COMBINING ACUTE ACCENT} 漢字\N{NO-BREAK SPACE}\N{WRENCH} \x00\x0b\x0c\x1f end",
    ),
    (2**63 - 1, " ".join(f"w{i * i % 9973}" for i in range(12_000))),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, *extra_columns):
    """Build a three-partition ``(doc_id, text)`` DataFrame, with string ``extra_columns`` to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(lit(name).alias(name) for name in extra_columns))
    )


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
