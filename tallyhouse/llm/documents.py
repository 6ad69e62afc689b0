"""Column helpers and word tokenization shared by the document operators."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, xxhash64

_WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_CASE_FOLD_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


def whole_text(name: str = "text") -> Column:
    """Return the named column cast to string, with nulls replaced by empty strings."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and a text hash. It sorts by ``doc_id``, nulls first."""
    return F.struct(col("doc_id"), xxhash64(whole_text()).alias("version"))


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def pack_columns(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack the input columns into a ``row`` struct to avoid clashes with temporary columns. Unpack with ``row.*``."""
    return F.struct(*columns_except(df, exclude)).alias("row")


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Spark evaluates it only once, however often its fields are referenced."""
    return inline(array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names."""
    return df.select(
        *columns_except(df, df.select(expand_struct(struct)).columns),
        expand_struct(struct)
    )


def folded_words(text: str) -> list[bytes]:
    """Tokenize text into UTF-8 runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return text.encode().translate(_CASE_FOLD_TABLE).split()


def word_spans(text: str) -> Iterator[tuple[int, int]]:
    """Return the start and end character offsets of each token produced by ``folded_words``."""
    return (match.span() for match in _WORD_PATTERN.finditer(text))
