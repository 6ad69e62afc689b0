"""Link strings within edit distance 1 without pairwise comparison.

Two strings are within one edit if and only if both match a pattern with a single wildcard, which matches zero or one
code points. A string has one pattern per code point and one per insertion position. All strings that share a pattern
are within one edit of each other, so linking each to the minimum node gives the same components as linking every pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    least,
    left,
    length,
    lit,
    right,
    sequence,
    sqrt,
    xxhash64,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.sources.scratch import materialize


def _masked_pattern(
    blocking_keys: Sequence[str], text_column: str, start_column: str, end_column: str
) -> list[Column]:
    """Return the columns identifying a pattern of length ``size``, masked from start to end position inclusive."""
    prefix = left(text_column, col(start_column) - 1)
    suffix = right(text_column, col("size") - col(end_column))
    return [*map(col, blocking_keys), col("size"), prefix, suffix]


def find_one_edit_links(
    df: DataFrame, blocking_keys: Sequence[str], text_column: str, node_column: str
) -> DataFrame:
    """Return edges that connect all rows with the same blocking keys whose strings are within edit distance 1.

    ``df`` must have one row per block and non-empty string, and is read more than once.
    """
    # Prefilter by masking whole segments. Few strings share such a pattern, and only those segments are expanded.
    segments = (
        df.withColumn(
            "size", explode(array(length(text_column), length(text_column) + 1))
        )
        .withColumn("width", ceil(sqrt("size")).cast("int"))
        .withColumn("first", explode(sequence(lit(1), "size", "width")))
        .withColumn("last", least(col("first") + col("width") - 1, "size"))
        .withColumn(
            "stretch",
            xxhash64(*_masked_pattern(blocking_keys, text_column, "first", "last")),
        )
    )
    shared_segments = (
        segments.groupBy("stretch").count().filter("count > 1").select("stretch")
    )
    # Hashing the parts in both orders gives a 128-bit digest, which makes accidental collisions negligible.
    pattern_parts = _masked_pattern(blocking_keys, text_column, "place", "place")
    digest = {
        "forward": xxhash64(*pattern_parts),
        "backward": xxhash64(*reversed(pattern_parts)),
    }
    patterns = materialize(
        join_on(segments, shared_segments, ["stretch"], "left_semi")
        .withColumn("place", explode(sequence("first", "last")))
        .withColumns(digest)
        .select(*digest, node_column)
    )
    hubs = (
        patterns.groupBy(*digest)
        .agg(F.min(node_column).alias("hub"), count("*").alias("texts"))
        .filter("texts > 1")
    )
    return join_on(patterns, hubs, list(digest)).select(node_column, "hub")
