"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

The search shuffles only fingerprints and deduplicates them first, so exact duplicates count as a single point.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct

from tallyhouse.llm.documents import document_key, pack_columns, whole_text
from tallyhouse.llm.vantage_trees import SHARD_SIZE, find_spanning_edges
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace,
    and only ASCII letters are lowercased. Every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and the ``root`` fingerprint of its connected component."""
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, "long", lambda: lambda text: fingerprint(text, shingle_words)
    )
    fingerprints_df = materialize(
        docs.select(
            document_key().alias("document"),
            fingerprint_udf(whole_text()).alias("fingerprint"),
        )
    )
    edges_df = find_spanning_edges(
        materialize(fingerprints_df.select("fingerprint").distinct()),
        max_distance,
        shard_size,
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    fingerprints_df = join_salted(
        fingerprints_df, roots_df, ["fingerprint"], "left", col("document")
    )
    return materialize(
        fingerprints_df.withColumn("root", coalesce("root", "fingerprint"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, with its group's ``component_id`` and ``component_size``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``. Each group
    is a connected component, identified by its minimum ``doc_id`` (null if all IDs are null). Null or empty text has
    fingerprint 0 and is linked as usual. Duplicate rows are counted separately, and other columns are ignored.
    """
    components_df = _assign_components(docs, shingle_words, max_distance, shard_size)
    agg_exprs = F.min("document.doc_id").alias("component_id"), count("*").alias(
        "component_size"
    )
    components_df = join_salted(
        components_df,
        components_df.groupBy("root").agg(*agg_exprs),
        ["root"],
        "inner",
        col("document"),
    )
    return components_df.select(
        "document.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same ID and text.
    """
    representative = min_by(
        "document", struct(isnull("document.doc_id"), "document")
    ).alias("document")
    representatives_df = (
        _assign_components(docs, shingle_words, max_distance, shard_size)
        .groupBy("root")
        .agg(representative)
    )
    packed_df = docs.select(
        document_key().alias("document"), pack_columns(docs)
    ).dropDuplicates(["document"])
    return packed_df.join(representatives_df, "document", "semi").select("row.*")
