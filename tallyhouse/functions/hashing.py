"""Row hashes and checksums."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that is sensitive to nulls and their positions.

    Two different rows collide with a probability of 1 in 2**64. That is enough to distinguish versions of one business
    key, but not to identify a row within a whole table, so compare fingerprints together with their key.
    """
    hash_args = ", ".join(f"`{column}`, isnull(`{column}`)" for column in columns)
    return expr(f"xxhash64({seed}, {hash_args})")


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum that matches for groups with the same multiset of rows.

    It contains the row count and the sums of two independent 64-bit hashes. Summing is used instead of XOR so that
    pairs of duplicate rows do not cancel out.
    """
    hash_sums = (
        F.sum(fingerprint(columns, seed).cast("decimal(28,0)")).alias(f"sum_{seed}")
        for seed in (0, 1)
    )
    return struct(count("*").alias("rows"), *hash_sums)
