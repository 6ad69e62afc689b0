"""Bloom filter joins that match a small fraction of a large table and shuffle little more than that fraction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

from tallyhouse.operators.joins import join_on

_WORDS = 2**20


def _key_hash_types(keys: DataFrame) -> dict[str, str]:
    """Return the type each column is cast to before hashing, so that integers of any width hash the same."""
    return {
        name: "bigint" if dtype in ("tinyint", "smallint", "int") else dtype
        for name, dtype in keys.dtypes
    }


class BloomFilter:
    """Splits rows, without shuffling them, into those that may match ``keys`` and those that definitely do not.

    Each key sets three bits in one of about a million words, so the broadcast size is bounded for any number of
    keys. More keys only raise the false positive rate. Keys and rows are read once per use.
    """

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys
        cast_keys = ", ".join(
            f"CAST(`{name}` AS {dtype})"
            for name, dtype in _key_hash_types(keys).items()
        )
        key_hash = f"xxhash64({cast_keys})"
        self._word = expr(f"pmod({key_hash}, {_WORDS})")
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
                for shift in (40, 48, 56)
            )
        )
        self._words = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )

    def _where(self, rows: DataFrame, caught: bool) -> DataFrame:
        if _key_hash_types(rows.select(*self._keys.columns)) != _key_hash_types(
            self._keys
        ):
            # Equal values of different types have different hashes, so no row can be ruled out.
            return rows.filter(lit(caught))
        joined = rows.join(broadcast(self._words), self._word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return joined.filter(might_contain if caught else ~might_contain).drop(
            "_word", "_bits"
        )

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus false positives. Rows with equal keys are kept or dropped together."""
        return self._where(rows, caught=True)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely match no key: the complement of ``caught``."""
        return self._where(rows, caught=False)


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return join_on(BloomFilter(keys).caught(rows), keys, keys.columns, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that ``semi_join_keys`` excludes."""
    bloom_filter = BloomFilter(keys)
    return bloom_filter.passed(rows).union(
        join_on(bloom_filter.caught(rows), keys, keys.columns, "left_anti")
    )
