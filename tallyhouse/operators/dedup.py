"""Row deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.hashing import fingerprint
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.ranking import first_per_group

VERSION = "_version"


def deduplicate_versions(
    df: DataFrame, key_columns: Sequence[str], compared: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per key and version, with the version's fingerprint in ``VERSION``.

    A version is identified by the ``compared`` columns (all columns by default). ``distinct`` would shuffle all of
    them. Comparing fingerprints instead lets Spark prune the columns that the caller does not use. Duplicates are
    dropped map-side before the shuffle, and the versions of a hot key are distributed across all tasks.
    """
    return first_per_group(
        df.withColumn(VERSION, fingerprint(compared or df.columns)),
        [*key_columns, VERSION],
        key_columns,
    )


def filter_new_versions(
    df: DataFrame,
    existing: DataFrame,
    key_columns: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows that match no ``existing`` row on both key and ``compared`` columns (all columns by default)."""
    version = fingerprint(compared or df.columns).alias(VERSION)
    existing = existing.select(*key_columns, version).distinct()
    return join_on(
        df.select("*", version), existing, [*key_columns, VERSION], "left_anti"
    ).drop(VERSION)
