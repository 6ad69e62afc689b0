"""Null-safe joins, salted joins for skewed keys, and key prefilters for large tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.session import shuffle_partitions

KeyPrefilter = Callable[[DataFrame], DataFrame]

_MAX_BROADCAST_KEYS = 200_000
_NUM_RANGES = 64
_ROWS_PER_SALT = 256
_SALTS_PER_PARTITION = 4


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns with null-safe equality, keeping the left side's key columns.

    Spark picks the join strategy by size; no broadcast is forced. Any shuffle partitions on key expressions that
    no adjacent aggregate shares. This lets adaptive query execution (AQE) split a hot key on the left side across
    many tasks, which it will not do when an aggregate reuses the shuffle.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, salt_by: Column
) -> DataFrame:
    """Run an inner or left ``join_on``, salting hot left keys by ``salt_by`` to distribute them across tasks.

    The left side is read twice, first to count its keys. Only the hottest keys are broadcast, four per shuffle
    partition, so any other key fills at most a quarter of a task. Right rows with a hot key are replicated once
    per salt. Unlike AQE, this also detects hot keys whose rows compress to a negligible size.
    """
    max_salts = _SALTS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    key_hash = xxhash64(*keys)
    key_counts = (
        left.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(col("count") > _ROWS_PER_SALT)
    )
    num_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(max_salts))
    hot_keys = (
        key_counts.orderBy(desc("count"), "_hot_key")
        .limit(max_salts)
        .select("_hot_key", num_salts.alias("_salts"))
    )

    def add_salt(df: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_hot_key"), "left")
        return joined.withColumn("_salt", salt_fn(coalesce("_salts", lit(1)))).drop(
            *hot_keys.columns
        )

    salted_left = add_salt(left, lambda salt_count: pmod(xxhash64(salt_by), salt_count))
    replicated_right = add_salt(
        right, lambda salt_count: explode(sequence(lit(0), salt_count - 1))
    )
    return join_on(salted_left, replicated_right, [*keys, "_salt"], how).drop("_salt")


def _in_ranges(column: str, ranges: Sequence[tuple]) -> Column:
    """Build a predicate that tests whether a column is in any range, as an OR tree shallow enough for pushdown."""
    if len(ranges) > 1:
        return _in_ranges(column, ranges[::2]) | _in_ranges(column, ranges[1::2])
    ((lower, upper),) = ranges
    return isnull(column) if lower is None else col(column).between(lower, upper)


def build_key_prefilter(keys: DataFrame) -> KeyPrefilter:
    """Build a filter that keeps all rows matching ``keys`` and drops others where possible without a shuffle.

    If the first key column is an integer, up to 65 ranges covering its values are pushed down to the scan, which
    skips the files between them. One old document among new ones therefore does not force a scan of everything in
    between. If the key count is small enough, a broadcast semi join is applied as well.
    """
    leading_column = keys.columns[0]
    bounds = F.min(leading_column), F.max(leading_column)
    key_count, min_key, max_key = keys.agg(count("*"), *bounds).first()
    predicate = lit(key_count > 0)
    if isinstance(min_key, int):
        bucket = expr(
            f"`{leading_column}` DIV {(max_key - min_key) // _NUM_RANGES + 1}L"
        )
        predicate = _in_ranges(
            leading_column,
            [row[1:] for row in keys.groupBy(bucket).agg(*bounds).collect()],
        )

    def prefilter(df: DataFrame) -> DataFrame:
        if key_count > _MAX_BROADCAST_KEYS:
            return df.filter(predicate)
        return join_on(df.filter(predicate), broadcast(keys), keys.columns, "left_semi")

    return prefilter
