"""Range partitioning that lets a table go through several joins and a sort with a single shuffle.

Spark reshuffles both sides for each join on a different key, and again to sort. Tables partitioned with
``repartitionById``, however, keep their partitioning through every join and window that includes that id. The large
table is therefore shuffled once, by key range, and each range receives only the rows it needs from the other tables.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from tallyhouse.functions.hashing import fingerprint
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.packing import should_pack, repartition_packed
from tallyhouse.session import shuffle_partitions

RANGE_COLUMN = "_range"
_LAST_RANGE_COLUMN = "_last_range"

# A range should be large enough to justify a task and small enough to sort in memory.
_MIN_ROWS, _MAX_ROWS = 10_000, 800_000
_RANGES_PER_CORE = 4
_SAMPLES_PER_RANGE = 100
_NULL_SORT_KEY = -(2**63)


def _to_array_literal(places: Iterable[tuple[int, ...]]) -> str:
    return f"array({', '.join('struct(' + ', '.join(f'{value}L' for value in sort_key) + ')' for sort_key in places)})"


class KeyRanges:
    """Ascending ranges of an integer or date key, balanced over ``rows`` and the other side of a join, ``partners``.

    A key with too many rows for one range spans several. The bounds come from a sample of 100 keys per range and
    are embedded in query plans as literals. They affect only partitioning, never results. If each row will expand
    into several within its range, pass that factor as ``growth`` to get smaller ranges.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        partners: DataFrame | None = None,
        growth: int = 1,
    ) -> None:
        spark = rows.sparkSession
        date_columns = {name for name, dtype in rows.dtypes if dtype == "date"}
        numeric_exprs = (
            (
                f"unix_date(`{name}`)"
                if name in date_columns
                else f"try_cast(`{name}` AS bigint)"
            )
            for name in key
        )
        self._place = f"struct({', '.join(f'coalesce({expr}, {_NULL_SORT_KEY}L)' for expr in numeric_exprs)})"
        sort_keys = rows.selectExpr(self._place, "true")
        if partners is not None:
            sort_keys = sort_keys.union(partners.selectExpr(self._place, "false"))
        self._size = row_count = max(sort_keys.count(), 1)
        num_tasks = min(
            shuffle_partitions(spark),
            _RANGES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        num_ranges = max(
            ceil(row_count / max(_MAX_ROWS / growth, _MIN_ROWS)),
            min(row_count // _MIN_ROWS, num_tasks),
        )
        fraction = min(num_ranges * _SAMPLES_PER_RANGE / row_count, 1.0)
        sample = Counter(
            map(
                tuple,
                sort_keys.sample(fraction, seed=0).collect() if num_ranges > 1 else (),
            )
        )
        # The other join side is replicated to every range of its key, so its row count must not add ranges to a key.
        sorted_sample = sorted(
            sort_key
            for (sort_key, is_left), count in sample.items()
            for _ in range(count if is_left else 1)
        )
        self._bounds = (
            [
                sorted_sample[len(sorted_sample) * i // num_ranges]
                for i in range(1, num_ranges)
            ]
            if sorted_sample
            else []
        )
        self._hot = sorted(
            {
                sort_key
                for (sort_key, _), count in sample.items()
                if count > fraction * row_count / num_ranges / 2
            }
        )

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key, on either side of the join, has more rows than half a range."""
        return bool(self._hot and self._bounds)

    def is_hot(self) -> Column:
        """Return a condition that is true for rows with a hot key."""
        return F.expr(
            f"array_contains({_to_array_literal(self._hot)}, {self._place})"
            if self.has_hot_keys
            else "false"
        )

    def _counting_bounds(
        self, rows: DataFrame, comparison: str, name: str
    ) -> DataFrame:
        """Add a column counting the bounds that satisfy ``bound <comparison> key``, using binary search.

        Each step is a separate projection so that Spark uses codegen; a loop in one expression would be interpreted.
        """
        if not self._bounds:
            # Always 0. Spark would drop a literal from the join keys and then shuffle on the remaining ones.
            return rows.withColumn(name, F.expr(f"hash({self._place}) & 0"))
        temp_columns = {
            "_place": F.expr(self._place),
            "_bounds": F.expr(_to_array_literal(self._bounds)),
        }
        result = rows.withColumns(temp_columns | {name: lit(0)})
        for step in (
            2**power for power in reversed(range(len(self._bounds).bit_length()))
        ):
            condition = f"get(_bounds, {name} | {step - 1}) {comparison} _place"
            result = result.withColumn(
                name, F.expr(f"{name} | if({condition}, {step}, 0)")
            )
        return result.drop(*temp_columns)

    def dealt(self, rows: DataFrame, salt_by: Column | str | None = None) -> DataFrame:
        """Assign each row a range id in ``RANGE_COLUMN``.

        For a hot key, the hash ``salt_by`` selects one of the key's ranges. Without it, the first is used.
        """
        with_first_range = self._counting_bounds(
            rows.drop(RANGE_COLUMN), "<", RANGE_COLUMN
        )
        if salt_by is None or not self.has_hot_keys:
            return with_first_range
        offset = when(
            self.is_hot(),
            pmod(salt_by, col(_LAST_RANGE_COLUMN) - col(RANGE_COLUMN) + 1).cast("int"),
        )
        with_last_range = self._counting_bounds(
            with_first_range, "<=", _LAST_RANGE_COLUMN
        )
        return with_last_range.withColumn(
            RANGE_COLUMN, col(RANGE_COLUMN) + coalesce(offset, lit(0))
        ).drop(_LAST_RANGE_COLUMN)

    def repeated(self, partners: DataFrame) -> DataFrame:
        """Replicate each row of the other join side once per range of its key, with the id in ``RANGE_COLUMN``."""
        if not self.has_hot_keys:
            return self.dealt(partners)
        last_range = when(self.is_hot(), col(_LAST_RANGE_COLUMN)).otherwise(
            col(RANGE_COLUMN)
        )
        with_last_range = self._counting_bounds(
            self.dealt(partners), "<=", _LAST_RANGE_COLUMN
        )
        return with_last_range.withColumn(
            RANGE_COLUMN, explode(sequence(RANGE_COLUMN, last_range))
        ).drop(_LAST_RANGE_COLUMN)

    def gathered(self, rows: DataFrame, whole: bool = False) -> DataFrame:
        """Repartition rows using ``RANGE_COLUMN`` as the partition id, so that partitions are in ascending key order.

        Set ``whole`` when the job uses every column. With nothing to prune, large inputs are shuffled as compressed
        packs. Packing is skipped if a key is hot: its scattered rows compress poorly, so its ranges would receive
        far more bytes than the others.
        """
        # Spark does not preserve single-partition output through a join, so use at least two.
        num_partitions = max(len(self._bounds) + 1, 2)
        if whole and not self.has_hot_keys and should_pack(rows, self._size):
            return repartition_packed(rows, num_partitions, RANGE_COLUMN)
        return rows.repartitionById(num_partitions, col(RANGE_COLUMN))

    def look_up(
        self,
        partitioned: DataFrame,
        wanted: DataFrame,
        lookup_table: DataFrame,
        keys: Sequence[str],
        whole: bool = False,
    ) -> DataFrame:
        """Left-join ``partitioned`` rows to a lookup table on other keys, null-safely and without reshuffling them.

        ``wanted`` must contain at least their range ids and join keys. Each key is looked up once per range, which
        avoids skew.
        """
        ranges_by_key = wanted.groupBy(*keys).agg(
            collect_set(RANGE_COLUMN).alias(RANGE_COLUMN)
        )
        matches = join_on(ranges_by_key, lookup_table, keys).withColumn(
            RANGE_COLUMN, explode(RANGE_COLUMN)
        )
        return join_in_ranges(
            partitioned,
            self.gathered(matches, whole).hint("shuffle_hash"),
            keys,
            "left",
        )


def join_in_ranges(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join two tables co-partitioned by the same ranges, like ``join_on`` but without a shuffle."""
    right_aliases = {key: f"_right_{key}" for key in (*keys, RANGE_COLUMN)}
    conditions = (
        f"`{key}` {'=' if key == RANGE_COLUMN else '<=>'} `{alias}`"
        for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*right_aliases.values())


def look_up_all(
    rows: DataFrame,
    key: Sequence[str],
    lookup_tables: Mapping[str, DataFrame],
    whole: bool = False,
) -> DataFrame:
    """Left-join ``rows`` to each lookup table, shuffling ``rows`` only once, into ranges of ``key``.

    ``lookup_tables`` maps each join column to its table. A few columns of ``rows`` are reread for each table, so it
    should be materialized. See ``KeyRanges.gathered`` for ``whole``.
    """
    ranges = KeyRanges(rows, key)
    with_range_ids = ranges.dealt(rows, fingerprint(rows.columns))
    joined = ranges.gathered(with_range_ids, whole)
    for join_key, lookup_table in lookup_tables.items():
        joined = ranges.look_up(joined, with_range_ids, lookup_table, [join_key], whole)
    return joined.drop(RANGE_COLUMN)


def count_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``groupBy(*key).count()`` for a nearly unique key, where partial aggregation would not reduce the data.

    ``rows`` should be materialized. Only hot keys are counted before the shuffle. The rest are shuffled as
    compressed packs and counted within their range.
    """
    keys = rows.select(*key)
    ranges = KeyRanges(keys, key)
    if ranges.has_hot_keys:
        return (
            keys.filter(ranges.is_hot())
            .groupBy(*key)
            .count()
            .union(count_by_key(keys.filter(~ranges.is_hot()), key))
        )
    return (
        ranges.gathered(ranges.dealt(keys), whole=True)
        .groupBy(*key, RANGE_COLUMN)
        .count()
        .drop(RANGE_COLUMN)
    )
