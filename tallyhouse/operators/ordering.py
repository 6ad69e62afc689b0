"""Row numbers and running aggregates over sorted data that is too large for a single task.

A window function processes each group in one task. These operators instead sort rows into similarly sized blocks,
which can split hot groups. Each block needs only the carry-over aggregate from the preceding blocks.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.key_ranges import RANGE_COLUMN, KeyRanges
from tallyhouse.operators.packing import INTEGER_TYPES, should_pack
from tallyhouse.operators.sieve import BloomFilter
from tallyhouse.sources.scratch import COMPRESSION, materialize

BLOCK = "_block"
POSITION = "_position"
_TIE_BREAK = "_tie_break"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITIONS_PER_BLOCK = 2**33


class WindowAggregate(NamedTuple):
    """A per-row value and the function that aggregates it: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: Column


def _with_tie_breaker(df: DataFrame) -> DataFrame:
    """Add a unique row id and materialize, which also avoids recomputing the plan to sample the sort's ranges."""
    return materialize(
        df.withColumn(_TIE_BREAK, monotonically_increasing_id()),
        compression=COMPRESSION,
    )


def sort_balanced(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort for output, distributing the rows of a hot key across many tasks even if they are identical.

    Large inputs ordered by integers and dates are shuffled as compressed packs into ranges that sort in memory.
    """
    materialized = _with_tie_breaker(df)
    sort_key = [*order_by, _TIE_BREAK]
    int_or_date_columns = {
        name for name, dtype in df.dtypes if dtype in (*INTEGER_TYPES, "date")
    }
    if not (
        int_or_date_columns.issuperset(order_by)
        and should_pack(materialized, materialized.count())
    ):
        return materialized.orderBy(*sort_key).drop(_TIE_BREAK)
    ranges = KeyRanges(materialized, sort_key)
    return (
        ranges.gathered(ranges.dealt(materialized), whole=True)
        .sortWithinPartitions(*sort_key)
        .drop(_TIE_BREAK, RANGE_COLUMN)
    )


def sort_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str], distinct: bool = False
) -> DataFrame:
    """Range-partition and sort the rows, adding ``BLOCK`` and ``POSITION``, which both increase in sort order.

    The block bounds are sampled, so the result is materialized: every later read, and every retry after executor
    loss, sees the same blocks. Duplicates land in the same block, so ``distinct`` needs no additional shuffle.
    """
    partitioned = df.repartitionByRange(*order_by)
    partitioned = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*order_by)
    blocks = partitioned.withColumns(
        {BLOCK: spark_partition_id(), POSITION: monotonically_increasing_id()}
    )
    return materialize(blocks, compression=COMPRESSION)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    first: int = 1,
    distinct: bool = False,
) -> DataFrame:
    """Prepend a column of consecutive row numbers in sort order. Collects one count per block to the driver."""
    blocks = sort_into_blocks(df, order_by, distinct)
    block_sizes = dict(blocks.groupBy(BLOCK).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=first,
    )
    block_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{BLOCK}]"
    )
    row_number = block_offset + col(POSITION) % _POSITIONS_PER_BLOCK
    return blocks.select(row_number.alias(output_column), "*").drop(BLOCK, POSITION)


def rank_rows(df: DataFrame, order_by: Sequence[str], output_column: str) -> DataFrame:
    """Prepend a rank column: 1 plus the number of strictly preceding rows, so that ties share a rank.

    Ties may span blocks, so all rows are numbered first and tied rows then look up their minimum row number.
    The other rows are not reshuffled. The result is unordered.
    """
    numbered = number_rows(
        _with_tie_breaker(df), [*order_by, _TIE_BREAK], output_column
    ).drop(_TIE_BREAK)
    key_stats = numbered.groupBy(*order_by).agg(
        F.min(output_column).alias("_least"), count("*").alias("_rows")
    )
    ties = materialize(key_stats.filter("_rows > 1").drop("_rows"))
    bloom_filter = BloomFilter(ties.select(*order_by))
    ranked = join_on(bloom_filter.caught(numbered), ties, order_by, "left")
    return bloom_filter.passed(numbered).union(
        ranked.withColumn(output_column, coalesce("_least", output_column)).drop(
            "_least"
        )
    )


def aggregate_preceding(
    blocks: DataFrame, group_by: Sequence[str], **aggregates: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows of the group (null for the first row).

    ``blocks`` must come from ``sort_into_blocks`` with the ``group_by`` columns first in the sort order. It may
    have been filtered since.
    """

    def build_window_exprs(
        partition_by: Sequence[str], order_by: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg.combine(name).over(window) for name, agg in aggregates.items()
        }

    df = blocks.withColumns({name: agg.value for name, agg in aggregates.items()})
    per_block = df.groupBy(*group_by, BLOCK).agg(
        *(agg.combine(name).alias(name) for name, agg in aggregates.items())
    )
    carry_over = per_block.withColumns(build_window_exprs(group_by, BLOCK)).dropna(
        how="all", subset=list(aggregates)
    )
    # The carry-over is added to its block as an extra row, which has a null position and therefore sorts first.
    combined = df.unionByName(carry_over, allowMissingColumns=True)
    return combined.withColumns(
        build_window_exprs([*group_by, BLOCK], POSITION)
    ).filter(col(POSITION).isNotNull())


def aggregate_following(
    blocks: DataFrame, group_by: Sequence[str], **aggregates: WindowAggregate
) -> DataFrame:
    """Like ``aggregate_preceding``, but over the following rows of the group."""
    reverse_order = {BLOCK: -col(BLOCK), POSITION: -col(POSITION)}
    return aggregate_preceding(
        blocks.withColumns(reverse_order), group_by, **aggregates
    ).withColumns(reverse_order)


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add the running sum of each value within its group, including the current row."""
    blocks = sort_into_blocks(df, [*group_by, *order_by])
    preceding_sums = aggregate_preceding(
        blocks,
        group_by,
        **{name: WindowAggregate(F.sum, value) for name, value in values.items()},
    )
    inclusive_sums = {
        name: coalesce(name, lit(0)) + value for name, value in values.items()
    }
    return preceding_sums.withColumns(inclusive_sums).drop(BLOCK, POSITION)


def with_previous(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``previous``, the value from the preceding row in the group. Like ``lag``, but for groups of any size."""
    last_value = WindowAggregate(F.max, struct(POSITION, value.alias("value")))
    lagged = aggregate_preceding(
        sort_into_blocks(df, [*group_by, *order_by]), group_by, previous=last_value
    )
    return lagged.withColumn("previous", col("previous.value"))
