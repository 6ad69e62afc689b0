"""Parse raw string columns into clean, typed columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, spark_partition_id, when

from tallyhouse.functions.parsing import unless_missing


def parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Replace each column named in ``parsers`` with the result of its parser from ``functions.parsing``."""
    return df.selectExpr(
        *(
            (
                f"{parsers[name](f'`{name}`')} AS `{name}`"
                if name in parsers
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def nullify_missing(df: DataFrame) -> DataFrame:
    """Replace empty strings and exact null markers with null. Values are not trimmed."""
    return parse_columns(
        df,
        {
            name: unless_missing
            for name, data_type in df.dtypes
            if data_type == "string"
        },
    )


def filter_parsed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without re-evaluating the parsing expressions.

    Spark would push a plain ``where`` below the parsing and repeat the parsing for every column reference, even
    though no file format can use such a filter. This filters by exploding zero or one element instead. The element
    is never read, but Spark treats it as nondeterministic, which also blocks predicate pushdown for later filters.
    """
    return df.withColumn(
        "_kept", explode(when(condition, array(spark_partition_id())))
    ).drop("_kept")
