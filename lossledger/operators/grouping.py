"""Per-group operations that reduce hot keys map-side, before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
)


def min_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` in each group; nulls sort last."""
    return _first_per_group(df, keys, [asc_nulls_last(column) for column in order_by])


def max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the largest ``order_by`` in each group; nulls sort last."""
    return _first_per_group(df, keys, [desc_nulls_last(column) for column in order_by])


def count_distinct(*columns: str) -> Column:
    """Count distinct combinations, including those with nulls that ``countDistinct`` skips."""
    return F.count_distinct(struct(*columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by_key(keys: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Return one row per key in any input, with a row count column named after each input."""
    tagged = union_by_name(
        df.select(*keys, lit(True).alias(name)) for name, df in dfs.items()
    )
    return tagged.groupBy(*keys).agg(*(count(name).alias(name) for name in dfs))


def _first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row in each group by ``order_by``.

    Spark applies the rank limit map-side, so each task shuffles at most one row per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") == 1).drop("_place")
