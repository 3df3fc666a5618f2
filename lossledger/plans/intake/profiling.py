"""Profile the raw columns to detect changes in scraper output before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from lossledger.operators.grouping import min_row_per_group, union_by_name
from lossledger.operators.joins import lookup
from lossledger.schema import RAW_COLUMNS, SNAPSHOT_ROWS
from lossledger.scratch import materialise
from lossledger.sources.tables import read_table

# From narrowest to widest: a column has the widest type that any of its values needs.
TYPES = ("empty", "int", "bigint", "double", "string")


def infer_types_per_file(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each string column's type per file and compare it with the most common across files."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(trim(name) != "").alias("n_values"),
            lit(list(TYPES))[F.max(_type_rank(trim(name)))].alias("inferred_type"),
        )
        for name in columns
    ]
    per_file = df.groupBy("file_path").agg(array(*column_stats).alias("findings"))
    inferred = materialise(
        per_file.select("file_path", inline("findings")), "inferred-types"
    )

    type_counts = inferred.groupBy(
        "column_name", col("inferred_type").alias("usual_type")
    ).count()
    most_common_types = min_row_per_group(
        type_counts, ["column_name"], [-col("count"), "usual_type"]
    ).drop("count")
    return lookup(inferred, most_common_types, ["column_name"]).withColumn(
        "drifts", col("inferred_type") != col("usual_type")
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact string column statistics in one scan, pre-aggregating by distinct value."""
    raw = col("raw")
    value = col("value")
    n_cells = col("n_cells")
    value_counts = (
        df.unpivot([], list(columns), "column_name", "raw")
        .groupBy("column_name", "raw")
        .count()
        .groupBy("column_name", trim(raw).alias("value"))
        .agg(
            F.sum("count").alias("n_cells"),
            F.sum(when(raw != trim(raw), col("count"))).alias("n_padded"),
            F.max(length(raw)).alias("max_length"),
        )
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    frequency_order = when(value.isNotNull(), struct(-n_cells, value))
    return (
        union_by_name([value_counts, column_names_df])
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum(when(value.isNull(), n_cells))).alias("n_null"),
            zeroifnull(F.sum("n_padded")).alias("n_padded"),
            zeroifnull(F.sum(when(value == "", n_cells))).alias("n_blank"),
            count(value).alias("n_distinct"),
            F.max("max_length").alias("max_length"),
            min_by(value, frequency_order).alias("top_value"),
            zeroifnull(min_by(n_cells, frequency_order)).alias("n_top"),
        )
    )


def _type_rank(value: Column) -> Column:
    """Return the index in ``TYPES`` of the narrowest type that can hold a trimmed value."""
    rank = {name: index for index, name in enumerate(TYPES)}
    return (
        when(value.isNull() | (value == ""), rank["empty"])
        # Numbers start with a sign or a digit, which sort before ":", so most text skips the regex.
        .when((value >= ":") | ~value.rlike(r"\A[+-]?\d++(\.\d*+)?\z"), rank["string"])
        .when(value.contains("."), rank["double"])
        .when(value.try_cast("bigint").between(-(2**31), 2**31 - 1), rank["int"])
        .when(value.try_cast("bigint").isNotNull(), rank["bigint"])
        .otherwise(rank["double"])
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and flag schema drift from the most common types."""
    return infer_types_per_file(read_table(spark, data_dir, SNAPSHOT_ROWS), RAW_COLUMNS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw columns: nulls, padding, distinct values, max length and most frequent value."""
    return profile_columns(read_table(spark, data_dir, SNAPSHOT_ROWS), RAW_COLUMNS)
