"""Parse the free text in snapshot rows into items, counters and typed columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from lossledger.functions.descriptions import (
    MAX_PLAUSIBLE_RANGE,
    is_simple_description,
    extract_loss_numbers,
    loss_type,
    extract_missed_numbers,
    quoted_names,
    find_range_errors,
)
from lossledger.functions.headings import extract_counters
from lossledger.functions.text import is_blank
from lossledger.operators.columns import conform_to_schema, trim_columns
from lossledger.schema import (
    RAW_COLUMNS,
    HEADING_COLUMNS,
    LIST_KEY,
    SNAPSHOT_KEY,
    SNAPSHOT_ROWS,
    TYPE_KEY,
    TableSpec,
)
from lossledger.scratch import keep
from lossledger.sources.delivery import Delivery
from lossledger.sources.tables import read_table, read_pending_snapshots

TYPED_ROWS = TableSpec(
    "typed_rows",
    {
        "file_path": "string",
        "line_no": "bigint",
        "category_counter": "int",
        "category_name": "string",
        "category_summary": "string",
        "type_name": "string",
        "type_ttl_count": "int",
        "loss_item": "string",
        "loss_proof": "string",
    },
)


def trim_raw_columns(df: DataFrame) -> DataFrame:
    """Trim any of the seven raw columns present in ``df``."""
    return trim_columns(df, RAW_COLUMNS)


def explode_items(df: DataFrame, legacy: bool = False) -> DataFrame:
    """Explode ``loss_item`` into one row per loss number, with ``loss_id`` and ``loss_type``.

    Other columns are preserved. Runs in a single codegen stage without a shuffle.
    """
    description = col("loss_item")
    passthrough_cols = [name for name in df.columns if name != "loss_item"]
    parsed = df.withColumns(
        {
            "loss_ids": extract_loss_numbers(description, legacy),
            "loss_type": loss_type(description, legacy),
        }
    )
    # Referencing loss_type here makes Spark evaluate it once per line instead of once per item.
    loss_ids = when(isnotnull("loss_type"), col("loss_ids"))
    return parsed.select(
        *passthrough_cols, explode(loss_ids).alias("loss_id"), "loss_type"
    )


def parse_legacy_items(df: DataFrame) -> DataFrame:
    """Parse items in legacy mode, flagging them ``corrupted`` if it altered their line's numbers."""
    description = col("loss_item")
    loss_ids = col("loss_ids")
    ids_differ = sort_array(loss_ids) != sort_array(extract_loss_numbers(description))
    parsed = df.withColumns(
        {
            "loss_ids": extract_loss_numbers(description, legacy=True),
            "loss_type": loss_type(description, legacy=True),
        }
    ).withColumn(
        "corrupted", ~is_simple_description(description, legacy=True) & ids_differ
    )
    # Referencing both columns here makes Spark evaluate them once per line, not once per item.
    items = explode(when(isnotnull("loss_type") & isnotnull("corrupted"), loss_ids))
    return parsed.select(
        "file_path", "line_no", items.alias("loss_id"), "loss_type", "corrupted"
    )


def parse_skipped_items(
    df: DataFrame, max_range: int = MAX_PLAUSIBLE_RANGE
) -> DataFrame:
    """Parse the items written as a range or after ``&``, which the regular load skips.

    A line with an invalid range also produces a row with the error in ``problem``.
    """

    def to_structs(values: Column, field: str) -> Column:
        template = expr("struct(int(null) as loss_id, string(null) as problem)")
        return transform(values, lambda value: template.withField(field, value))

    description = col("loss_item")
    candidates = trim_raw_columns(
        df.where(description.contains("-") | description.contains("&"))
    )
    results = concat(
        to_structs(extract_missed_numbers(description, max_range), "loss_id"),
        to_structs(find_range_errors(description, max_range), "problem"),
    )
    items = candidates.select(
        "*", loss_type(description).alias("loss_type"), inline(results)
    )
    return items.select(
        "file_path",
        "line_no",
        *TYPE_KEY,
        "loss_id",
        "loss_type",
        "loss_proof",
        "problem",
    )


def get_distinct_headings(df: DataFrame) -> DataFrame:
    """Trim and deduplicate headings per file. Headings with different counters remain separate."""
    return trim_raw_columns(df.select("file_path", *HEADING_COLUMNS)).distinct()


def parse_heading_counters(headings: DataFrame) -> DataFrame:
    """Return the file, category and five parsed counters for each heading."""
    return headings.select(
        "file_path", "category_name", *extract_counters(col("category_summary"))
    )


def find_rows_without_items(df: DataFrame) -> DataFrame:
    """Return the rows that produce no items, with a ``reason``: empty, no_digits or unparsed."""
    description = col("loss_item")
    reason = (
        when(is_blank(description), "empty")
        .when(~description.rlike(r"\d"), "no_digits")
        .otherwise("unparsed")
    )
    has_items = when(is_simple_description(description), True).otherwise(
        size(extract_loss_numbers(description)) > 0
    )
    return df.where(~has_items).withColumn("reason", reason)


def cast_with_failure_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim and cast ``df`` to ``spec``; ``failed_values`` counts the values nulled by the cast."""
    dtypes = dict(df.dtypes)
    cast_cols = [
        name for name, dtype in spec.columns.items() if dtypes.get(name, dtype) != dtype
    ]
    not_null_flags = {f"_had_{name}": isnotnull(name) for name in cast_cols}
    failures = [(col(f"_had_{name}") & isnull(name)).cast("int") for name in cast_cols]
    typed = conform_to_schema(
        trim_raw_columns(df).withColumns(not_null_flags), spec, keep=not_null_flags
    )
    return typed.withColumn(
        "failed_values", reduce(operator.add, failures, lit(0))
    ).drop(*not_null_flags)


def count_quoted_name_mentions(delivery: Delivery) -> DataFrame:
    """Count mentions of each quoted name per list and type, with the first and last date seen."""
    mentions = (
        trim_raw_columns(delivery.rows.where(col("loss_item").contains("'")))
        .select(
            "file_path",
            "type_name",
            explode(quoted_names(col("loss_item"))).alias("text"),
        )
        .groupBy("file_path", "type_name", trim("text").alias("quoted_name"))
        .count()
        .where(col("quoted_name") != "")
    )
    return (
        delivery.stamp(mentions, SNAPSHOT_KEY)
        .groupBy(*LIST_KEY, "type_name", "quoted_name")
        .agg(
            F.sum("count").alias("n_mentions"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
        )
    )


def parse_loss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each free-text description into one row per loss number, with its loss type."""
    raw_df = read_table(spark, data_dir, SNAPSHOT_ROWS)
    return explode_items(trim_raw_columns(raw_df)).select(
        "file_path", "line_no", *TYPE_KEY, "loss_id", "loss_type", "loss_proof"
    )


def parse_loss_items_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse in legacy mode, which reads numbers before a space as 1, and flag corrupted lines."""
    return parse_legacy_items(read_table(spark, data_dir, SNAPSHOT_ROWS))


def recover_overlooked_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the losses written as ``3-5`` or ``3 & 4``, which the item parser skips."""
    return parse_skipped_items(read_table(spark, data_dir, SNAPSHOT_ROWS))


def parse_category_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five counters of each distinct heading per file, without validating file names."""
    return parse_heading_counters(
        get_distinct_headings(read_table(spark, data_dir, SNAPSHOT_ROWS))
    )


def quarantine_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that the item parser would silently drop, each with a reason."""
    rejected = find_rows_without_items(
        read_table(spark, data_dir, SNAPSHOT_ROWS)
    ).select("file_path", "line_no", "reason", "type_name", "loss_item", "loss_proof")
    return keep(rejected, "quarantined-descriptions")


def conform_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshot rows cast to the ``TYPED_ROWS`` schema, without failing on invalid values."""
    raw_df = read_table(spark, data_dir, SNAPSHOT_ROWS)
    return keep(cast_with_failure_counts(raw_df, TYPED_ROWS), "typed-rows")


def extract_quoted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the vessel and unit names quoted in descriptions, which the load discards."""
    return count_quoted_name_mentions(read_pending_snapshots(spark, data_dir))
