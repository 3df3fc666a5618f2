"""Extract file name metadata from delivered files and validate their CSV structure."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    size,
)

from lossledger.functions.text import base_name
from lossledger.operators.grouping import union_by_name
from lossledger.operators.metadata import (
    FragmentRule,
    Rule,
    fragments_by_column,
    resolve_filename_metadata,
    rule_columns,
    rules_from_config,
)
from lossledger.schema import (
    RAW_COLUMNS,
    INBOX_LINES,
    NAME_RULES,
    SNAPSHOT_KEY,
    SNAPSHOT_ROWS,
)
from lossledger.scratch import keep
from lossledger.sources.csv_reader import CsvFiles, inspect_headers, read_lines
from lossledger.sources.delivery import Source, receive_delivery
from lossledger.sources.tables import read_rules, read_table

log = logging.getLogger(__name__)

REPORTING_METADATA = {
    "generated": [
        {"column": "as_of", "method": "date_from_filename"},
        {"column": "party", "method": "resolve_from_filename"},
    ],
    "static": [
        {"column": "reported_on", "value": "as_of"},
        {"column": "lost_by", "value": "party"},
    ],
}


def add_file_metadata(
    df: DataFrame, rules: Sequence[Rule], strict: bool = False
) -> DataFrame:
    """Prepend file metadata columns, replacing any input columns with the same names.

    Files whose name cannot be resolved are logged and skipped, or raise an error if ``strict``.
    """
    files = df.select("file_path")
    delivery = receive_delivery(
        df.sparkSession, files, rules, required=(), strict_names=strict
    )
    return delivery.stamp(df, rule_columns(rules))


def count_rule_matches(df: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Count each name rule's matching files (``n_files``) and ambiguous matches (``n_ambiguous``)."""
    file_name = base_name(col("file_path"))
    files = df.select("file_path").distinct()
    match_dfs = []
    for column, fragments in fragments_by_column(name_rules).items():
        matched = files.select(
            map_keys(FragmentRule(column, fragments).matches(file_name)).alias("all")
        )
        match_dfs.append(
            matched.select(
                lit(column).alias("meta_column"),
                explode_outer("all").alias("fragment"),
                size("all").alias("n_matching"),
            )
        )
    return (
        union_by_name([name_rules.withColumn("n_matching", lit(0)), *match_dfs])
        .groupBy("meta_column", "fragment")
        .agg(
            F.max("meta_value").alias("meta_value"),
            count_if(col("n_matching") > 0).alias("n_files"),
            count_if(col("n_matching") > 1).alias("n_ambiguous"),
        )
        .where(isnotnull("meta_value"))
    )


def read_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Read the seven raw columns from CSV paths or a DataFrame of lines. Log unusable files."""
    csv = CsvFiles(
        source if isinstance(source, DataFrame) else read_lines(spark, source)
    )
    if csv.complaint:
        log.warning(csv.complaint)
    return csv.rows().select("file_path", "line_no", *RAW_COLUMNS)


def file_name_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date, conflict and party from each file name, with a reason for rejected names."""
    files = read_table(spark, data_dir, SNAPSHOT_ROWS).select("file_path").distinct()
    return resolve_filename_metadata(files, read_rules(spark, data_dir)).select(
        "file_path", *SNAPSHOT_KEY, "problem", isnull("problem").alias("accepted")
    )


def name_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files matched by each name rule to find unused or conflicting rules."""
    raw_df = read_table(spark, data_dir, SNAPSHOT_ROWS)
    return count_rule_matches(raw_df, read_table(spark, data_dir, NAME_RULES))


def stamp_configured_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add metadata to snapshot rows, derived from the file name or copied from other metadata."""
    fragments = fragments_by_column(read_table(spark, data_dir, NAME_RULES))
    rules = rules_from_config(REPORTING_METADATA, fragments)
    return add_file_metadata(read_table(spark, data_dir, SNAPSHOT_ROWS), rules)


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each inbox file's header for missing and duplicate columns before a load."""
    return inspect_headers(read_table(spark, data_dir, INBOX_LINES)).select(
        "file_path", "n_data_lines", "missing_columns", "doubled_columns", "usable"
    )


def read_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inbox files with varying column layouts into one DataFrame of raw string values."""
    return read_snapshots(spark, read_table(spark, data_dir, INBOX_LINES))


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed inbox lines (split, short or overlong) the reader silently accepts."""
    malformed_lines = CsvFiles(read_table(spark, data_dir, INBOX_LINES)).bad_lines()
    return keep(malformed_lines, "quarantined-lines")


def rejoin_torn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble inbox records split across two lines so that they can be loaded."""
    return CsvFiles(read_table(spark, data_dir, INBOX_LINES)).rejoined_rows()
