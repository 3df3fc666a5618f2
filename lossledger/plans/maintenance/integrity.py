"""Find stored rows that violate a constraint, so they can be fixed before it is enforced."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from lossledger.operators.constraints import (
    any_null,
    find_primary_key_violations,
    find_orphan_rows,
    find_duplicate_keys,
    find_null_violations,
)
from lossledger.operators.grouping import union_by_name
from lossledger.schema import (
    LOSS_ITEM,
    PROOFS,
    OBSERVATION_KEY,
    SNAPSHOT_KEY,
    SUMMARY,
    TYPE_KEY,
    ConfigurationError,
    TableSpec,
)
from lossledger.sources.tables import read_table

# Stricter versions of the store's table specs, used by the checks below.
NOT_NULL_LOSS_ITEM = replace(
    LOSS_ITEM, not_null=(*TYPE_KEY, "loss_id", "loss_type", "proof_id")
)
PRIMARY_KEY_LOSS_ITEM = replace(LOSS_ITEM, primary_key=OBSERVATION_KEY)
UNIQUE_SUMMARY = replace(SUMMARY, unique=((*SNAPSHOT_KEY, "category_name"),))


def count_violations(
    tables: Mapping[str, DataFrame], specs: Iterable[TableSpec]
) -> DataFrame:
    """Count the rows that must be deleted or updated to satisfy each declared constraint."""
    results = [
        counts for spec in specs for counts in _count_table_violations(tables, spec)
    ]
    if not results:
        raise ConfigurationError("the tables declare no constraint")
    return union_by_name(results)


def _count_table_violations(
    tables: Mapping[str, DataFrame], spec: TableSpec
) -> Iterator[DataFrame]:
    """Count violations with one scan of each key's columns. The first scan also counts nulls."""

    def build_check(kind: str, columns: Sequence[str], n_violations: Column) -> Column:
        return struct(
            lit(spec.name).alias("table_name"),
            lit(kind).alias("constraint_kind"),
            lit(",".join(columns)).alias("column_names"),
            zeroifnull(F.sum(n_violations)).alias("n_violations"),
        )

    def aggregate_checks(key_counts: DataFrame, checks: list[Column]) -> DataFrame:
        return key_counts.agg(array(*checks).alias("findings")).select(
            inline("findings")
        )

    df, required = tables[spec.name], spec.required
    for key in spec.unique_keys or ([()] if required else []):
        null_counts = (count_if(isnull(name)).alias(f"_no_{name}") for name in required)
        checks = [
            build_check("not_null", [name], col(f"_no_{name}")) for name in required
        ]
        if key:
            checks.append(
                build_check("unique", key, when(~any_null(key), col("_rows") - 1))
            )
        yield aggregate_checks(
            df.groupBy(*key).agg(count("*").alias("_rows"), *null_counts), checks
        )
        required = ()
    for fk in spec.foreign_keys:
        parent_keys = tables[fk.parent_table].select(
            col(fk.parent_column).alias(fk.column)
        )
        reference_counts = df.groupBy(fk.column).agg(count("*").alias("_rows")).dropna()
        orphans = reference_counts.join(parent_keys.distinct(), fk.column, "left_anti")
        yield aggregate_checks(
            orphans, [build_check("foreign_key", [fk.column], col("_rows"))]
        )


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each constraint of a strict schema."""
    specs = (UNIQUE_SUMMARY, PROOFS, PRIMARY_KEY_LOSS_ITEM)
    return count_violations(
        {spec.name: read_table(spark, data_dir, spec) for spec in specs}, specs
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored losses that would violate not-null constraints, with the offending columns."""
    return find_null_violations(
        read_table(spark, data_dir, LOSS_ITEM), NOT_NULL_LOSS_ITEM
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate summary keys, distinguishing exact duplicates from conflicting rows."""
    (key,) = UNIQUE_SUMMARY.unique
    return find_duplicate_keys(read_table(spark, data_dir, SUMMARY), key)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a composite primary key on the stored losses for duplicates and nulls."""
    return find_primary_key_violations(
        read_table(spark, data_dir, LOSS_ITEM), PRIMARY_KEY_LOSS_ITEM
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored losses with an orphan proof id; the foreign key is declared but not enforced."""
    (fk,) = LOSS_ITEM.foreign_keys
    return find_orphan_rows(
        read_table(spark, data_dir, LOSS_ITEM), fk, read_table(spark, data_dir, PROOFS)
    )
