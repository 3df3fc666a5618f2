"""Storage layout optimisations: a star schema, file compaction and clustering for lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from lossledger.functions.dates import date_sort_key
from lossledger.operators.grouping import union_by_name
from lossledger.operators.joins import Dimension
from lossledger.operators.numbering import assign_ids
from lossledger.operators.partitioning import range_partition_and_sort
from lossledger.schema import LIST_KEY, LOSS_ITEM, TYPE_KEY, TableSpec, text_columns
from lossledger.scratch import PARQUET_OPTIONS, materialise, output_folder
from lossledger.sources.store import Store
from lossledger.sources.tables import read_table, create_working_store

# Each dimension table lists its surrogate key first, followed by its natural key.
DIMENSIONS = (
    TableSpec("lists", {"list_id": "bigint", **text_columns(*LIST_KEY)}),
    TableSpec("types", {"type_id": "bigint", **text_columns(*TYPE_KEY)}),
    TableSpec("loss_types", {"loss_type_id": "bigint", "loss_type": "string"}),
)
LOSS_FACTS = TableSpec(
    "loss_facts",
    {
        "as_of": "string",
        **dict.fromkeys(["list_id", "type_id", "loss_type_id"], "bigint"),
        "loss_id": "int",
        "proof_id": "bigint",
    },
)

STANDARD_LOOKUPS = {
    "as_of": "2024-03-01",
    "category_name": "Troop Carriers",
    "type_name": "Unidentified tank",
    "loss_type": "captured",
}


def write_star_schema(store: Store) -> None:
    """Split the store's losses into three dimensions and a fact table, in one commit."""
    facts = store.read(LOSS_ITEM.name)
    natural_keys = materialise(
        facts.select(*LIST_KEY, *TYPE_KEY, "loss_type").distinct(), "names"
    )
    with store.transaction():
        store.create_tables([*DIMENSIONS, LOSS_FACTS])
        for spec in DIMENSIONS:
            id_column, *key = spec.columns
            store.overwrite(
                spec.name,
                assign_ids(natural_keys.select(*key).distinct(), key, id_column),
            )
            facts = Dimension.stored(store.read(spec.name), key).join(facts).drop(*key)
        store.overwrite(LOSS_FACTS.name, facts)


def count_facts_per_type(store: Store) -> DataFrame:
    """Count the facts, distinct lists and distinct loss types for each type in the star schema."""
    combinations = (
        store.read(LOSS_FACTS.name)
        .groupBy("type_id", "list_id", "loss_type_id")
        .count()
    )
    counts = combinations.groupBy("type_id").agg(
        F.sum("count").alias("n_facts"),
        count_distinct("list_id").alias("n_lists"),
        count_distinct("loss_type_id").alias("n_loss_types"),
    )
    return (
        store.read("types").join(counts, "type_id").select(*TYPE_KEY, *counts.columns)
    )


def compact_files(store: Store) -> None:
    """Compact every table into evenly sized files, sorted by its indexed columns if any.

    Each load adds new files, so frequent small loads leave many small files. After compaction, a
    filter on the leading indexed columns, such as a date, skips all but a few files.
    """
    with store.transaction():
        for table in store.tables:
            store.compact(table)


class LookupTable:
    """A Parquet table at ``path`` whose layout emulates the indexes declared in ``spec``.

    The table is partitioned by date, so a date lookup reads a single partition. Within a date, rows
    are range-partitioned and sorted by the other indexed columns, so Parquet's statistics and
    dictionaries let a lookup skip most files, row groups and pages.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec = LOSS_ITEM
    ) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec

    def write(self, df: DataFrame) -> None:
        with_date_key = df.withColumn("date_folder", date_sort_key(col("as_of")))
        clustered = range_partition_and_sort(
            with_date_key, ["date_folder", *self.spec.indexed]
        )
        clustered.write.options(**PARQUET_OPTIONS).partitionBy("date_folder").parquet(
            self.path
        )

    def find(self, filters: Mapping[str, object]) -> DataFrame:
        """Union the rows matching each equality filter, with a leading ``lookup_column`` label."""
        table = self.spark.read.schema(f"{self.spec.ddl}, date_folder int").parquet(
            self.path
        )
        results = []
        for column, value in filters.items():
            predicate = col(column) == value
            if column == "as_of":
                predicate &= col("date_folder") == date_sort_key(lit(value))
            label = lit(column).alias("lookup_column")
            results.append(table.where(predicate).select(label, *self.spec.columns))
        return union_by_name(results)


def normalise_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restructure the wide loss table into small dimensions and a narrow fact table."""
    store = create_working_store(spark, data_dir, LOSS_ITEM)
    write_star_schema(store)
    return count_facts_per_type(store)


def indexed_loss_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored losses by date, category, type and fate, then run a lookup on each."""
    table = LookupTable(spark, output_folder(spark, "loss-lookups"))
    table.write(read_table(spark, data_dir, LOSS_ITEM))
    return table.find(STANDARD_LOOKUPS)
