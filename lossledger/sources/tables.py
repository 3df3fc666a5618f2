"""Read the input tables of the named queries from a data directory.

A data directory contains ``snapshot_rows.parquet``, ``inbox_lines.parquet`` and ``name_rules.parquet``,
each a file or a directory. Either the store's tables sit alongside them as ``stored_summary.parquet``,
``stored_proofs.parquet`` and ``stored_losses.parquet``, or the directory is itself a
:class:`~lossledger.sources.store.Store`. A query requires only the tables it reads.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lossledger.operators.metadata import Rule, snapshot_rules
from lossledger.schema import NAME_RULES, SNAPSHOT_ROWS, TableSpec
from lossledger.scratch import output_folder
from lossledger.sources.delivery import Delivery, receive_delivery
from lossledger.sources.store import Store, read_parquet

log = logging.getLogger(__name__)

STORED_TABLE_NAMES = {
    "summary": "stored_summary",
    "proofs": "stored_proofs",
    "loss_item": "stored_losses",
}


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read_parquet(spark, *_resolve_table_paths(spark, data_dir, spec))


def read_rules(spark: SparkSession, data_dir: str) -> tuple[Rule, ...]:
    """Read the rules that derive as_of, conflict and party from a filename."""
    return snapshot_rules(read_table(spark, data_dir, NAME_RULES))


def read_pending_snapshots(spark: SparkSession, data_dir: str) -> Delivery:
    """Read the snapshot rows waiting to be loaded, accepting or rejecting each file by its name."""
    return receive_delivery(
        spark, read_table(spark, data_dir, SNAPSHOT_ROWS), read_rules(spark, data_dir)
    )


def shallow_clone_tables(
    store: Store, data_dir: str, specs: Iterable[TableSpec]
) -> None:
    """Create the tables missing from ``store`` as shallow clones of those in a data directory.

    Clones reference the source files and never modify them, so the cost is independent of table size.
    """
    sources = [_resolve_table_paths(store.spark, data_dir, spec) for spec in specs]
    store.create_tables(
        [spec for spec, _ in sources], {spec.name: paths for spec, paths in sources}
    )


def create_working_store(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Store:
    """Create a store in the shared directory, initialised with shallow clones of the given tables."""
    store = Store(spark, output_folder(spark, "store"))
    shallow_clone_tables(store, data_dir, specs)
    log.info("working on a store in %s", store.root)
    return store


def _resolve_table_paths(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[TableSpec, list[str]]:
    store = Store(spark, data_dir)
    if spec.name in store.tables:
        return replace(spec, columns=store.spec(spec.name).columns), store.paths(
            spec.name
        )
    return spec, [f"{data_dir}/{STORED_TABLE_NAMES.get(spec.name, spec.name)}.parquet"]
