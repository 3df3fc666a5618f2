"""A store of Parquet tables with atomic commits.

Spark writes every change to a new folder under ``data/``. The change becomes visible only when a
numbered JSON file under ``_commits/`` lists that folder, so readers never see a partial write
and a failed job leaves every table unchanged. Data files are immutable and never deleted.
Dated tables are partitioned by date within each write, so each date can be read or replaced
independently. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, regexp_replace

from lossledger.filesystem import HadoopPath
from lossledger.functions.dates import date_sort_key
from lossledger.operators.columns import conform_to_schema
from lossledger.operators.constraints import filter_insertable_rows
from lossledger.operators.counting import RowCounter
from lossledger.operators.joins import Dimension
from lossledger.operators.numbering import assign_ids
from lossledger.operators.partitioning import SaltingSpec, range_partition_and_sort
from lossledger.schema import ConfigurationError, TableSpec
from lossledger.scratch import PARQUET_OPTIONS

log = logging.getLogger(__name__)

DATE_PARTITION_COLUMN = "day_folder"


@dataclass(frozen=True)
class InsertResult:
    """The input (``offered``) rows and inserted rows of an insert, with their counts."""

    offered: DataFrame
    inserted: DataFrame
    n_offered: int
    n_inserted: int

    @property
    def counts(self) -> dict[str, int]:
        return {
            "offered": self.n_offered,
            "inserted": self.n_inserted,
            "ignored": self.n_offered - self.n_inserted,
        }


class Store:
    """The tables under ``root`` as of their latest commit. A new folder is an empty store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, root).qualified()
        self._commits = HadoopPath(spark, self.root) / "_commits"
        self.version = self._latest_version()
        self._state = self._state_at(self.version)
        self._in_transaction = False

    @property
    def tables(self) -> list[str]:
        return list(self._state["tables"])

    def spec(self, table: str) -> TableSpec:
        return TableSpec.from_json(self._entry(table)["spec"])

    def paths(self, table: str, since: int = 0) -> list[str]:
        """List a table's Parquet folders and files, or only those added after version ``since``."""
        previous_paths = set(
            self._state_at(since)["tables"].get(table, {}).get("paths", ())
        )
        return [
            self._absolute(path)
            for path in self._entry(table)["paths"]
            if path not in previous_paths
            and posixpath.dirname(path) not in previous_paths
        ]

    def read(self, table: str, since: int = 0) -> DataFrame:
        """Read a table's rows, or only those written after version ``since``."""
        return read_parquet(self.spark, self.spec(table), self.paths(table, since))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block atomically, or roll back on error. Reads in it see pending changes."""
        previous_state = deepcopy(self._state)
        is_outermost = not self._in_transaction
        self._in_transaction = True
        try:
            yield
            if is_outermost and self._state != previous_state:
                self._commit_file(self.version + 1).create_text(
                    json.dumps(self._state, indent=1)
                )
                self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = not is_outermost

    def create_tables(
        self,
        specs: Iterable[TableSpec],
        initial_paths: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Create tables that do not exist yet; existing tables keep their schema and data.

        ``initial_paths`` maps a table to the Parquet paths it starts with. They are referenced
        rather than copied and are never modified, so a shallow clone of any size is cheap.
        """
        with self.transaction():
            for spec in specs:
                sources = [
                    HadoopPath(self.spark, path)
                    for path in (initial_paths or {}).get(spec.name, ())
                ]
                if missing := [str(path) for path in sources if not path.exists()]:
                    raise FileNotFoundError(
                        f"table {spec.name} cannot start from {missing}"
                    )
                paths = [path.qualified() for path in sources]
                entry = {"spec": spec.to_json(), "paths": paths, "last_id": None}
                self._state["tables"].setdefault(spec.name, entry)

    def insert(
        self,
        table: str,
        df: DataFrame,
        order_by: Sequence[str] = (),
        within: Dimension | None = None,
        estimates_df: DataFrame | None = None,
    ) -> InsertResult:
        """Append rows, ignoring those that violate a not-null or unique constraint.

        Among rows with the same key, the first by ``order_by`` is inserted; ``order_by`` may name
        columns that are not in the table. An ``auto_id`` column gets ids the table has never used.

        ``within`` lists all values that ``df`` has in some columns of the table's only unique key.
        This identifies the existing rows that may conflict, so ``df`` need not be materialised.
        If ``estimates_df`` also gives the approximate ``n_rows`` per ``as_of``, a single shuffle
        handles both conflict detection and date partitioning for a dated table.
        """
        spec = self.spec(table)
        allowed_columns = {*spec.columns, *order_by} - {spec.auto_id}
        if invalid_columns := [
            name for name in df.columns if name not in allowed_columns
        ]:
            raise ConfigurationError(
                f"cannot insert columns {invalid_columns} into table {table}"
            )
        columns = [name for name in spec.columns if name != spec.auto_id]
        typed_df = conform_to_schema(df, spec, keep=order_by).select(
            *dict.fromkeys([*order_by, *columns])
        )

        with self.transaction():
            if not (spec.required or spec.unique_keys or spec.auto_id):
                input_df, n_input = inserted_df, n_inserted = self._add(table, typed_df)
            elif within is not None and len(spec.unique_keys) == 1 and not spec.auto_id:
                existing_df = within.select().join(
                    within.in_range(self.read(table)), "left_semi"
                )
                counter = RowCounter(typed_df)
                salting = _plan_date_salting(spec, estimates_df, existing_df)
                valid_df = filter_insertable_rows(
                    counter.rows,
                    existing_df,
                    spec.required,
                    spec.unique_keys,
                    slicing=salting,
                )
                inserted_df, n_inserted = self._add(
                    table, valid_df, placed=salting is not None
                )
                input_df, n_input = typed_df, counter.total()
            else:
                batch, valid_df = self._admit(table, typed_df)
                inserted_df, n_inserted = self._add(table, valid_df)
                input_df, n_input = batch.rows, batch.n_rows
        result = InsertResult(
            input_df.select(columns), inserted_df, n_input, n_inserted
        )
        log.info("table %s: %s", table, result.counts)
        return result

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the table without checking constraints. ``df`` may derive from the table."""
        with self.transaction():
            self._set_paths(table, [])
            self._add(table, df)

    def compact(self, table: str) -> None:
        """Rewrite a table into evenly sized files, sorted by its indexed columns if it has any."""
        df = self.read(table)
        order_by = self.spec(table).indexed
        with self.transaction():
            self._set_paths(table, [])
            self._add(table, df if order_by else df.hint("rebalance"), order_by)

    def rewrite(
        self,
        table: str,
        paths: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the rows under ``paths`` using ``transform``, without checking constraints."""
        replaced_paths, current_paths = set(paths), []
        parents = set(map(posixpath.dirname, paths))
        for path in self.paths(table):
            current_paths += self._entries_of(path) if path in parents else [path]
        with self.transaction():
            self._set_paths(
                table, [path for path in current_paths if path not in replaced_paths]
            )
            self._add(
                table, transform(read_parquet(self.spark, self.spec(table), paths))
            )

    def delete(self, table: str, keys: Dimension) -> None:
        """Delete rows matching ``keys``, rewriting only the affected date partitions or files."""
        if not self.paths(table):
            return
        rewrite_path = regexp_replace(
            input_file_name(), rf"(/{DATE_PARTITION_COLUMN}=-?\d+)/[^/]+$", "$1"
        ).alias("unit")
        keys = keys.select()
        candidates_df = keys.in_range(self.read(table)).select(*keys.keys, rewrite_path)
        paths_df = keys.join(candidates_df, "left_semi").select("unit").distinct()
        if affected_paths := sorted(
            _normalise_file_uri(row.unit) for row in paths_df.collect()
        ):
            self.rewrite(table, affected_paths, lambda df: keys.join(df, "left_anti"))

    def sizes(self, table: str) -> dict[str, int]:
        """Return the row count for each of a table's paths."""
        row_counts = self._entry(table).get("sizes", {})
        spec = self.spec(table)
        return {
            path: row_counts.get(self._relative(path))
            or read_parquet(self.spark, spec, [path]).count()
            for path in self.paths(table)
        }

    def superseded(self) -> list[str]:
        """List unreferenced data folders. They are safe to delete once no job is using the store."""
        active_paths = {path for table in self.tables for path in self.paths(table)}
        parents = set(map(posixpath.dirname, active_paths))
        data_root = f"{self.root}/data"
        write_dirs = [
            path
            for table in self._entries_of(data_root)
            for path in self._entries_of(table)
        ]
        children = (
            child
            for path in write_dirs
            if path in parents
            for child in self._entries_of(path)
        )
        folders = [
            *write_dirs,
            *(
                child
                for child in children
                if posixpath.basename(child).startswith(DATE_PARTITION_COLUMN)
            ),
        ]
        return [
            folder
            for folder in folders
            if folder not in active_paths and folder not in parents
        ]

    def last_id(self, table: str) -> int:
        """Return the highest id the table has ever held; new rows get higher ids."""
        entry = self._entry(table)
        if entry["last_id"] is None:
            max_id = self.read(table).agg(F.max(self.spec(table).auto_id)).first()[0]
            entry["last_id"] = max(max_id or 0, 0)
        return entry["last_id"]

    def last_batch(self, stream: str) -> int:
        """Return the id of the last micro-batch committed by ``stream``, or -1 if there is none."""
        return self._state["streams"].get(stream, -1)

    def record_batch(self, stream: str, batch_id: int) -> None:
        with self.transaction():
            self._state["streams"][stream] = batch_id

    def _admit(self, table: str, df: DataFrame) -> tuple[Dimension, DataFrame]:
        """Return the materialised batch and its insertable rows, ranked by their column values.

        A row can only conflict with existing rows that match on the columns common to all keys.
        A small batch is broadcast, so only potential conflicts are shuffled, not the whole table.
        """
        spec = self.spec(table)
        required = [name for name in spec.required if name != spec.auto_id]
        keys = [key for key in spec.unique_keys if spec.auto_id not in key]
        join_keys = [
            name for name in spec.columns if keys and all(name in key for key in keys)
        ]

        batch = Dimension.computed(df, join_keys, f"offered-{table}")
        existing_df = batch.in_range(self.read(table))
        if join_keys and batch.is_small:
            existing_df = batch.select().join(existing_df, "left_semi")

        valid_df = filter_insertable_rows(batch.rows, existing_df, required, keys)
        if spec.auto_id:
            valid_df = assign_ids(
                valid_df, df.columns, spec.auto_id, self.last_id(table)
            )
        return batch, valid_df

    def _add(
        self,
        table: str,
        df: DataFrame,
        order_by: Sequence[str] = (),
        placed: bool = False,
    ) -> tuple[DataFrame, int]:
        """Append ``df``, sorted by any ``order_by``. Return the rows as read back and their count.

        ``placed`` means that ``df`` is already clustered by date and needs no rebalancing.
        """
        spec, entry = self.spec(table), self._entry(table)
        folder = self._absolute(f"data/{table}/{uuid4().hex}")
        metrics = Observation()
        df = conform_to_schema(df, spec)
        partition_by = [DATE_PARTITION_COLUMN] if spec.is_dated else []
        if partition_by:
            df = df.withColumn(
                DATE_PARTITION_COLUMN, date_sort_key(col("as_of").cast("string"))
            )
        if order_by:
            df = range_partition_and_sort(df, [*partition_by, *order_by])
        elif partition_by and not placed:
            # Rebalance to minimise the file count per date and split large dates across tasks.
            df = df.hint("rebalance", DATE_PARTITION_COLUMN)

        max_id = F.max(col(spec.auto_id) if spec.auto_id else lit(0)).alias("last_id")
        observed_df = df.observe(metrics, count(lit(1)).alias("n_rows"), max_id)
        observed_df.write.options(**PARQUET_OPTIONS).partitionBy(partition_by).parquet(
            folder
        )
        n_rows = metrics.get["n_rows"]
        new_paths = self._entries_of(folder) if partition_by else [folder]
        if spec.auto_id:
            entry["last_id"] = max(self.last_id(table), metrics.get["last_id"] or 0)
        if n_rows:
            entry["paths"] += map(self._relative, new_paths)
        if n_rows and not partition_by:
            entry.setdefault("sizes", {})[self._relative(folder)] = n_rows
        return read_parquet(self.spark, spec, new_paths), n_rows

    def _set_paths(self, table: str, paths: list[str]) -> None:
        # Record the highest id before removing rows so that deleted ids are never reused.
        if self.spec(table).auto_id:
            self.last_id(table)
        entry = self._entry(table)
        rel_paths = list(map(self._relative, paths))
        sizes = entry.get("sizes", {})
        entry.update(
            paths=rel_paths,
            sizes={path: sizes[path] for path in rel_paths if path in sizes},
        )

    def _entries_of(self, folder: str) -> list[str]:
        names = HadoopPath(self.spark, folder).names()
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self._state["tables"]:
            raise ConfigurationError(f"the store at {self.root} has no table {table}")
        return self._state["tables"][table]

    def _absolute(self, path: str) -> str:
        return f"{self.root}/{path}" if path.startswith("data/") else path

    def _relative(self, path: str) -> str:
        is_in_store = path.startswith(f"{self.root}/data/")
        return path.removeprefix(f"{self.root}/") if is_in_store else path

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; gapless numbering avoids a file listing."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return (
            bisect_left(range(upper), True, upper // 2 + 1, upper, key=is_missing) - 1
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return self._commits / f"{version:010d}.json"

    def _state_at(self, version: int) -> dict[str, Any]:
        if version == 0:
            return {"tables": {}, "streams": {}}
        return json.loads(self._commit_file(version).read_text())


def read_parquet(
    spark: SparkSession, spec: TableSpec, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet with the table's schema, or return an empty DataFrame if there are no paths."""
    if not paths:
        return conform_to_schema(spark.range(1).select().limit(0), spec)
    return spark.read.schema(spec.ddl).parquet(*paths)


def _plan_date_salting(
    spec: TableSpec, estimates_df: DataFrame | None, existing_df: DataFrame
) -> SaltingSpec | None:
    """Plan salting from estimated and existing row counts, if the unique key includes ``as_of``."""
    if estimates_df is None or not spec.is_dated or "as_of" not in spec.unique_keys[0]:
        return None
    existing_counts_df = existing_df.select(col("as_of").cast("string"), lit(1))
    return SaltingSpec.fitting(
        estimates_df.select("as_of", "n_rows").union(existing_counts_df), "as_of"
    )


def _normalise_file_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to Hadoop's qualified path format."""
    return unquote(uri).replace(":///", ":/", 1)
