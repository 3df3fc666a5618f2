"""Reduce shuffle size by sending values shared by nearby rows once instead of once per row.

A *bundle* represents rows with the same keys and stores their other columns as equal-length
arrays. Parquet compresses repeated values very well, so without bundling a shuffle can be many
times the size of its input. Rows with unique keys become single-element bundles.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from lossledger.operators.joins import Dimension
from lossledger.operators.partitioning import tasks_for
from lossledger.scratch import save

# Pickle this module by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Input bytes a task buffers at a time, which also bounds the size of a bundle.
CHUNK_BYTES = 2**26
BUNDLES_PER_BATCH = 4096

# Maximum keys per block. A block's lookup results are shuffled as one array, indexed by slot.
SLOTS_PER_BLOCK = 512

# Each task's block IDs start at a multiple of this.
BLOCKS_PER_TASK = 2**32


def bundle(
    df: DataFrame,
    array_cols: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
    repeats: bool = True,
) -> DataFrame:
    """Collect ``array_cols`` into arrays, grouping by all other columns; nulls compare equal.

    There is no shuffle, so a group may produce several bundles. ``collect_list`` would sort and
    spill all of a task's rows. With ``repeats=False``, rows are deduplicated within each bundle.
    """

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunk_batches(batches, chunk_bytes):
            if not repeats:
                table = table.group_by(table.column_names, use_threads=False).aggregate(
                    []
                )
            yield from _bundle_table(table, array_cols).to_batches(BUNDLES_PER_BATCH)

    return df.mapInArrow(bundle_partition, _bundle_schema(dict(df.dtypes), array_cols))


def unbundle(bundles: DataFrame, array_cols: Sequence[str]) -> DataFrame:
    """Explode ``bundles`` back into rows, keeping duplicates, with ``array_cols`` last."""
    return bundles.select(
        *bundles.drop(*array_cols).columns, inline(arrays_zip(*array_cols))
    )


@dataclass(frozen=True)
class BundledLookup:
    """An inner join of rows that repeat across join keys to a table too large to broadcast.

    Shuffling by join key would send every row and split up the repeated values. Instead, each task
    dictionary-encodes its keys as a ``_slot`` in a task-local ``_block``, and ``bundles`` store
    those slots. Only the keys are joined to the table, and the matches are collected into each
    block's ``entries``. A block never exceeds one input chunk, regardless of key skew.
    """

    bundles: DataFrame
    listed: tuple[str, ...]
    entries: DataFrame
    n_tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        dimension: Dimension,
        array_cols: Sequence[str] = (),
        chunk_bytes: int = CHUNK_BYTES,
    ) -> BundledLookup:
        """Bundle rows that differ only in ``array_cols`` and the single key of ``dimension``."""
        (join_key,), array_cols = dimension.keys, ("_slot", *array_cols)
        # Slots depend on row order, so both sides must read the same materialised result.
        saved = save(
            _bundle_in_blocks(df, join_key, array_cols, chunk_bytes),
            "bundles",
            n_bundled=zeroifnull(F.sum(array_size("_slot"))),
        )
        n_tasks = tasks_for(df.sparkSession, saved.measures["n_bundled"])
        slots = saved.rows.select(
            "_block", posexplode("_keys").alias("_slot", join_key)
        )
        # The literal preserves the match count when the table has only its key column.
        entry = struct(
            lit(True).alias("_found"), *dimension.rows.drop(join_key).columns
        )
        packed = replace(
            dimension, rows=dimension.rows.select(join_key, entry.alias("_entry"))
        )
        sorted_matches = sort_array(collect_list(struct("_slot", "_matches")))
        entries = (
            packed.join(slots, "left")
            .repartition(n_tasks, "_block")
            .groupBy("_block", "_slot")
            .agg(collect_list("_entry").alias("_matches"))
            .groupBy("_block")
            .agg(sorted_matches["_matches"].alias("_entries"))
        )
        return cls(
            saved.rows.where(isnotnull("_slot")).drop("_keys"),
            array_cols,
            entries,
            n_tasks,
        )

    def place(self, bundles: DataFrame) -> DataFrame:
        """Co-partition ``bundles``, or rows derived from them, with ``entries`` by block."""
        return bundles.repartition(self.n_tasks, "_block")

    def unbundle(self, partitioned: DataFrame) -> DataFrame:
        """Explode bundles from :meth:`place` and join in the dimension's non-key columns."""
        joined = unbundle(partitioned, self.listed).join(
            self.entries.hint("shuffle_hash"), "_block"
        )
        left_cols = joined.drop("_block", "_slot", "_entries").columns
        return joined.select(*left_cols, inline(get("_entries", col("_slot")))).drop(
            "_found"
        )


def _bundle_in_blocks(
    df: DataFrame, join_key: str, array_cols: Sequence[str], chunk_bytes: int
) -> DataFrame:
    """Bundle rows with ``join_key`` encoded as slots, plus a ``_keys`` dictionary row per block."""

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_block = TaskContext.get().partitionId() * BLOCKS_PER_TASK
        for table in _chunk_batches(batches, chunk_bytes):
            keys = (
                table[join_key]
                .combine_chunks()
                .dictionary_encode(null_encoding="encode")
            )
            blocks, slots = np.divmod(keys.indices.to_numpy(), SLOTS_PER_BLOCK)
            table = table.drop_columns(join_key).append_column(
                "_slot", pa.array(slots, pa.int32())
            )
            table = table.append_column(
                "_block", pa.array(next_block + blocks.astype(np.int64))
            )
            bundles = _bundle_table(table, array_cols)

            starts = range(0, len(keys.dictionary), SLOTS_PER_BLOCK)
            block_ids = pa.array(
                range(next_block, next_block + len(starts)), pa.int64()
            )
            block_keys = pa.ListArray.from_arrays(
                [*starts, len(keys.dictionary)], keys.dictionary
            )
            tables = [bundles, pa.table({"_block": block_ids, "_keys": block_keys})]
            combined = pa.concat_tables(tables, promote_options="default")
            yield from combined.to_batches(BUNDLES_PER_BATCH)
            next_block += len(starts)

    types = dict(df.dtypes) | {"_slot": "int", "_block": "bigint"}
    key_type = types.pop(join_key)
    return df.mapInArrow(
        bundle_partition,
        f"{_bundle_schema(types, array_cols)}, _keys array<{key_type}>",
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    chunk, n_bytes = [], 0
    for batch in filter(len, batches):
        chunk.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= chunk_bytes:
            yield pa.Table.from_batches(chunk)
            chunk, n_bytes = [], 0
    if chunk:
        yield pa.Table.from_batches(chunk)


def _bundle_table(table: pa.Table, array_cols: Sequence[str]) -> pa.Table:
    keys = [name for name in table.column_names if name not in array_cols]
    indexed = table.select(keys).append_column(
        "_row", pa.array(np.arange(table.num_rows))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
    row_indices = groups["_row_list"].combine_chunks()
    values = (
        table[name].combine_chunks().take(row_indices.values) for name in array_cols
    )
    arrays = [
        pa.ListArray.from_arrays(row_indices.offsets, column) for column in values
    ]
    return pa.table([*groups.select(keys).columns, *arrays], [*keys, *array_cols])


def _bundle_schema(types: Mapping[str, str], array_cols: Sequence[str]) -> str:
    """Return the DDL schema of the bundles for input columns with the given ``types``."""
    key_fields = [
        f"`{name}` {sql_type}"
        for name, sql_type in types.items()
        if name not in array_cols
    ]
    return ", ".join(
        [*key_fields, *(f"`{name}` array<{types[name]}>" for name in array_cols)]
    )
