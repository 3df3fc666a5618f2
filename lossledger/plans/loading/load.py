"""Load snapshot files into store tables and CSV output."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossledger.operators.numbering import assign_ids
from lossledger.plans.loading.export import export_task
from lossledger.plans.loading.tasks import (
    LoadJob,
    Task,
    build_item_rows,
    get_refused_files,
)
from lossledger.schema import PROOFS, TableSpec, text_columns
from lossledger.sources.csv_writer import write_csv
from lossledger.sources.delivery import Delivery, Source, receive_delivery
from lossledger.sources.store import InsertResult, Store

REFUSED_FILES = TableSpec("refused_files", text_columns("file_path", "problem"))


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: each task paired with its input files, and the insert result per table."""

    turns: list[tuple[Task, Delivery]]
    tables: dict[str, InsertResult]

    @property
    def refused(self) -> DataFrame:
        return get_refused_files(self.turns)


def run_load(
    spark: SparkSession,
    source: Source,
    job: LoadJob,
    store: Store | None = None,
    output: str | None = None,
    *,
    named_folders: bool = False,
    strict_headers: bool = False,
    strict_names: bool = False,
    csv_options: Mapping[str, str] | None = None,
) -> LoadResult:
    """Validate each file in ``source`` and run the job's tasks on the accepted files.

    Files with an invalid header or name are rejected and logged, or raise an error if the matching
    strict option is set. See :func:`~lossledger.sources.delivery.receive_delivery` for supported
    ``source`` types, and :func:`load_delivery` for what is written.
    """
    delivery = receive_delivery(
        spark,
        source,
        job.rules,
        job.required_cells,
        strict_headers=strict_headers,
        strict_names=strict_names,
    )
    return load_delivery(
        delivery,
        job,
        store,
        output,
        named_folders=named_folders,
        csv_options=csv_options,
    )


def load_delivery(
    delivery: Delivery,
    job: LoadJob,
    store: Store | None = None,
    output: str | None = None,
    *,
    named_folders: bool = False,
    csv_options: Mapping[str, str] | None = None,
) -> LoadResult:
    """Run the job's tasks in order.

    With a ``store``, missing tables are created and each task's rows are inserted; a task that
    fails leaves its table unchanged. With an ``output`` folder, each task's rows are written as
    CSV with a header to ``<output>/<table>``, or to one folder per snapshot if ``named_folders``.
    Rejected files are recorded in both destinations as ``refused_files``. ``csv_options`` are
    passed to the writer for ``<output>/<table>``.
    """
    if store is None and output is None:
        raise ValueError(
            "give a store, an output folder or both; count_load does a dry run"
        )

    def write_output(task: Task, task_delivery: Delivery, df: DataFrame) -> None:
        if output is not None and named_folders:
            export_task(task_delivery, task, output, _read_stored_proofs(store))
        elif output is not None:
            write_csv(df, output, task.table, **csv_options or {})

    result = LoadResult(job.turns(delivery), {})
    if output is not None:
        write_csv(result.refused, output, REFUSED_FILES.name)
    if store is None:
        for task, task_delivery in result.turns:
            write_output(task, task_delivery, task.rows(task_delivery))
        return result

    prepare_store(store, job, result.refused)
    for task, task_delivery in result.turns:
        with store.transaction():
            result.tables[task.table] = insert_task(store, task, task_delivery)
            write_output(task, task_delivery, result.tables[task.table].offered)
    return result


def prepare_store(store: Store, job: LoadJob, refused: DataFrame) -> None:
    """Create the job's missing tables and append ``refused`` to the ``refused_files`` table."""
    with store.transaction():
        store.create_tables([*job.tables, REFUSED_FILES])
        store.insert(REFUSED_FILES.name, refused)


def insert_task(store: Store, task: Task, delivery: Delivery) -> InsertResult:
    """Insert one task's rows into its table. For custom task kinds, create the table if missing.

    Items are deduplicated on the unique key, keeping the first by arrival time, file and line.
    """
    if task.kind != "loss_item" or not store.spec(task.table).unique_keys:
        df = task.rows(
            delivery, _read_stored_proofs(store) if task.kind == "loss_item" else None
        )
        if task.own_kind:
            store.create_tables([TableSpec(task.table, dict(df.dtypes))])
        return store.insert(task.table, df)

    ranked = delivery.only(
        assign_ids(delivery.files.rows, ["arrived_at", "file_path"], "_file_no")
    )
    line_cols = [name for name in delivery.rows.columns if name == "line_no"]
    metadata_cols = [*task.metadata, "_file_no"]
    items = build_item_rows(
        ranked,
        metadata_cols,
        _read_stored_proofs(store),
        line_cols,
        task.legacy_numbers,
    )
    metadata_key = [
        name for name in task.metadata if name in store.spec(task.table).unique_keys[0]
    ]
    key_scope = ranked.files.keyed_by(metadata_key) if metadata_key else None
    expected_files = ranked.files.rows if "as_of" in metadata_key else None
    return store.insert(
        task.table, items, ["_file_no", *line_cols], key_scope, expected_files
    )


def _read_stored_proofs(store: Store | None) -> DataFrame | None:
    return (
        store.read(PROOFS.name)
        if store is not None and PROOFS.name in store.tables
        else None
    )
