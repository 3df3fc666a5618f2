"""Command-line interface to load files, validate and maintain a store, and run named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lossledger.catalog import named_queries
from lossledger.config import read_job, read_settings, read_tables
from lossledger.operators.columns import MissingColumnsError
from lossledger.plans.history.intervals import compact_history
from lossledger.plans.loading.load import load_delivery, prepare_store
from lossledger.plans.loading.preview import count_load
from lossledger.plans.loading.reloads import load_missing, replace_snapshots
from lossledger.plans.loading.tasks import LoadJob, Task, TaskKind, get_refused_files
from lossledger.plans.maintenance.duplicates import remove_repeats
from lossledger.plans.maintenance.integrity import count_violations
from lossledger.plans.maintenance.layouts import compact_files, write_star_schema
from lossledger.plans.maintenance.proofs import (
    mend_proof_ids,
    merge_spellings,
    purge_proofs,
)
from lossledger.schema import PROOFS, STORE_TABLES, ConfigurationError, TableSpec
from lossledger.scratch import scratch_scope
from lossledger.session import build_session
from lossledger.sources.delivery import RefusedFileError, receive_delivery
from lossledger.sources.store import Store, read_parquet
from lossledger.sources.tables import shallow_clone_tables, read_table
from lossledger.streaming.feed import CsvFeed, ParquetFeed
from lossledger.streaming.load import start_load
from lossledger.streaming.monitors import (
    start_arrival_windows,
    start_latest_summary,
    start_new_proofs,
    start_record_tracker,
)

FEEDS = {"csv": CsvFeed, "parquet": ParquetFeed}
RELOAD_MODES = {"missing": load_missing, "replace": replace_snapshots}
MAINTENANCE_JOBS = {
    "remove-repeats": remove_repeats,
    "mend-proof-ids": mend_proof_ids,
    "merge-spellings": merge_spellings,
    "compact-history": compact_history,
    "compact-files": compact_files,
    "star-schema": write_star_schema,
}
RULE_MONITORS = {
    "latest-summary": start_latest_summary,
    "arrival-windows": start_arrival_windows,
    "record-tracker": start_record_tracker,
}

EXIT_VIOLATIONS = 1
EXIT_BAD_INPUT = 2


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lossledger").setLevel(
        logging.DEBUG if options.debug else logging.INFO
    )
    try:
        return options.run(options) or 0
    except (
        ConfigurationError,
        MissingColumnsError,
        RefusedFileError,
        FileNotFoundError,
    ) as error:
        print(f"lossledger: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _init(options: argparse.Namespace) -> None:
    store = Store(_create_session(options), options.store)
    if options.adopt:
        shallow_clone_tables(store, options.adopt, _tables(options))
    else:
        store.create_tables(_tables(options))


def _load(options: argparse.Namespace) -> None:
    job = _read_load_job(options)
    if options.mode != "append" and (
        options.output or options.dry_run or not options.store
    ):
        raise ConfigurationError(
            f"--mode {options.mode} needs --store, not --output or --dry-run"
        )
    spark = _create_session(options)
    store = Store(spark, options.store) if options.store else None
    strict_opts = {"strict_headers": options.strict, "strict_names": options.strict}
    with scratch_scope(spark):
        rules = job.rules if options.mode == "append" else job.common_rules
        delivery = receive_delivery(
            spark, options.source, rules, job.required_cells, **strict_opts
        )
        if options.dry_run or not (store or options.output):
            task_inputs = job.turns(delivery)
            stored_tables = {
                task.table: _read_task_table(spark, store, task) for task in job.tasks
            }
            _print_report(count_load(task_inputs, stored_tables))
            refused_df = get_refused_files(task_inputs)
        elif options.mode == "append":
            result = load_delivery(
                delivery, job, store, options.output, named_folders=True
            )
            refused_df = result.refused
        else:
            prepare_store(store, job, refused_df := delivery.refused)
            _print_report(RELOAD_MODES[options.mode](delivery, store, job.tasks))
        if not refused_df.isEmpty():
            _print_report(refused_df)
            if not delivery.n_lines:
                raise RefusedFileError("every file was refused")


def _stream(options: argparse.Namespace) -> None:
    job = _read_load_job(options)
    start_load(
        _create_feed(options), Store(_create_session(options), options.store), job
    ).awaitTermination()


def _monitor(options: argparse.Namespace) -> None:
    feed = _create_feed(options)
    store = Store(_create_session(options), options.store)
    if options.name in RULE_MONITORS and options.job:
        stream = RULE_MONITORS[options.name](
            feed, store, _read_load_job(options).common_rules
        )
    elif options.name == "new-proofs" and options.known:
        stream = start_new_proofs(
            feed, store, read_table(store.spark, options.known, PROOFS)
        )
    else:
        raise ConfigurationError(
            "new-proofs needs --known, and the other monitors need --job"
        )
    stream.awaitTermination()


def _status(options: argparse.Namespace) -> None:
    store = _open_existing_store(options)
    print("version", store.version, sep="\t")
    for table in store.tables:
        df = store.read(table)
        print(
            "table",
            table,
            f"{df.count()} rows",
            f"{len(df.inputFiles())} files",
            sep="\t",
        )
    for folder in store.superseded():
        print("superseded", folder, sep="\t")


def _check(options: argparse.Namespace) -> int:
    store = _open_existing_store(options)
    specs = (
        _tables(options)
        if options.schema
        else [store.spec(name) for name in store.tables]
    )
    with scratch_scope(store.spark):
        report_df = count_violations(
            {spec.name: store.read(spec.name) for spec in specs}, specs
        )
        check_results = sorted(report_df.collect())
    for row in check_results:
        print(*row, sep="\t")
    return EXIT_VIOLATIONS if any(row.n_violations for row in check_results) else 0


def _maintain(options: argparse.Namespace) -> None:
    store = _open_existing_store(options)
    with scratch_scope(store.spark):
        if options.job == "purge-proofs":
            _print_report(
                purge_proofs(store, _read_pending_links(store.spark, options.waiting))
            )
        elif (report_df := MAINTENANCE_JOBS[options.job](store)) is not None:
            _print_report(report_df)


def _read_pending_links(
    spark: SparkSession, paths: list[str] | None
) -> DataFrame | None:
    if paths is None:
        raise ConfigurationError(
            "purge-proofs needs --waiting, with the files that await loading"
        )
    return receive_delivery(spark, paths, (), ["loss_proof"]).rows if paths else None


def _query(options: argparse.Namespace) -> None:
    queries = named_queries()
    if options.name not in queries:
        raise ConfigurationError(
            f"no query is called {options.name}; see `lossledger list`"
        )
    spark = _create_session(options)
    with scratch_scope(spark):
        result_df = queries[options.name](spark, options.data)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            _print_report(result_df)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in named_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(
        options.settings and read_settings(options.settings, options.profile)
    )


def _tables(options: argparse.Namespace) -> tuple[TableSpec, ...]:
    return read_tables(options.schema) if options.schema else STORE_TABLES


def _read_load_job(options: argparse.Namespace) -> LoadJob:
    return read_job(
        options.job, _tables(options), kinds=dict(map(_parse_task_kind, options.kind))
    )


def _parse_task_kind(definition: str) -> tuple[str, TaskKind]:
    name, _, import_path = definition.partition("=")
    try:
        kind = pkgutil.resolve_name(import_path)
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigurationError(f"--kind {definition}: {error}") from error
    if not isinstance(kind, TaskKind):
        raise ConfigurationError(f"--kind {definition}: that is no TaskKind")
    return name, kind


def _create_feed(options: argparse.Namespace) -> ParquetFeed:
    return FEEDS[options.format](options.feed, options.interval)


def _open_existing_store(options: argparse.Namespace) -> Store:
    store = Store(_create_session(options), options.store)
    if not store.tables:
        raise ConfigurationError(f"there is no store at {store.root}")
    return store


def _read_task_table(spark: SparkSession, store: Store | None, task: Task) -> DataFrame:
    """Read the task's target table, or return an empty DataFrame if it does not exist yet."""
    if store is not None and task.table in store.tables:
        return store.read(task.table)
    return read_parquet(spark, PROOFS, []) if task.kind == "proofs" else spark.range(0)


def _print_report(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lossledger", description=__doc__)
    parser.add_argument("--settings", help="YAML file of Spark settings by profile")
    parser.add_argument(
        "--profile", default="local", help="which profile of --settings to use"
    )
    parser.add_argument(
        "--debug", action="store_true", help="also log every intermediate table"
    )
    commands = parser.add_subparsers(required=True)

    init = commands.add_parser("init", help="create the tables that a store lacks")
    init.set_defaults(run=_init)
    init.add_argument(
        "--adopt", help="data folder whose stored tables the new ones start from"
    )

    load = commands.add_parser(
        "load", help="load CSV snapshots into a store, CSV folders or both"
    )
    load.set_defaults(run=_load)
    load.add_argument("source", nargs="+", help="CSV files, folders or globs")
    load.add_argument("--store", help="folder of the store; created if missing")
    load.add_argument(
        "--output", help="folder for one CSV folder per snapshot and table"
    )
    load.add_argument(
        "--mode",
        choices=["append", *RELOAD_MODES],
        default="append",
        help="append every file, add only missing snapshots, or replace stored snapshots",
    )
    load.add_argument(
        "--dry-run", action="store_true", help="only count what would be appended"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on a bad header or file name"
    )

    stream = commands.add_parser(
        "stream", help="load snapshot files as they appear in a folder"
    )
    stream.set_defaults(run=_stream)

    monitor = commands.add_parser(
        "monitor", help="keep a table about the feed up to date"
    )
    monitor.set_defaults(run=_monitor, schema=None)
    monitor.add_argument("name", choices=["new-proofs", *RULE_MONITORS])
    monitor.add_argument("--job", help="YAML file whose name rules to use")
    monitor.add_argument(
        "--known", help="store or data folder whose proofs are not new"
    )

    status = commands.add_parser(
        "status", help="show a store's tables and superseded folders"
    )
    status.set_defaults(run=_status)

    check = commands.add_parser(
        "check", help="count the rows that break declared constraints"
    )
    check.set_defaults(run=_check)

    maintain = commands.add_parser(
        "maintain", help="mend or restructure a store in place"
    )
    maintain.set_defaults(run=_maintain)
    maintain.add_argument("job", choices=[*MAINTENANCE_JOBS, "purge-proofs"])
    maintain.add_argument(
        "--waiting",
        nargs="*",
        help="for purge-proofs: the CSV files that await loading, if any; their links are spared",
    )

    query = commands.add_parser("query", help="run a named query")
    query.set_defaults(run=_query)
    query.add_argument("name")
    query.add_argument("data", help="a store, or a folder of Parquet tables")
    query.add_argument(
        "--output", help="new folder for the result as Parquet; else print it"
    )

    commands.add_parser("list", help="list the named queries").set_defaults(
        run=_list_queries
    )

    for command in (stream, monitor):
        command.add_argument("feed", help="folder or glob in which the files appear")
        command.add_argument(
            "--format", choices=FEEDS, default="csv", help="of the feed's files"
        )
        command.add_argument(
            "--interval", help="such as '5 minutes'; without it, stop when done"
        )
    for command in (init, stream, monitor, status, check, maintain):
        command.add_argument("--store", required=True, help="folder of the store")
    for command in (init, load, stream, check):
        command.add_argument(
            "--schema", help="YAML file of table layouts and constraints"
        )
    for command in (load, stream):
        command.add_argument(
            "--job", required=True, help="YAML file of tasks and name rules"
        )
    for command in (load, stream, monitor):
        command.add_argument(
            "--kind",
            action="append",
            default=[],
            metavar="NAME=MODULE:OBJECT",
            help="a TaskKind of your own that the job file uses",
        )
    return parser
