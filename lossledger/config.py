"""Read load jobs, table schemas and Spark settings from YAML files like those in ``config/``."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import yaml

from lossledger.operators.metadata import rule_columns, rules_from_config
from lossledger.plans.loading.tasks import LoadJob, Task, TaskKind
from lossledger.schema import STORE_TABLES, ConfigurationError, ForeignKey, TableSpec

# Maps SQL database column types to Spark SQL types. Any other name is treated as a Spark SQL type.
SQL_TYPES = {"text": "string", "integer": "bigint", "real": "double", "blob": "binary"}

# A task may specify ``class`` instead of ``kind``; the kind is then inferred from the name's suffix.
CLASS_SUFFIX_TO_KIND = {"Summary": "summary", "Proofs": "proofs", "Item": "loss_item"}

FilePath = str | os.PathLike


def read_job(
    file: FilePath,
    tables: tuple[TableSpec, ...] = STORE_TABLES,
    fragments: Mapping[str, Mapping[str, str]] | None = None,
    kinds: Mapping[str, TaskKind] | None = None,
) -> LoadJob:
    """Parse a job file's ``tasks`` and their metadata rules into a job that loads ``tables``.

    ``fragments`` is the default for rules that define none, and ``kinds`` registers custom task
    kinds. The first task's rules apply to the whole job, as files it rejects reach no later task.
    """
    kinds, tasks = kinds or {}, []
    with _open_config(file) as job:
        rules = [
            rules_from_config(task.get("metadata") or {}, fragments)
            for task in job["tasks"]
        ]
        for task_config, task_rules in zip(job["tasks"], rules):
            kind = _resolve_task_kind(task_config, kinds)
            task = Task(
                kind,
                task_config.get("table") or kind,
                rule_columns(task_rules),
                bool(task_config.get("legacy_numbers")),
                rules=(
                    () if all(rule in rules[0] for rule in task_rules) else task_rules
                ),
                own_kind=kinds.get(kind),
            )
            tasks.append(task)
        return LoadJob(rules[0] if rules else (), tuple(tasks), tables)


def read_tables(file: FilePath) -> tuple[TableSpec, ...]:
    """Parse a schema file's ``tables`` and ``indexes`` into table specs and check foreign keys."""
    with _open_config(file) as schema:
        indexed: dict[str, list[str]] = {name: [] for name in schema["tables"]}
        for index in (schema.get("indexes") or {}).values():
            indexed[index["table"]] += index["columns"]
        tables = tuple(
            _table(name, schema["tables"][name], indexed[name]) for name in indexed
        )

        declared_columns = {
            (table.name, column) for table in tables for column in table.columns
        }
        for key in (key for table in tables for key in table.foreign_keys):
            if (key.parent_table, key.parent_column) not in declared_columns:
                parent = f"{key.parent_table}.{key.parent_column}"
                raise ConfigurationError(
                    f"{key.column} refers to {parent}, which is not declared"
                )
        return tables


def read_settings(file: FilePath, profile: str) -> dict[str, Any]:
    """Read the Spark settings for ``profile`` from the file's ``configs`` section."""
    with _open_config(file) as settings:
        return dict(settings["configs"][profile])


@contextmanager
def _open_config(file: FilePath) -> Iterator[Mapping[str, Any]]:
    """Yield the parsed YAML, adding the file name to any parsing or configuration error."""
    try:
        yield yaml.safe_load(Path(file).read_text("utf-8")) or {}
    except KeyError as missing_key:
        raise ConfigurationError(f"{file}: no entry {missing_key}") from None
    except (ConfigurationError, yaml.YAMLError) as error:
        raise ConfigurationError(f"{file}: {error}") from None


def _resolve_task_kind(
    config: Mapping[str, Any], custom_kinds: Mapping[str, TaskKind]
) -> str:
    if config.get("steps", "etl") != "etl":
        raise ConfigurationError(
            f"unknown steps {config['steps']!r}; a task always runs whole"
        )
    if "class" not in config:
        return config["kind"]
    if config["class"] in custom_kinds:
        return config["class"]
    kinds = (
        kind
        for suffix, kind in CLASS_SUFFIX_TO_KIND.items()
        if config["class"].endswith(suffix)
    )
    return next(kinds, config["class"])


def _table(name: str, config: Mapping[str, Any], indexed: list[str]) -> TableSpec:
    columns = config["columns"]

    def get_flagged_columns(flag: str) -> tuple[str, ...]:
        return tuple(column for column, options in columns.items() if options.get(flag))

    auto_ids = get_flagged_columns("auto_inc_primary_key")
    key = config.get("primary_key") or ()
    if len(auto_ids) + bool(key) > 1:
        raise ConfigurationError(f"table {name} has more than one primary key")
    types = {column: options["type"].lower() for column, options in columns.items()}
    unique_keys = [[column] for column in get_flagged_columns("unique")] + config.get(
        "unique", []
    )
    return TableSpec(
        name,
        {
            column: SQL_TYPES.get(data_type, data_type)
            for column, data_type in types.items()
        },
        not_null=get_flagged_columns("not_null"),
        unique=tuple(map(tuple, unique_keys)),
        primary_key=auto_ids or ((key,) if isinstance(key, str) else tuple(key)),
        auto_id=auto_ids[0] if auto_ids else None,
        foreign_keys=tuple(
            ForeignKey(fk["column"], fk["references_table"], fk["references_column"])
            for fk in config.get("foreign_keys") or ()
        ),
        indexed=tuple(dict.fromkeys(indexed)),
    )
