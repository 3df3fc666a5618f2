"""The three load tasks and the transformations that build their rows from a delivery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    trim,
)

from lossledger.functions.descriptions import extract_loss_numbers
from lossledger.operators.bundles import BundledLookup, bundle, unbundle
from lossledger.operators.columns import trim_columns
from lossledger.operators.joins import Dimension
from lossledger.operators.metadata import Rule, rule_columns
from lossledger.operators.partitioning import spread, tasks_for
from lossledger.plans.intake.parsing import (
    get_distinct_headings,
    explode_items,
    parse_heading_counters,
    trim_raw_columns,
)
from lossledger.schema import (
    RAW_COLUMNS,
    HEADING_COLUMNS,
    LIST_KEY,
    SNAPSHOT_KEY,
    STORE_TABLES,
    TYPE_KEY,
    ConfigurationError,
    TableSpec,
)
from lossledger.sources.delivery import Delivery

# Source columns required by each task kind.
REQUIRED_COLUMNS = {
    "summary": HEADING_COLUMNS,
    "proofs": ("loss_proof",),
    "loss_item": (
        "category_name",
        "type_name",
        "type_ttl_count",
        "loss_item",
        "loss_proof",
    ),
}


@dataclass(frozen=True)
class TaskKind:
    """A user-defined task kind.

    ``transform`` receives ``file_path`` and the trimmed columns listed in ``cells`` for a batch of
    files. It returns the task's output rows, which must retain ``file_path``.
    """

    cells: tuple[str, ...]
    transform: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Task:
    """A load step that builds rows of one ``kind`` for ``table``. Custom kinds need ``own_kind``.

    The ``metadata`` columns come first in the output and name a snapshot's CSV directory. They are
    populated by the task's ``rules``, or by the job's if the task has none. Proofs are shared
    between snapshots and never get metadata columns. ``legacy_numbers`` makes an item task
    reproduce the incorrect number parsing of older loads.
    """

    kind: str
    table: str
    metadata: tuple[str, ...] = ()
    legacy_numbers: bool = False
    rules: tuple[Rule, ...] = ()
    own_kind: TaskKind | None = None

    def __post_init__(self) -> None:
        if self.kind in REQUIRED_COLUMNS and self.own_kind:
            raise ConfigurationError(
                f"the kind {self.kind!r} is built in; choose another name"
            )
        if self.kind not in REQUIRED_COLUMNS and not self.own_kind:
            raise ConfigurationError(
                f"unknown task {self.kind!r}; use one of {[*REQUIRED_COLUMNS]}"
            )

    @property
    def cells(self) -> tuple[str, ...]:
        return self.own_kind.cells if self.own_kind else REQUIRED_COLUMNS[self.kind]

    def rows(
        self,
        delivery: Delivery,
        proofs: DataFrame | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Build the output rows. Items get ids from ``proofs`` if given, or else keep their links.

        ``carry`` lists additional file-level columns to pass through to each row.
        """
        metadata_columns = [*self.metadata, *carry]
        if self.own_kind:
            trimmed = trim_columns(
                delivery.rows.select("file_path", *self.cells), self.cells
            )
            return delivery.stamp(
                self.own_kind.transform(trimmed), metadata_columns
            ).drop("file_path")
        if self.kind == "proofs":
            return build_proof_rows(delivery, carry)
        if self.kind == "summary":
            return build_summary_rows(delivery, metadata_columns)
        return build_item_rows(
            delivery, metadata_columns, proofs, legacy=self.legacy_numbers
        )

    def count_per_file(self, delivery: Delivery) -> DataFrame:
        """Count the rows each ``file_path`` would produce if loaded alone, as ``n_offered``."""
        if self.kind == "loss_item":
            n_items = size(extract_loss_numbers(col("loss_item"), self.legacy_numbers))
            return delivery.rows.groupBy("file_path").agg(
                F.sum(n_items).alias("n_offered")
            )
        if self.kind == "proofs":
            return _count_links_per_file(delivery)
        files = delivery.files.rows.withColumn("_file", col("file_path"))
        tagged_delivery = replace(delivery, files=replace(delivery.files, rows=files))
        output_rows = self.rows(tagged_delivery, carry=["_file"])
        return output_rows.groupBy("_file").count().toDF("file_path", "n_offered")


class SnapshotTasks(NamedTuple):
    """One task of each built-in kind, which together load complete snapshots."""

    summary: Task
    proofs: Task
    items: Task

    @classmethod
    def among(cls, tasks: Sequence[Task]) -> SnapshotTasks:
        """Build from one task per kind. Raises if summary or item rows lack the snapshot key."""
        if sorted(task.kind for task in tasks) != sorted(REQUIRED_COLUMNS):
            raise ConfigurationError(
                f"whole snapshots need one task each of {[*REQUIRED_COLUMNS]}"
            )
        by_kind = {task.kind: task for task in tasks}
        snapshot_tasks = cls(
            by_kind["summary"], by_kind["proofs"], by_kind["loss_item"]
        )
        for task in (snapshot_tasks.summary, snapshot_tasks.items):
            if missing := [
                column for column in SNAPSHOT_KEY if column not in task.metadata
            ]:
                raise ConfigurationError(
                    f"the task for {task.table} does not stamp {missing}"
                )
        return snapshot_tasks


SUMMARY_TASK = Task("summary", "summary", SNAPSHOT_KEY)
PROOFS_TASK = Task("proofs", "proofs", ("conflict",))
ITEMS_TASK = Task("loss_item", "loss_item", SNAPSHOT_KEY)
ALL_TASKS = SnapshotTasks(SUMMARY_TASK, PROOFS_TASK, ITEMS_TASK)


@dataclass(frozen=True)
class LoadJob:
    """Load configuration: a file is accepted if all ``rules`` resolve, and ``tasks`` run in order.

    A task with its own rules may reject additional files. Earlier tasks will already have loaded
    those files, and later tasks skip them.
    """

    rules: tuple[Rule, ...]
    tasks: tuple[Task, ...] = ALL_TASKS
    tables: tuple[TableSpec, ...] = STORE_TABLES

    def __post_init__(self) -> None:
        if not self.tasks:
            raise ConfigurationError("a job needs at least one task")
        for task in self.tasks:
            if unmapped := sorted(
                set(task.metadata) - set(rule_columns(task.rules or self.rules))
            ):
                raise ConfigurationError(
                    f"no rule fills the metadata columns {unmapped}"
                )

    @property
    def required_cells(self) -> tuple[str, ...]:
        required = [name for task in self.tasks for name in task.cells]
        return tuple(
            dict.fromkeys(
                name for name in (*RAW_COLUMNS, *required) if name in required
            )
        )

    @property
    def common_rules(self) -> tuple[Rule, ...]:
        """The combined job and task rules, for jobs that load each file all-or-nothing."""
        rules: dict[str, Rule] = {}
        for rule in (
            *self.rules,
            *(rule for task in self.tasks for rule in task.rules),
        ):
            if rules.setdefault(rule.column, rule) != rule:
                raise ConfigurationError(
                    f"two tasks fill {rule.column} by different rules"
                )
        return tuple(rules.values())

    def turns(self, delivery: Delivery) -> list[tuple[Task, Delivery]]:
        """Pair each task with its input, given a ``delivery`` resolved with the job's rules."""
        task_inputs, applied_rules = [], self.rules
        for task in self.tasks:
            if (rules := task.rules or self.rules) != applied_rules:
                delivery = delivery.resolve(rules)
                applied_rules = rules
            task_inputs.append((task, delivery))
        return task_inputs


def get_refused_files(task_inputs: Sequence[tuple[Task, Delivery]]) -> DataFrame:
    """Return the files rejected by any of a job's tasks, with the rejection reasons."""
    _, last_delivery = task_inputs[-1]
    return last_delivery.refused


def build_summary_rows(
    delivery: Delivery, metadata_columns: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Build one row of counters per accepted file and distinct heading."""
    counters = parse_heading_counters(get_distinct_headings(delivery.rows))
    return delivery.stamp(counters, metadata_columns).drop("file_path")


def build_proof_rows(
    delivery: Delivery, metadata_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct trimmed links in the accepted files as ``proof``, including null."""
    links = delivery.rows.select("file_path", trim("loss_proof").alias("proof"))
    if delivery.has_many_files:
        lookup = BundledLookup.of(links, delivery.files.select(*metadata_columns))
        links = lookup.unbundle(lookup.place(lookup.bundles)).select(
            *metadata_columns, "proof"
        )
    else:
        links = delivery.stamp(links, metadata_columns).drop("file_path")
    if not metadata_columns:
        return links.distinct()
    # Many files reference the same link, so bundle their rows to shuffle it only once.
    n_partitions = tasks_for(links.sparkSession, delivery.n_lines)
    bundles = bundle(links, metadata_columns, repeats=False).repartition(
        n_partitions, "proof"
    )
    return unbundle(bundles, metadata_columns).distinct().select(links.columns)


def _count_links_per_file(delivery: Delivery) -> DataFrame:
    """Count :func:`build_proof_rows` rows per file, using a surrogate key for the long path."""
    numbered = delivery.only(
        delivery.files.rows.withColumn("_no", monotonically_increasing_id())
    )
    counts = (
        build_proof_rows(numbered, ["_no"])
        .groupBy("_no")
        .agg(count("*").alias("n_offered"))
    )
    return counts.join(numbered.files.rows, "_no").select("file_path", "n_offered")


def build_item_rows(
    delivery: Delivery,
    metadata_columns: Sequence[str] = SNAPSHOT_KEY,
    proofs: DataFrame | None = None,
    lineage_columns: Sequence[str] = (),
    legacy: bool = False,
) -> DataFrame:
    """Build one row per loss number in the accepted files, with ``lineage_columns`` last.

    Proof ids are joined before descriptions are exploded, while there are fewer rows to join.
    """
    columns = dict.fromkeys(
        ["file_path", *lineage_columns, *TYPE_KEY, "loss_item", "loss_proof"]
    )
    raw_lines = delivery.rows.select(*columns)
    proof_ids = None if proofs is None else build_proof_id_lookup(proofs)
    if delivery.has_many_files:
        items = _build_items_with_large_file_lookup(
            trim_raw_columns(raw_lines),
            delivery.files.select(*metadata_columns),
            proof_ids,
            legacy,
        )
    elif proof_ids is None or proof_ids.is_broadcast_to(delivery.n_lines):
        raw_lines = spread(raw_lines, delivery.n_lines, ["file_path", *TYPE_KEY])
        lines = delivery.stamp(trim_raw_columns(raw_lines), metadata_columns)
        items = explode_items(
            lines if proof_ids is None else attach_proof_ids(lines, proof_ids), legacy
        )
    else:
        required = dict.fromkeys(
            [*metadata_columns, *lineage_columns, *TYPE_KEY, "loss_item", "loss_proof"]
        )
        lines = delivery.stamp(trim_raw_columns(raw_lines), metadata_columns).select(
            *required
        )
        items = _build_items_with_large_proof_lookup(
            lines, delivery.n_lines, proof_ids, legacy
        )
    proof_column = "loss_proof" if proof_ids is None else "proof_id"
    return items.select(
        *dict.fromkeys(
            [
                *metadata_columns,
                *TYPE_KEY,
                "loss_id",
                "loss_type",
                proof_column,
                *lineage_columns,
            ]
        )
    )


def build_proof_id_lookup(proofs: DataFrame) -> Dimension:
    """Build a lookup from each ``loss_proof`` to its smallest stored ``proof_id``."""
    links = (
        proofs.where(isnotnull("proof"))
        .select("proof", "id")
        .toDF("loss_proof", "proof_id")
    )
    return Dimension.stored(links, ["loss_proof"]).least("proof_id")


def attach_proof_ids(
    df: DataFrame, proof_ids: Dimension, costly: bool = False
) -> DataFrame:
    """Replace ``loss_proof`` with its ``proof_id`` from ``proof_ids``, or null if unmatched."""
    return proof_ids.join(df, "left", costly).drop("loss_proof")


def _build_items_with_large_proof_lookup(
    lines: DataFrame, n_lines: int, proof_ids: Dimension, legacy: bool
) -> DataFrame:
    """Join proof ids and explode ``lines`` when ``proof_ids`` is too large to broadcast.

    A line repeated across several snapshots of a list is shuffled and parsed only once. The join
    loses the source page order, so it is restored before unbundling, while the row count is still
    low: items in that order compress much better in shuffles and output files.
    """
    list_columns = [name for name in LIST_KEY if name in lines.columns]
    # If no columns vary, an array of constants preserves the number of duplicate lines.
    varying_columns = lines.drop(
        *list_columns, *TYPE_KEY, "loss_item", "loss_proof"
    ).columns or ["_copy"]
    if varying_columns == ["_copy"]:
        lines = lines.withColumn("_copy", lit(True))
    # Salt with the input partition id so a very large category stays spread over as many tasks.
    bundles = bundle(lines, varying_columns).withColumn("_split", spark_partition_id())
    joined = attach_proof_ids(bundles, proof_ids, costly=True).repartition(
        tasks_for(lines.sparkSession, n_lines), *list_columns, "category_name", "_split"
    )
    items = explode_items(joined.drop("_split"), legacy)
    return unbundle(
        items.sortWithinPartitions(*list_columns, *TYPE_KEY, "loss_id"), varying_columns
    )


def _build_items_with_large_file_lookup(
    lines: DataFrame, files: Dimension, proof_ids: Dimension | None, legacy: bool
) -> DataFrame:
    """Join proof ids, explode ``lines`` and add metadata when ``files`` is too large to broadcast.

    Like :func:`_build_items_with_large_proof_lookup`, but the lines are bundled first and the file
    metadata is joined last.
    """
    lineage_columns = lines.drop(
        "file_path", *TYPE_KEY, "loss_item", "loss_proof"
    ).columns
    lookup = BundledLookup.of(lines, files, lineage_columns)
    bundles = (
        lookup.bundles
        if proof_ids is None
        else attach_proof_ids(lookup.bundles, proof_ids)
    )
    items = explode_items(lookup.place(bundles), legacy)
    return lookup.unbundle(items.sortWithinPartitions("_block", *TYPE_KEY, "loss_id"))
