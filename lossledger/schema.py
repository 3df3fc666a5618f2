"""Table schemas and composite key definitions.

A *list* is one party's losses in one conflict. A *snapshot* is a list on one date; lists are
cumulative, so each snapshot repeats most of the previous one. A *record* is one numbered loss of
one equipment type in a list. An *observation* is a record in one snapshot, and a *state* is a
record with its fate and evidence. These keys are compared using null-safe equality.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

LIST_KEY = ("conflict", "party")
SNAPSHOT_KEY = ("as_of", *LIST_KEY)
CATEGORY_KEY = (*LIST_KEY, "category_name")
TYPE_KEY = ("category_name", "type_name")
RECORD_KEY = (*LIST_KEY, *TYPE_KEY, "loss_id")
OBSERVATION_KEY = ("as_of", *RECORD_KEY)
STATE_COLUMNS = (*RECORD_KEY, "loss_type", "proof_id")

HEADING_COLUMNS = ("category_counter", "category_name", "category_summary")
RAW_COLUMNS = (
    *HEADING_COLUMNS,
    "type_name",
    "type_ttl_count",
    "loss_item",
    "loss_proof",
)

# Fates (loss statuses) counted in a category heading, in summary table column order.
FATES = ("destroyed", "damaged", "abandoned", "captured")
COUNTERS = (*FATES, "total")


class ConfigurationError(ValueError):
    """Raised when a table, rule or task definition is invalid."""


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` should exist in ``parent_table.parent_column``."""

    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    """A table's schema (an ordered mapping of column name to Spark SQL type) and constraints.

    ``auto_id`` names an integer column that the store populates with generated IDs. ``indexed``
    lists the columns used in equality lookups, in priority order. If it includes ``as_of``, the
    store partitions the table by date.
    """

    name: str
    columns: Mapping[str, str]
    not_null: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    primary_key: tuple[str, ...] = ()
    auto_id: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    indexed: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        referenced_columns = {
            *self.not_null,
            *(column for key in self.unique_keys for column in key),
            *(key.column for key in self.foreign_keys),
            *self.indexed,
            *filter(None, [self.auto_id]),
        }
        if unknown := sorted(referenced_columns - set(self.columns)):
            raise ConfigurationError(
                f"table {self.name} constrains unknown columns: {unknown}"
            )

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def required(self) -> tuple[str, ...]:
        """The non-nullable columns, in schema order."""
        return tuple(
            c for c in self.columns if c in self.not_null or c in self.primary_key
        )

    @property
    def unique_keys(self) -> tuple[tuple[str, ...], ...]:
        """All unique keys, including the primary key."""
        return tuple(
            dict.fromkeys(key for key in (self.primary_key, *self.unique) if key)
        )

    @property
    def is_dated(self) -> bool:
        return "as_of" in self.indexed

    def to_json(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_json(cls, fields: Mapping[str, Any]) -> TableSpec:
        return cls(
            name=fields["name"],
            columns=dict(fields["columns"]),
            not_null=tuple(fields["not_null"]),
            unique=tuple(tuple(key) for key in fields["unique"]),
            primary_key=tuple(fields["primary_key"]),
            auto_id=fields["auto_id"],
            foreign_keys=tuple(ForeignKey(**key) for key in fields["foreign_keys"]),
            indexed=tuple(fields["indexed"]),
        )


def text_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


SNAPSHOT_ROWS = TableSpec(
    "snapshot_rows",
    {
        "file_path": "string",
        "line_no": "bigint",
        "arrived_at": "timestamp",
        **text_columns(*RAW_COLUMNS),
    },
)
INBOX_LINES = TableSpec(
    "inbox_lines", {"file_path": "string", "line_no": "bigint", "line_text": "string"}
)
NAME_RULES = TableSpec(
    "name_rules", text_columns("meta_column", "fragment", "meta_value")
)

SUMMARY = TableSpec(
    "summary",
    {**text_columns(*SNAPSHOT_KEY, "category_name"), **dict.fromkeys(COUNTERS, "int")},
    indexed=("as_of",),
)
PROOFS = TableSpec(
    "proofs",
    {"id": "bigint", "proof": "string"},
    not_null=("proof",),
    unique=(("proof",),),
    primary_key=("id",),
    auto_id="id",
)
LOSS_ITEM = TableSpec(
    "loss_item",
    {
        **text_columns(*SNAPSHOT_KEY, *TYPE_KEY),
        "loss_id": "int",
        "loss_type": "string",
        "proof_id": "bigint",
    },
    foreign_keys=(ForeignKey("proof_id", "proofs", "id"),),
    indexed=("as_of", "category_name", "type_name", "loss_type"),
)
STORE_TABLES = (SUMMARY, PROOFS, LOSS_ITEM)
