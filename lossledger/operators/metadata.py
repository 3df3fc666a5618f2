"""Rules that derive snapshot metadata, such as the date and party, from the filename."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    map_filter,
    map_from_arrays,
    map_values,
    regexp_extract_all,
    size,
    split,
    when,
)

from lossledger.functions.dates import DATE_PATTERN
from lossledger.functions.text import base_name
from lossledger.schema import ConfigurationError

# Rules are configuration embedded in the query plan; a larger table indicates a misconfiguration.
MAX_NAME_RULES = 100_000

# Rule method names used in job files.
DATE_METHOD = "date_from_filename"
FRAGMENT_METHOD = "resolve_from_filename"

_RESERVED_COLUMNS = ("file_path", "arrived_at", "n_rows", "problem")
_END_OF_TEXT = "\0"


@dataclass(frozen=True)
class DateRule:
    """Set ``column`` to the filename's first ``dddd-dd-dd`` string, without validating the date."""

    column: str

    def candidates(self, filename: Column) -> Column:
        return F.slice(regexp_extract_all(filename, lit(DATE_PATTERN), 0), 1, 1)


@dataclass(frozen=True)
class FragmentRule:
    """Set ``column`` to the matching fragment's value; zero or multiple matches reject the file."""

    column: str
    fragments: Mapping[str, str]

    def __post_init__(self) -> None:
        if any(
            _END_OF_TEXT in text for pair in self.fragments.items() for text in pair
        ):
            raise ConfigurationError(f"a rule for {self.column} holds a NUL character")

    def matches(self, filename: Column) -> Column:
        """Return a map of the fragments found in ``filename`` to their values."""
        mapping = map_from_arrays(
            _string_array_literal(self.fragments),
            _string_array_literal(self.fragments.values()),
        )
        return map_filter(mapping, lambda fragment, _: filename.contains(fragment))

    def candidates(self, filename: Column) -> Column:
        return map_values(self.matches(filename))


@dataclass(frozen=True)
class CopyRule:
    """Set ``column`` to the value that an earlier rule assigned to ``source``."""

    column: str
    source: str

    def candidates(self, filename: Column) -> Column:
        return array(self.source)


Rule = DateRule | FragmentRule | CopyRule


def rule_columns(rules: Sequence[Rule]) -> tuple[str, ...]:
    """Return the output columns of ``rules`` in order, raising if the rules are invalid."""
    output_columns: dict[str, None] = {}
    for rule in rules:
        if rule.column in _RESERVED_COLUMNS:
            raise ConfigurationError(
                f"a metadata column cannot be called {rule.column}"
            )
        if isinstance(rule, CopyRule) and rule.source not in output_columns:
            raise ConfigurationError(
                f"{rule.column} copies {rule.source}, which no earlier rule fills"
            )
        output_columns[rule.column] = None
    return tuple(output_columns)


def resolve_filename_metadata(files: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Derive each rule's column from ``file_path``, recording the first error in ``problem``.

    Only the base name is matched. An existing ``problem`` in ``files`` takes precedence.
    """
    rule_columns(rules)
    if "problem" not in files.columns:
        files = files.withColumn("problem", lit(None).cast("string"))
    # The explode blocks predicate pushdown. Otherwise the optimiser would push filters below the
    # aggregation that produced the files, and the rules would run once per input row.
    files = files.withColumn("_name", explode(array(base_name(col("file_path")))))
    n_matches = size("_found")
    for rule in rules:
        label = "date" if isinstance(rule, DateRule) else rule.column
        problem = when(n_matches == 0, f"no_{label}").when(
            n_matches > 1, f"ambiguous_{label}"
        )
        files = files.withColumn("_found", rule.candidates(col("_name"))).withColumns(
            {
                rule.column: when(n_matches == 1, get("_found", 0)),
                "problem": coalesce("problem", problem),
            }
        )
    return files.drop("_name", "_found")


def fragments_by_column(name_rules: DataFrame) -> dict[str, dict[str, str]]:
    """Collect a (meta_column, fragment, meta_value) table into a fragment mapping per column."""
    rows = name_rules.select("meta_column", "fragment", "meta_value").take(
        MAX_NAME_RULES + 1
    )
    if len(rows) > MAX_NAME_RULES:
        raise ConfigurationError(
            f"the table of name rules has over {MAX_NAME_RULES} rows"
        )
    fragments: dict[str, dict[str, str]] = {}
    for column, fragment, value in sorted(rows):
        fragments.setdefault(column, {})[fragment] = value
    return fragments


def snapshot_rules(name_rules: DataFrame) -> tuple[Rule, ...]:
    """Build the default rules for the ``as_of`` date, ``conflict`` and ``party``."""
    fragments = fragments_by_column(name_rules)
    return (
        DateRule("as_of"),
        FragmentRule("conflict", fragments.get("conflict", {})),
        FragmentRule("party", fragments.get("party", {})),
    )


def rules_from_config(
    config: Mapping[str, Any], fragments: Mapping[str, Mapping[str, str]] | None = None
) -> tuple[Rule, ...]:
    """Parse rules from a task's ``metadata`` section: ``generated`` entries, then ``static`` ones.

    A ``resolve_from_filename`` rule without ``args`` uses ``fragments`` for its column, and with
    ``keep_fragment`` its value is the fragment itself. A static entry's ``value`` names the earlier
    column to copy.
    """
    rules: list[Rule] = []
    for entry in config.get("generated") or ():
        column = entry["column"]
        method = entry.get("method")
        if method == DATE_METHOD:
            rules.append(DateRule(column))
        elif method != FRAGMENT_METHOD:
            raise ConfigurationError(
                f"unknown metadata method {method!r} for column {column}"
            )
        elif "args" not in entry and fragments is None:
            raise ConfigurationError(
                f"column {column} needs args or a table of name rules"
            )
        else:
            mapping = entry["args"] if "args" in entry else fragments.get(column, {})
            values = mapping if entry.get("keep_fragment") else mapping.values()
            rules.append(
                FragmentRule(column, dict(zip(map(str, mapping), map(str, values))))
            )
    rules += [
        CopyRule(entry["column"], entry["value"])
        for entry in config.get("static") or ()
    ]
    rule_columns(rules)
    return tuple(rules)


def _string_array_literal(values: Collection[str]) -> Column:
    """Build a constant string array from one literal, avoiding a Spark call per element."""
    joined = lit("".join(value + _END_OF_TEXT for value in values))
    return F.slice(split(joined, _END_OF_TEXT), 1, len(values))
