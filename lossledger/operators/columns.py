"""Validate, trim, cast and reorder DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim

from lossledger.functions.text import try_parse_int
from lossledger.schema import TableSpec

INTEGER_TYPES = ("int", "bigint")


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise MissingColumnsError(
            f"missing columns {missing}; the input has {df.columns}"
        )


def trim_columns(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Cast the named columns (default: all) to string and trim spaces, preserving tabs and nulls."""
    selected = (
        df.columns if names is None else [name for name in names if name in df.columns]
    )
    return df.withColumns(
        {name: trim(_quoted_column(name).cast("string")) for name in selected}
    )


def add_constant_columns(
    df: DataFrame, values: Mapping[str, object], first: bool = True
) -> DataFrame:
    """Add ``values`` as literal columns, replacing any existing columns with the same names."""
    result = df.withColumns({name: lit(value) for name, value in values.items()})
    return move_columns_first(result, values) if first else result


def move_columns_first(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(
        [_quoted_column(name) for name in dict.fromkeys([*names, *df.columns])]
    )


def conform_to_schema(
    df: DataFrame, spec: TableSpec, keep: Iterable[str] = ()
) -> DataFrame:
    """Cast and reorder columns to match ``spec``, then append the columns in ``keep``.

    Missing columns and values that cannot be cast become null.
    """
    dtypes = dict(df.dtypes)

    def cast_column(name: str, sql_type: str) -> Column:
        if name not in dtypes:
            return lit(None).cast(sql_type)
        if dtypes[name] == "string" and sql_type in INTEGER_TYPES:
            return try_parse_int(_quoted_column(name), sql_type)
        return (
            _quoted_column(name)
            if dtypes[name] == sql_type
            else _quoted_column(name).try_cast(sql_type)
        )

    spec_cols = [
        cast_column(name, sql_type).alias(name)
        for name, sql_type in spec.columns.items()
    ]
    return df.select(
        *spec_cols, *(_quoted_column(name) for name in keep if name not in spec.columns)
    )


def _quoted_column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
