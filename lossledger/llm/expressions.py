"""Text and array column expressions shared by the pure Spark SQL operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression wherever a lambda function or a branch references it. Inside
    a lambda function, that means once per array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return aggregate(numbers, lit(0).cast(data_type), lambda acc, x: acc + x)


def running_totals(
    numbers: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan of an array of non-negative numbers using ``combine``.

    The array should already be bound with :func:`bind`. Each pass doubles the stride, which avoids
    the quadratic cost of appending to an array.
    """
    passes = sequence(lit(0), log2(greatest(size(numbers), lit(1))).cast("int"))
    strides = transform(passes, lambda exponent: F.pow(2, exponent).cast("int"))

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals, lambda x, i: combine(x, coalesce(get(totals, i - stride), lit(0)))
        )

    return aggregate(strides, numbers, scan_step)
