"""Tests that inline row counts stay exact when Spark recomputes or discards a stage."""

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, lit, when

from lossledger.operators.counting import RowCounter
from lossledger.operators.joins import Dimension
from lossledger.schema import TableSpec
from tests.failures import losing_shuffles

TALLIES_SPEC = TableSpec(
    "tallies",
    {"as_of": "string", "n": "int"},
    not_null=("n",),
    unique=(("as_of", "n"),),
    indexed=("as_of",),
)


def insert_batch(store, value_expr):
    """Attempt to insert 1,000 rows for a single date and return the insert counts."""
    df = store.spark.range(1000).select(
        lit("2024-01-01").alias("as_of"), value_expr.alias("n")
    )
    dates = Dimension.computed(df.select("as_of").distinct(), ["as_of"])
    store.create_tables([TALLIES_SPEC])
    return store.insert(TALLIES_SPEC.name, df, within=dates).counts


def test_row_counter_needs_no_extra_scan_without_failures(spark, monkeypatch):
    df = spark.range(1000, numPartitions=8).where("id >= 500")
    counter = RowCounter(df)
    assert counter.rows.columns == df.columns
    counter.rows.groupBy(col("id") % 7).count().collect()
    monkeypatch.setattr(df, "count", lambda: pytest.fail("the rows were read again"))
    assert counter.total() == 500


@pytest.mark.parametrize("circumstances", [nullcontext, losing_shuffles])
def test_input_rows_are_counted_once_despite_recomputation(spark, store, circumstances):
    with circumstances(spark):
        first = insert_batch(store, col("id") % 300)
        second = insert_batch(store, col("id") % 300)
    assert first == {"offered": 1000, "inserted": 300, "ignored": 700}
    assert second == {"offered": 1000, "inserted": 0, "ignored": 1000}


def test_input_rows_are_counted_when_all_are_filtered_before_shuffle(store):
    always_null = when(col("id") < 0, col("id"))
    assert insert_batch(store, always_null) == {
        "offered": 1000,
        "inserted": 0,
        "ignored": 1000,
    }
