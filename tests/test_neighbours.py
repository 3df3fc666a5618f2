"""Compare run bounds and nearest values with a Python reference at several block sizes."""

import random
from collections import Counter

import pytest

from lossledger.operators.neighbours import with_nearest_values, with_run_bounds
from tests.comparing import collect_multiset
from tests.odd_tables import MAX_INT, create_dataframe

SCHEMA = "key string, n int, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    numbers = [*range(-40, 90), *range(4090, 4100), MAX_INT - 1, MAX_INT, -MAX_INT - 1]
    return [
        (key, n, n if rng.random() < 0.1 else None)
        for key, density in (("dense", 0.95), ("sparse", 0.2), (None, 0.7))
        for n in numbers
        if rng.random() < density
    ]


@pytest.mark.parametrize("block_bits", [0, 3, 12])
def test_runs_span_block_boundaries(spark, rows, block_bits):
    positions = {row[:2] for row in rows}

    def find_run_bound(key, n, step):
        return (
            find_run_bound(key, n + step, step) if (key, n + step) in positions else n
        )

    expected = Counter(
        (*row, find_run_bound(*row[:2], -1), find_run_bound(*row[:2], 1))
        for row in rows
    )
    assert (
        collect_multiset(
            with_run_bounds(
                create_dataframe(spark, SCHEMA, rows), ["key"], "n", block_bits
            )
        )
        == expected
    )


@pytest.mark.parametrize("block_bits", [0, 3, 12])
def test_finds_nearest_values_across_multiple_blocks(spark, rows, block_bits):
    def find_nearest(key, n):
        values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        lower = [v for v in values if v <= n]
        higher = [v for v in values if v >= n]
        return max(lower, default=None), min(higher, default=None)

    result_df = with_nearest_values(
        create_dataframe(spark, SCHEMA, rows), ["key"], "n", "value", block_bits
    )
    assert collect_multiset(result_df) == Counter(
        (*row, *find_nearest(*row[:2])) for row in rows
    )
