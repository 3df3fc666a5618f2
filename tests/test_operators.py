"""Compare the generic operators with Python references, covering nulls, duplicates and hot keys."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from lossledger.operators import graph, sizing
from lossledger.operators.bitsets import (
    run_boundary_bits,
    deduplicate_bits,
    with_membership,
    pack,
    unpack_ranges,
)
from lossledger.operators.bloom import BloomFilter
from lossledger.operators.columns import (
    add_constant_columns,
    conform_to_schema,
    trim_columns,
)
from lossledger.operators.constraints import filter_insertable_rows
from lossledger.operators.grouping import max_row_per_group, min_row_per_group
from lossledger.operators.joins import Dimension, null_safe_join, lookup
from lossledger.operators.numbering import assign_ids
from lossledger.operators.partitioning import range_partition_and_sort, spread
from lossledger.schema import TableSpec
from tests.comparing import (
    collect_multiset,
    reference_connected_components,
    get_query_plan,
    settings,
    collect_tuples,
)
from tests.odd_tables import create_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("copies", [1, 1000], ids=["rare keys", "hot keys"])
@pytest.mark.parametrize(
    ("threshold", "strategy"),
    [("10m", "BroadcastHashJoin"), ("10", "ShuffledHashJoin"), ("-1", "SortMergeJoin")],
)
def test_lookup_results_are_independent_of_join_strategy(
    spark, threshold, strategy, copies
):
    fact_rows = [("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4)]
    facts_df = create_dataframe(spark, "key string, n int", fact_rows * copies)
    dimension_df = create_dataframe(
        spark, "key string, found int", [("a", 10), (None, 30), ("z", 0)]
    )
    matched_rows = [("a", 1, 10), ("a", 1, 10), (None, 3, 30)]
    expected = {
        "inner": matched_rows,
        "left": [*matched_rows, ("b", 2, None), ("", 4, None)],
        "left_semi": [row[:2] for row in matched_rows],
        "left_anti": [("b", 2), ("", 4)],
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        dimension = Dimension.computed(dimension_df, ["key"])
        assert dimension.is_small == (threshold == "10m")
        for how, rows in expected.items():
            joined_df = dimension.join(facts_df, how)
            assert strategy in get_query_plan(joined_df)
            assert ("_salt" in get_query_plan(joined_df)) == (
                copies > 1 and not dimension.is_small
            )
            assert collect_multiset(joined_df) == Counter(rows * copies)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_fact_table_joins_large_dimension_without_shuffle(spark, how):
    dimension_df = spark.range(50_000).selectExpr(
        "nullif(id, 0) AS key", "-id AS found"
    )
    facts_df = create_dataframe(spark, "key int", [(7,), (7,), (None,), (-1,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        dimension = Dimension.stored(dimension_df, ["key"])
        joined_df = dimension.join(facts_df, how)
        assert not dimension.is_small and "hashpartitioning" not in get_query_plan(
            joined_df
        )
    assert collect_multiset(joined_df) == collect_multiset(
        null_safe_join(facts_df, dimension_df, ["key"], how)
    )


@pytest.mark.parametrize(
    ("n_facts", "heap_share", "broadcast"),
    [(50_000, 1 / 64, True), (3000, 1 / 64, False), (50_000, 1e-6, False)],
)
def test_large_dimension_is_broadcast_only_if_much_smaller_than_facts_and_fits_in_memory(
    spark, monkeypatch, n_facts, heap_share, broadcast
):
    monkeypatch.setattr(sizing, "COMPRESSION_ALLOWANCE", 0)
    monkeypatch.setattr(sizing, "HEAP_SHARE", heap_share)
    joined_df = lookup(spark.range(n_facts), spark.range(1000), ["id"])
    assert (
        "BroadcastHashJoin" in get_query_plan(joined_df)
    ) == broadcast and joined_df.count() == 1000


def test_key_range_filter_keeps_all_potential_matches(spark):
    retained_keys = ["a\\n\n", "b", "\uffee", "😀\0", None]
    dimension_df = create_dataframe(
        spark, "key string", [(retained_keys[0],), (retained_keys[3],)]
    )
    facts_df = create_dataframe(
        spark, "key string", [(key,) for key in [*retained_keys, "", "a\\n", "😀a"]]
    )
    filtered_df = Dimension.computed(dimension_df, ["key"]).in_range(facts_df)
    assert collect_multiset(filtered_df) == Counter((key,) for key in retained_keys)
    assert (
        Dimension.stored(dimension_df, ["key"]).in_range(facts_df).count()
        == facts_df.count()
    )


def test_repartitions_only_large_scans_with_few_splits(spark):
    def count_partitions(n_rows, n_splits):
        df = spread(spark.range(0, n_rows, 1, n_splits), n_rows, ["id"])
        assert df.count() == n_rows
        return df.select(spark_partition_id()).distinct().count()

    n_cores = spark.sparkContext.defaultParallelism
    assert count_partitions(400_000, 1) == (min(4, n_cores) if n_cores > 2 else 1)
    assert count_partitions(400_000, 3) == 3 and count_partitions(1000, 1) == 1


def test_range_partitioning_splits_hot_key_across_partitions(spark):
    df = spark.range(0, 24_000, 1, 16).selectExpr("if(id % 2 = 0, 5, id) AS key")
    with settings(spark, NO_COALESCE_CONF):
        rows = collect_tuples(
            range_partition_and_sort(df, ["key"]).select(spark_partition_id(), "key")
        )
    assert rows == sorted(rows) == sorted(rows, key=lambda row: row[1])
    assert max(Counter(partition_id for partition_id, _ in rows).values()) <= 24_000 / 4


def test_lookup_distributes_hot_key_across_partitions(spark, without_broadcasts):
    facts_df = spark.range(0, 24_000, 1, 16).select(
        expr("if(id % 3 = 0, -1, id) AS key")
    )
    dimension_df = spark.range(-1, 24_000).select(col("id").alias("key"))
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup(facts_df, dimension_df, ["key"]).where(
            "key = -1 OR rand(1) < 0"
        )
        partition_sizes = [
            n
            for _, n in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) <= 8000 / 2


def test_min_and_max_row_per_group_sort_nulls_last(spark):
    df = create_dataframe(
        spark, "key string, n int", [("a", None), ("a", 2), ("a", 1), (None, None)] * 2
    )
    assert collect_multiset(min_row_per_group(df, ["key"], ["n"])) == Counter(
        [("a", 1), (None, None)]
    )
    assert collect_multiset(max_row_per_group(df, ["key"], ["n"])) == Counter(
        [("a", 2), (None, None)]
    )


def test_ids_are_consecutive_and_ordered_across_partitions(spark):
    df = spark.range(0, 1000, 1, 5).selectExpr("format_string('%04d', 999 - id) AS key")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = assign_ids(df, ["key"], "id", after=2**40)
    assert sorted(collect_tuples(numbered_df)) == [
        (2**40 + 1 + n, f"{n:04d}") for n in range(1000)
    ]


def test_trims_columns_adds_constants_and_conforms_to_schema(spark):
    df = spark.createDataFrame([(" 007 ", "\tx ", 5)], "`a.b` string, c string, d int")
    assert collect_tuples(trim_columns(df)) == [("007", "\tx", "5")]
    assert add_constant_columns(df, {"e": 1, "c": "new"}).columns == [
        "e",
        "c",
        "a.b",
        "d",
    ]
    appended_df = add_constant_columns(df, {"e": 1, "c": "new"}, first=False)
    assert collect_tuples(appended_df) == [(" 007 ", "new", 5, 1)]
    spec = TableSpec(
        "typed", {"d": "string", "c": "int", "a.b": "int", "absent": "int"}
    )
    assert collect_tuples(conform_to_schema(df, spec)) == [("5", None, 7, None)]


def decode_bitmap_words(words_df):
    numbers_by_key = defaultdict(list)
    for *key, first, last in collect_tuples(unpack_ranges(words_df)):
        numbers_by_key[tuple(key)] += range(first, last + 1)
    return {key: sorted(numbers) for key, numbers in numbers_by_key.items()}


def test_bitsets_round_trip_and_report_membership(spark):
    rng = random.Random(2)
    numbers_by_key = {
        "dense": range(-70, 200),
        "sparse": sorted(rng.sample(range(400), 250)),
        None: [-(2**31), 0, 61, 62, 2**31 - 1],
    }
    rows = [
        (key, number) for key, numbers in numbers_by_key.items() for number in numbers
    ]
    words_df = pack(
        create_dataframe(spark, "key string, n int", rows * 2), ["key"], "n"
    )
    assert decode_bitmap_words(words_df) == {
        (key,): list(numbers) for key, numbers in numbers_by_key.items()
    }

    probes = [
        (key, number)
        for key in (*numbers_by_key, "unknown")
        for number in range(-2, 130)
    ]
    membership_df = with_membership(
        create_dataframe(spark, "key string, n int", probes), "n", words_df
    )
    assert collect_multiset(membership_df) == Counter(
        (*pair, pair in set(rows)) for pair in probes
    )


def test_unpack_ranges_splits_runs_at_given_boundaries(spark):
    words_df = pack(
        create_dataframe(spark, "n int", [(n,) for n in (1, 2, 3, 4, 60, 61)]), [], "n"
    )
    boundary_bits = run_boundary_bits(col("bits")).bitwiseOR(lit(2**3 + 2**9 + 2**61))
    assert sorted(collect_tuples(unpack_ranges(words_df, boundary_bits))) == [
        (1, 2),
        (3, 4),
        (60, 60),
        (61, 61),
    ]


def test_deduplicate_bits_keeps_lowest_rank_per_group(spark):
    choice = random.Random(4).choice
    rows = [(choice(["a", None]), choice([1, 2, 3, None]), n // 3) for n in range(450)]
    words_df = pack(
        create_dataframe(spark, "key string, rank int, n int", rows),
        ["key", "rank"],
        "n",
    )
    min_ranks, expected = {}, defaultdict(list)
    for key, rank, number in sorted(rows, key=lambda row: (row[2], row[1] or 99)):
        min_ranks.setdefault((key, number), rank)
    for (key, number), rank in min_ranks.items():
        expected[key, rank].append(number)
    assert (
        decode_bitmap_words(deduplicate_bits(words_df, ["key"], ["rank"])) == expected
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    "keys", [[], [("a",)], [("a", "b")], [("a",), ("b",)]], ids=str
)
def test_insert_or_ignore_matches_row_by_row_inserts(spark, keys, threshold):
    rng = random.Random(6)

    def generate_rows(n_rows):
        values = [None, *range(12)]
        return [
            (insert_order, *rng.choices(values, k=3)) for insert_order in range(n_rows)
        ]

    existing = generate_rows(4)
    incoming = generate_rows(40)
    inserted = []
    key_indices = [[1 + "ab".index(name) for name in key] for key in keys]
    for row in incoming:
        has_conflict = any(
            all(row[i] is not None and row[i] == stored_row[i] for i in indices)
            for indices in key_indices
            for stored_row in existing + inserted
        )
        if row[3] is not None and not has_conflict:
            inserted.append(row)

    dfs = (
        create_dataframe(spark, "turn int, a int, b int, c int", rows)
        for rows in (incoming, existing)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_multiset(
            filter_insertable_rows(*dfs, ["c"], keys, ["turn"])
        ) == Counter(inserted)


def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(8)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((-5, n) for n in range(1000, 1200)), (7000, 7000)]
    edges += [tuple(rng.choices(range(2**40, 2**40 + 300), k=2)) for _ in range(150)]
    edges_df = create_dataframe(spark, "a bigint, b bigint", edges).repartition(6)
    expected = {
        node: root
        for node, root in reference_connected_components(edges).items()
        if node != root
    }
    assert collect_multiset(graph.connected_components(edges_df)) == Counter(
        expected.items()
    )


def test_chains_resolve_to_terminal_node(spark):
    edges = [*((n, n + 1) for n in range(20)), (50, 10)]
    resolved_df = graph.resolve_chains(
        create_dataframe(spark, "node int, successor int", edges)
    )
    assert collect_multiset(resolved_df) == Counter(
        [*((n, 20, 20 - n) for n in range(20)), (50, 20, 11)]
    )


def test_saved_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    values_df = spark.range(40_000).select(
        col("id").cast("string").alias("value"), "id"
    )
    BloomFilter.build(values_df.where("id < 20000"), "value", str(tmp_path / "digest"))
    membership_df = BloomFilter.load(spark, str(tmp_path / "digest")).screen(
        values_df, "value"
    )
    positives = {
        int(value)
        for value, might_contain in collect_tuples(membership_df)
        if might_contain
    }
    assert positives >= set(range(20_000)) and len(positives) < 20_040
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("digest/*.parquet"))
        < 4 * 20_000
    )


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, tmp_path
):
    df = spark.range(3000).select(
        (col("id") % 2000).alias("value"), col("id").alias("block")
    )
    bloom_filter = BloomFilter.build(
        df.where("block < 500"), "value", str(tmp_path / "digest"), 4
    )
    flagged_rows = collect_tuples(bloom_filter.mark(df, col("value")))
    assert bloom_filter.n_blocks == 4 and sorted(
        block for _, block, _ in flagged_rows
    ) == list(range(3000))
    positives = {value for value, _, might_contain in flagged_rows if might_contain}
    assert positives > set(range(500)) and len(positives) < 1200
