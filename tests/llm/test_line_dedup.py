import random
from collections import Counter

import numpy as np
import pytest

from lossledger.llm import line_dedup
from lossledger.llm.cuckoo import CuckooFilter
from lossledger.llm.line_dedup import IndexSettings, LineIndex, drop_frequent_lines
from tests.comparing import collect_multiset, settings, collect_tuples
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    ascii_lower,
    create_docs_df,
    add_clashing_columns,
    with_edge_case_rows,
)


def key_of(line):
    return ascii_lower(line).strip(" \t\n\v\f\r")


def find_frequent_keys(indexed_rows, threshold):
    keys_per_doc = (
        set(map(key_of, (text or "").split("\n"))) for _, text in set(indexed_rows)
    )
    counts = Counter(key for doc_keys in keys_per_doc for key in doc_keys)
    return {key for key, count in counts.items() if key and count >= threshold}


def reference_line_dedup(rows, indexed_rows, threshold):
    frequent_keys = find_frequent_keys(indexed_rows, threshold)
    report = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if key_of(line) not in frequent_keys]
        report.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return report


def count_filter_entries(index):
    filters = collect_tuples(index.spark.read.parquet(*index.parts["filters"]))
    return sum(
        np.count_nonzero(CuckooFilter.from_bytes(data).buckets) for _, data in filters
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def generate_line():
        key = rng.choice(
            [f"line é {rng.randrange(90)}", f"own {rng.random()}", "", "menu"]
        )
        return (
            rng.choice(["", " \t", " "])
            + rng.choice([key, key.title()])
            + rng.choice(" \r")
        )

    return with_edge_case_rows(
        [
            "\n".join(generate_line() for _ in range(rng.randint(1, 60)))
            for _ in range(250)
        ]
    )


def test_removes_lines_shared_by_at_least_ten_documents(spark, rows):
    expected = Counter(
        (doc_id, None if text is None else report[-1], *CLASHING_COLUMNS)
        for (doc_id, text), report in zip(rows, reference_line_dedup(rows, rows, 10))
    )
    assert (
        collect_multiset(
            drop_frequent_lines(add_clashing_columns(create_docs_df(spark, rows)))
        )
        == expected
    )


def test_index_reflects_inserts_and_deletes(spark, rows, tmp_path):
    docs = create_docs_df(spark, rows)
    first_batch = rows[:100]
    second_batch = rows[60:]
    initial_index = LineIndex(spark, IndexSettings(5, n_shards=2)).insert(
        create_docs_df(spark, first_batch)
    )
    full_index = initial_index.insert(create_docs_df(spark, second_batch)).save(
        str(tmp_path / "index")
    )
    unindexed_rows = [(doc_id + 1000, text) for doc_id, text in first_batch]
    restored_index = full_index.delete(
        create_docs_df(
            spark, [*(set(second_batch) - set(first_batch)), *unindexed_rows]
        )
    )

    assert len(find_frequent_keys(first_batch, 5)) < len(find_frequent_keys(rows, 5))
    for index, indexed_rows in ((full_index, rows), (restored_index, first_batch)):
        assert collect_multiset(index.report(docs)) == Counter(
            reference_line_dedup(rows, indexed_rows, 5)
        )
        assert count_filter_entries(index) == len(find_frequent_keys(indexed_rows, 5))
    assert collect_multiset(restored_index.reference_counts()) == collect_multiset(
        initial_index.reference_counts()
    )


def test_index_reshards_and_uses_exact_lookup_for_shards_over_size_limit(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(line_dedup, "MAX_SHIPPED_FILTER_BYTES", 200)
    docs = create_docs_df(spark, rows)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        index = LineIndex(
            spark, IndexSettings(3, keys_per_shard=10, n_shards=1)
        ).insert(docs)
        assert collect_multiset(index.report(docs)) == Counter(
            reference_line_dedup(rows, rows, 3)
        )
    assert index.settings.n_shards >= len(find_frequent_keys(rows, 3)) / 10


def test_cuckoo_filter_removes_only_deleted_hashes():
    hashes = np.random.default_rng(1).integers(2**64, size=120_000, dtype=np.uint64)
    retained_hashes, deleted_hashes, unseen_hashes = np.split(hashes, [13_000, 26_000])
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(hashes[:26_000]).to_bytes())
    assert (
        cuckoo.contains(deleted_hashes).all()
        and cuckoo.contains(unseen_hashes).mean() < 0.001
    )
    cuckoo.delete(deleted_hashes)
    assert (
        cuckoo.contains(retained_hashes).all()
        and cuckoo.contains(deleted_hashes).mean() < 0.001
    )
    assert not cuckoo.insert(unseen_hashes)
