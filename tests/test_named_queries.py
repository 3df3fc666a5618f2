"""Compare each named query with its DuckDB SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from lossledger.catalog import equivalent_sql, named_queries
from lossledger.operators import joins
from tests.comparing import assert_matches_sql, collect_tuples

QUERIES = named_queries()
SQL = equivalent_sql()
CASES = [
    (name, dataset)
    for dataset in ("sample", "odd", "empty")
    for name in QUERIES
    if name in SQL or dataset == "empty"
]


def get_documented_columns(name):
    markdown = (Path(__file__).parent.parent / "docs" / "queries.md").read_text("utf-8")
    return re.findall(
        r"\w+", re.search(rf"### {name}\n[^#]*- Result:([^#]*)", markdown)[1]
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle.

    Edge-case data uses a separate session with broadcast joins disabled and an unusual time zone.
    Lookups sample every row, so that even these small tables have hot keys to salt.
    """
    edge_case_session = spark.newSession()
    edge_case_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    edge_case_session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (edge_case_session, odd_dir),
        "empty": (spark, empty_dir),
    }

    def check_query(name, dataset):
        session, data_dir = inputs[dataset]
        result_df = QUERIES[name](session, data_dir)
        assert result_df.columns == get_documented_columns(name)
        if name in SQL:
            assert_matches_sql(result_df, SQL[name], data_dir)
        else:
            expected = (
                [("all", None, None, 0)] if name == "approx_distinct_proofs" else []
            )
            assert collect_tuples(result_df) == expected

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "PROBED_SHARE", 1.0)
        pool = ThreadPoolExecutor(6)
        yield {case: pool.submit(check_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
