"""Tests that compare approximate queries and samples against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from lossledger.catalog import equivalent_sql
from lossledger.plans.estimates import sketches
from lossledger.plans.history.snapshots import get_current_records
from lossledger.plans.reports.evidence import audit_sample, stratified_sample
from lossledger.schema import LOSS_ITEM
from lossledger.sources.tables import read_table
from tests.comparing import collect_multiset, connect_duckdb, collect_tuples

LINKS_SQL = "SELECT trim(loss_proof, ' ') AS proof FROM snapshot_rows WHERE loss_proof IS NOT NULL"


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_duckdb_query(
        data_dir,
        """SELECT ['date', 'conflict', NULL, 'all'][grouping(conflict, as_of) + 1], conflict, as_of,
                  count(DISTINCT proof_id)
           FROM stored_losses GROUP BY ROLLUP (conflict, as_of)""",
    )
    estimates = collect_tuples(sketches.approx_distinct_proofs(spark, data_dir))
    expected = {row[:3]: pytest.approx(row[3], rel=0.05, abs=2) for row in exact}
    assert (
        len(estimates) == len(exact)
        and {row[:3]: row[3] for row in estimates} == expected
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    link_expr = """CASE WHEN id % 3 = 0 THEN 'gallery' WHEN id % 900 = 1 THEN ''
                   WHEN id % 2400 = 2 THEN 'rare' ELSE string(id) END"""
    df = spark.range(0, 720_000, 1, 7).select(expr(link_expr).alias("loss_proof"))
    assert sorted(collect_tuples(sketches.find_frequent_links(df))) == [
        ("", pytest.approx(800, abs=360), 720_000),
        ("gallery", pytest.approx(240_000, abs=360), 720_000),
    ]


def test_finds_all_heavy_hitters_with_counts_within_error_bound(spark, data_dir):
    counts = dict(
        run_duckdb_query(
            data_dir, f"SELECT proof, count(*) FROM ({LINKS_SQL}) GROUP BY ALL"
        )
    )
    total = sum(counts.values())
    estimates = collect_tuples(sketches.approx_heavy_proofs(spark, data_dir))
    assert {link for link, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in estimates
    }
    for link, estimate, n_total in estimates:
        assert (
            n_total == total
            and abs(estimate - counts[link]) <= total / 2000 <= counts[link]
        )


def test_delay_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    delays = defaultdict(list)
    sql = r"""
        WITH fates AS (
            SELECT conflict, party, category_name, type_name, loss_id, as_of::DATE AS day,
                   min(loss_type) AS fate
            FROM stored_losses
            WHERE regexp_full_match(as_of, '\d{4}-\d\d-\d\d') AND try_cast(as_of AS DATE) NOT NULL
            GROUP BY ALL
        ), compared AS (
            SELECT *, fate <> first(fate) OVER record AS revised, first(day) OVER record AS listed
            FROM fates WINDOW record AS (
                PARTITION BY conflict, party, category_name, type_name, loss_id ORDER BY day)
        )
        SELECT category_name, min(day - listed) FROM compared WHERE revised
        GROUP BY conflict, party, category_name, type_name, loss_id"""
    for category, delay in run_duckdb_query(data_dir, sql):
        delays[category].append(delay)

    rows = collect_tuples(sketches.approx_revision_delay_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        name: len(days) for name, days in delays.items()
    }
    for category, n, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in delays[category]
            assert (
                sum(delay < value for delay in delays[category])
                <= (probability + 0.01) * n
            )
            assert (
                sum(delay <= value for delay in delays[category])
                >= (probability - 0.01) * n
            )


def test_known_proof_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    stored = {
        proof
        for (proof,) in run_duckdb_query(data_dir, "SELECT proof FROM stored_proofs")
    }
    links = {proof for (proof,) in run_duckdb_query(data_dir, LINKS_SQL)}
    results = collect_tuples(sketches.approx_known_proof_filter(spark, data_dir))
    positives = {proof for proof, maybe_known in results if maybe_known}
    assert Counter(proof for proof, _ in results) == Counter(links)
    assert (
        links & stored <= positives
        and len(positives - stored) <= 0.002 * len(links - stored) + 1
    )


def test_audit_sample_draws_up_to_five_current_losses_per_category(spark, odd_dir):
    strata = defaultdict(set)
    draws = defaultdict(list)
    for row in run_duckdb_query(odd_dir, equivalent_sql()["current_losses"]):
        strata[row[:3]].add((*row[3:5], row[6], row[8]))
    for row in collect_tuples(audit_sample(spark, odd_dir)):
        draws[row[:3]].append(row[3:])

    assert draws.keys() == strata.keys()
    for stratum, records in strata.items():
        n_draws = min(5, len(records))
        assert sorted(draw[0] for draw in draws[stratum]) == list(range(1, n_draws + 1))
        assert len({draw[1:5] for draw in draws[stratum]} & records) == n_draws
        assert {draw[5:] for draw in draws[stratum]} == {
            (len(records), len(records) / n_draws)
        }


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    current_df = get_current_records(read_table(spark, sample_dir, LOSS_ITEM))
    sample = collect_multiset(stratified_sample(current_df))
    assert sample == collect_multiset(stratified_sample(current_df.repartition(5)))
    assert sample != collect_multiset(stratified_sample(current_df, seed=8))


def test_sampling_is_uniform_within_strata(spark):
    records_df = spark.range(40_000).selectExpr(
        "'c' conflict",
        "'p' party",
        "string(id div 20) category_name",
        "'t' type_name",
        "id % 20 loss_id",
    )
    draw_counts = collect_multiset(stratified_sample(records_df).select("loss_id"))
    assert len(draw_counts) == 20 and all(420 < n < 580 for n in draw_counts.values())
