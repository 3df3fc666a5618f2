"""Tests for model quality on held-out rows, which must never leak into training."""

import json
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from lossledger.plans.models.attrition import (
    backtest_forecast,
    forecast_category_totals,
)
from lossledger.plans.models.categories import (
    label_type_names,
    predict_categories,
    predict_missing_category,
)
from lossledger.plans.models.fate_clusters import (
    SHARES,
    cluster_type_fates,
    cluster_types,
)
from lossledger.plans.models.revisions import predict_status_revision, score_revisions
from lossledger.schema import LOSS_ITEM, RECORD_KEY, SNAPSHOT_ROWS, SUMMARY
from lossledger.scratch import get_checkpoint_dir
from lossledger.sources.tables import read_table
from tests.comparing import collect_multiset, connect_duckdb, collect_tuples
from tests.odd_tables import create_dataframe


def read_latest_report(spark, label):
    report_paths = Path(get_checkpoint_dir(spark)).rglob(f"{label}-*.json")
    return json.loads(
        max(report_paths, key=lambda path: path.stat().st_mtime_ns).read_text()
    )


def test_forecast_outperforms_last_value_baseline(spark, large_dir):
    backtest_pdf = (
        forecast_category_totals(spark, large_dir)
        .toPandas()
        .dropna(subset="actual_total")
    )
    forecast_error, baseline_error = (
        (backtest_pdf[column] - backtest_pdf.actual_total).abs().clip(upper=20).sum()
        for column in ("forecast_total", "last_total")
    )
    assert len(backtest_pdf) >= 1000 and forecast_error <= 0.9 * baseline_error
    assert read_latest_report(spark, "forecast-quality") == pytest.approx(
        {
            "n_checked": len(backtest_pdf),
            "forecast_error": forecast_error,
            "last_total_error": baseline_error,
        }
    )


def test_forecast_is_robust_to_outliers_and_ignores_future_data(spark):
    def run_forecast(totals):
        days = (str(date(2024, 1, 1) + timedelta(n)) for n in range(30))
        rows = [
            (day, "c", "p", None, 0, 0, 0, 0, total) for day, total in zip(days, totals)
        ]
        backtest_df = backtest_forecast(create_dataframe(spark, SUMMARY, rows)).orderBy(
            "forecast_day"
        )
        return [
            value for (value,) in collect_tuples(backtest_df.select("forecast_total"))
        ]

    linear_totals = [100 + 3 * n for n in range(30)]
    assert run_forecast(linear_totals) == linear_totals[23:]
    assert (
        run_forecast(
            [*linear_totals[:10], None, *linear_totals[11:22], 1, *[2**31 - 1] * 7]
        )
        == linear_totals[23:]
    )


def test_forecast_uses_full_history_of_long_series(spark):
    # Ten losses a day for 260 days, then one a day: most slopes are 10, but the recent ones are not.
    totals = [10 * min(n, 260) + max(n - 260, 0) for n in range(365)]
    days = (str(date(2023, 1, 1) + timedelta(n)) for n in range(365))
    rows = [
        (day, "c", "p", None, 0, 0, 0, 0, total) for day, total in zip(days, totals)
    ]
    backtest_df = backtest_forecast(create_dataframe(spark, SUMMARY, rows)).select(
        "forecast_total"
    )
    assert sorted(collect_tuples(backtest_df)) == [
        (totals[-8] + 10 * horizon,) for horizon in range(1, 8)
    ]


def test_edge_case_series_get_seven_finite_forecasts_each(spark, odd_dir):
    backtest_pdf = forecast_category_totals(spark, odd_dir).toPandas()
    assert set(
        backtest_pdf.groupby(
            ["conflict", "party", "category_name"], dropna=False
        ).size()
    ) == {7}
    assert (
        np.isfinite(backtest_pdf.forecast_total).all()
        and (backtest_pdf.forecast_total >= 0).all()
    )


def test_category_model_meets_holdout_accuracy_threshold(spark, large_dir):
    predictions_pdf = predict_missing_category(spark, large_dir).toPandas()
    holdout_pdf = predictions_pdf[
        predictions_pdf.held_out & predictions_pdf.known_category.notna()
    ]
    accuracy = (holdout_pdf.predicted_category == holdout_pdf.known_category).mean()
    assert accuracy >= 0.85
    assert read_latest_report(spark, "category-accuracy")["accuracy"] == pytest.approx(
        accuracy
    )


def test_edge_case_names_are_labelled_and_holdout_labels_do_not_leak(spark, odd_dir):
    names_df = label_type_names(read_table(spark, odd_dir, SNAPSHOT_ROWS))
    expected = connect_duckdb(odd_dir).sql(
        """SELECT name, first(category ORDER BY category IS NULL, n DESC, category),
                  length(name) % 5 = 0
           FROM (SELECT trim(type_name, ' ') AS name, trim(category_name, ' ') AS category,
                        count(*) AS n FROM snapshot_rows GROUP BY ALL)
           WHERE name <> '' GROUP BY name"""
    )
    assert set(collect_tuples(names_df)) == set(expected.fetchall())

    def collect_predictions(labelled_df):
        return dict(
            collect_tuples(
                predict_categories(labelled_df).select(
                    "type_name", "predicted_category"
                )
            )
        )

    baseline = collect_predictions(names_df)
    altered_label = when(col("held_out"), "Boats").otherwise(col("known_category"))
    assert baseline == collect_predictions(
        names_df.withColumn("known_category", altered_label)
    )
    assert len(baseline) == names_df.count() and None not in baseline.values()
    assert set(
        collect_predictions(names_df.withColumn("held_out", lit(True))).values()
    ) == {None}


def test_revision_model_meets_holdout_auc_threshold(spark, large_dir):
    holdout_pdf = predict_status_revision(spark, large_dir).where("held_out").toPandas()
    n_revised = holdout_pdf.revised.sum()
    u_statistic = (
        holdout_pdf.probability.rank()[holdout_pdf.revised].sum()
        - n_revised * (n_revised + 1) / 2
    )
    auc = u_statistic / (n_revised * (len(holdout_pdf) - n_revised))
    assert auc >= 0.75
    assert read_latest_report(spark, "revision-quality")[
        "held_out_auc"
    ] == pytest.approx(auc, abs=1e-9)


def test_edge_case_records_are_labelled_and_holdout_outcomes_do_not_leak(
    spark, odd_dir
):
    losses_df = read_table(spark, odd_dir, LOSS_ITEM)
    scored_df = score_revisions(losses_df)
    expected = connect_duckdb(odd_dir).sql(
        f"""SELECT {", ".join(RECORD_KEY)}, first(fate ORDER BY as_of), count(DISTINCT fate) > 1,
                   loss_id % 5 = 0
            FROM (SELECT {", ".join(RECORD_KEY)}, as_of, min(loss_type) AS fate
                  FROM stored_losses GROUP BY ALL)
            GROUP BY ALL"""
    )
    assert set(collect_tuples(scored_df.drop("probability"))) == set(
        expected.fetchall()
    )
    assert all(
        0 < probability < 1
        for (probability,) in collect_tuples(scored_df.select("probability"))
    )

    revision_columns = {"as_of": lit("later than all"), "loss_type": lit("raised")}
    revisions_df = losses_df.where("loss_id % 5 = 0 AND conflict != ''").withColumns(
        revision_columns
    )
    rescored_df = score_revisions(losses_df.unionByName(revisions_df))
    assert collect_multiset(rescored_df.drop("revised")) == collect_multiset(
        scored_df.drop("revised")
    )
    assert collect_multiset(rescored_df) != collect_multiset(scored_df)


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_types_form_five_compact_clusters(spark, request, tables):
    clustered_pdf = cluster_type_fates(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = clustered_pdf[list(SHARES)].to_numpy()
    labels = clustered_pdf.cluster_no.to_numpy()
    assert set(labels) == set(range(5))
    assert clustered_pdf.groupby(list(SHARES)).cluster_no.nunique().max() == 1

    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_small_input_gets_one_cluster_per_distinct_point(spark):
    loss_types = {"a": "destroyed", "b": "destroyed", None: "sunk"}
    rows = [
        ("d", "c", "p", None, name, 1, loss_type, None)
        for name, loss_type in loss_types.items()
    ]
    clustered_df = cluster_types(create_dataframe(spark, LOSS_ITEM, rows)).select(
        "type_name", "cluster_no"
    )
    assert dict(collect_tuples(clustered_df)) == {None: 0, "a": 1, "b": 1}
