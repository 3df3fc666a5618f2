"""Estimate loss rates per category and forecast totals one week ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    first,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    median,
    posexplode,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from lossledger.operators.joins import null_safe_join
from lossledger.plans.reports.trends import observations
from lossledger.schema import CATEGORY_KEY, SUMMARY
from lossledger.scratch import report, save
from lossledger.sources.tables import read_table

HORIZON_DAYS = 7

# The forecast rate is the median slope between observations at these offsets, over the whole
# series. The forecast level is validated against the last three observations.
SLOPE_STEPS = (1, 2, 4, 8)
LEVEL_POINTS = 3

# Cap each absolute error so that one misparsed heading cannot dominate the backtest metrics.
ERROR_CAP = 20


def fit_linear_trends(summary_df: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line per series, returning slope, last fitted value and R-squared.

    The sums use exact decimals, so the result is independent of row order.
    """
    x = unix_date("day").cast("decimal(7,0)")
    y = col("total").cast("decimal(10,0)")
    n = count("*").cast("decimal(7,0)")

    def scaled_covariance(a: Column, b: Column) -> Column:
        return (n * F.sum(a * b) - F.sum(a) * F.sum(b)).cast("double")

    slope = try_divide(scaled_covariance(x, y), scaled_covariance(x, x))
    fitted = (
        F.sum(y).cast("double") + slope * (n * F.max(x) - F.sum(x)).cast("double")
    ) / n
    return (
        observations(summary_df)
        .groupBy(*CATEGORY_KEY)
        .agg(
            count("*").alias("n_points"),
            F.max("day").alias("last_day"),
            F.round(slope, 9).alias("losses_per_day"),
            F.round(fitted, 9).alias("fitted_total"),
            F.round(
                try_divide(slope * scaled_covariance(x, y), scaled_covariance(y, y)), 9
            ).alias("r_squared"),
        )
        .where(col("n_points") >= min_points)
    )


def fit_robust_trends(observations_df: DataFrame) -> DataFrame:
    """Return ``last_day``, ``last_total``, the daily ``rate`` and the latest ``level`` per series.

    Rate and level use medians to be robust to misparsed headings. The level is the last total,
    unless that is an outlier relative to the median estimate from the latest observations.
    """
    series_window = Window.partitionBy(*CATEGORY_KEY)
    recency_window = series_window.orderBy(desc("day"))
    total = col("total").cast("double")
    slopes = [
        (total - lead(total, offset).over(recency_window))
        / datediff("day", lead("day", offset).over(recency_window))
        for offset in SLOPE_STEPS
    ]
    age_days = datediff(first("day").over(recency_window), "day")
    slopes_df = observations_df.withColumns(
        {
            "age": age_days,
            "nth": row_number().over(recency_window),
            "slopes": array(*slopes),
        }
    )
    latest_df = (
        slopes_df.select("*", posexplode("slopes").alias("slope_no", "slope"))
        .withColumn("rate", greatest(median("slope").over(series_window), lit(0.0)))
        .where((col("slope_no") == 0) & (col("nth") <= LEVEL_POINTS))
    )
    last_total = max_by("total", "day")
    median_level = median(total + col("rate") * col("age"))
    within_tolerance = F.abs(last_total - median_level) <= greatest(
        lit(2.0), median_level / 4
    )
    return latest_df.groupBy(*CATEGORY_KEY).agg(
        F.max("day").alias("last_day"),
        last_total.alias("last_total"),
        F.max("rate").alias("rate"),
        when(within_tolerance, last_total).otherwise(median_level).alias("level"),
    )


def backtest_forecast(summary_df: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier observations and join the actual totals.

    Losses are bursty, so the most likely total is below the trend and forecasts are rounded down.
    """
    write_result = save(
        observations(summary_df), "observations", latest=F.max(unix_date("day"))
    )
    cutoff = date_from_unix_date(lit((write_result.measures["latest"] or 0) - horizon))
    forecast_days = explode(sequence(date_add(cutoff, 1), date_add(cutoff, horizon)))
    trend = col("level") + col("rate") * datediff("forecast_day", "last_day")
    forecasts_df = fit_robust_trends(
        write_result.rows.where(col("day") <= cutoff)
    ).withColumn("forecast_day", forecast_days)
    actuals_df = write_result.rows.where(col("day") > cutoff).withColumnsRenamed(
        {"day": "forecast_day", "total": "actual_total"}
    )
    return null_safe_join(
        forecasts_df, actuals_df, [*CATEGORY_KEY, "forecast_day"], "left"
    ).select(
        *CATEGORY_KEY,
        "forecast_day",
        "last_total",
        "actual_total",
        greatest(floor(trend).cast("double"), lit(0.0)).alias("forecast_total"),
    )


def forecast_error_aggs() -> dict[str, Column]:
    """Build aggregates that sum capped absolute errors for the forecast and last-total baseline."""

    def sum_capped_errors(prediction_col: str) -> Column:
        error = F.abs(col(prediction_col).cast("double") - col("actual_total"))
        return F.sum(when(error > ERROR_CAP, ERROR_CAP).otherwise(error))

    return {
        "n_checked": count("actual_total"),
        "forecast_error": sum_capped_errors("forecast_total"),
        "last_total_error": sum_capped_errors("last_total"),
    }


def fit_attrition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate losses per day by fitting a linear trend to each category's cumulative total."""
    return fit_linear_trends(read_table(spark, data_dir, SUMMARY))


def forecast_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a one-week forecast of each category's total against the last week of data."""
    backtest_df = backtest_forecast(read_table(spark, data_dir, SUMMARY))
    write_result = save(backtest_df, "forecasts", **forecast_error_aggs())
    report(spark, "forecast-quality", write_result.measures)
    return write_result.rows
