"""Descriptive jobs over the curated fact and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import evaluate, hierarchy, profiles, quality, reports
from .base import Stages


def promo_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average units on promotion days over ordinary days, per category."""
    return profiles.promo_lift(Stages(spark, data_dir).fact)


def weekday_profile_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per weekday as an index over the category mean, to check the weekly pattern."""
    return profiles.relative_profile(Stages(spark, data_dir).fact, "day_of_week")


def seasonal_profile_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean units per calendar month as an index over the category mean, to check yearly seasonality."""
    return profiles.relative_profile(Stages(spark, data_dir).fact, "sale_month")


def holiday_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on each fixed holiday date against ordinary days of the same months, per category."""
    return profiles.holiday_lift(Stages(spark, data_dir).fact)


def weather_sensitivity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation and least-squares slope of daily units on temperature, per category."""
    return profiles.weather_sensitivity(Stages(spark, data_dir).fact)


def price_elasticity_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-log slope of units on price per SKU over its selling days, all stores pooled."""
    return profiles.price_elasticity(Stages(spark, data_dir).fact)


def weekly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) units, revenue, active series and promotion rows per category."""
    return profiles.weekly_sales(Stages(spark, data_dir).fact)


def region_month_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units by normalised region and month, with region subtotals and a grand total."""
    return profiles.region_month_rollup(Stages(spark, data_dir).fact)


def abc_classification_of_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/B/C classes of SKUs by the cumulative share of 2024 revenue ranked before them."""
    return profiles.abc_classes(Stages(spark, data_dir).fact)


def approx_distinct_series_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based counts of distinct series and stores per category."""
    return profiles.approx_distinct_by(Stages(spark, data_dir).fact)


def approx_units_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of daily units per category."""
    return profiles.approx_units_quantiles(Stages(spark, data_dir).fact)


def demand_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of binned daily units between Q4 2024 and Jan-Feb 2025, per category."""
    return profiles.population_stability(Stages(spark, data_dir).fact,
                                         ("2024-10-01", "2024-12-31"), ("2025-01-01", "2025-02-28"))


def series_lifecycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, rows, zero days, missing days and volume of each series."""
    return profiles.series_lifecycle(Stages(spark, data_dir).fact)


def raw_sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw feed breaking each data rule, so silent drops in later joins are visible."""
    s = Stages(spark, data_dir)
    return quality.raw_quality(s.raw, s.store_dim, s.sku_dim)


def dimension_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension keys stored more than once, and whether their copies disagree."""
    s = Stages(spark, data_dir)
    return (quality.dimension_duplicates(s.store_dim, "store_id", "store_dim")
            .unionByName(quality.dimension_duplicates(s.sku_dim, "sku_id", "sku_dim")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late raw rows arrive per sale month, to size reprocessing windows."""
    return quality.late_arrivals(Stages(spark, data_dir).raw)


def restated_sales_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-SKU-days whose figures a later load restated, with the first and the final units."""
    return quality.restated_keys(Stages(spark, data_dir).raw)


def quantile_crossing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored scoring run: missing or unreadable values, crossing quantiles, bad levels and dates."""
    return quality.quantile_run_checks(Stages(spark, data_dir).quantile_forecast)


def bottom_up_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-series forecast summed to category and total per day, with shares."""
    s = Stages(spark, data_dir)
    return hierarchy.bottom_up_rollup(s.interval_forecast, s.sku_dim)


def top_down_forecast_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-day forecast totals split to series by their share of 2024 units."""
    s = Stages(spark, data_dir)
    return hierarchy.top_down_allocation(hierarchy.bottom_up_rollup(s.interval_forecast, s.sku_dim), s.fact)


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, series, stores, SKUs and date range of the curated fact and both forecast tables."""
    s = Stages(spark, data_dir)
    return reports.panel_summary(s.fact, s.interval_forecast, s.quantile_forecast)


def normalize_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored quantile predictions as typed point forecasts (parsed dates and values)."""
    return evaluate.normalize_quantile_forecast(Stages(spark, data_dir).quantile_forecast)


def latest_prediction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest scoring run's predictions, normalised, with P10, P50 and P90."""
    return evaluate.with_quantile_levels(evaluate.latest_run(Stages(spark, data_dir).quantile_forecast))
