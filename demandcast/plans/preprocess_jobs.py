"""Jobs that prepare the per-series training panel: grids, outliers, steps, seasonality, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import preprocess, profiles
from .base import Stages
from .selection_jobs import univariate_training_frame


def regularize_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training series on a full daily grid, gaps filled by linear interpolation."""
    return preprocess.regularize(univariate_training_frame(Stages(spark, data_dir)))


def fill_missing_days_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training series on a full daily grid, absent days counted as zero sales."""
    return preprocess.fill_zero(univariate_training_frame(Stages(spark, data_dir)))


def clean_spikes_and_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolated outliers against a 15-day rolling median and MAD replaced by the median."""
    return preprocess.clean_spikes(regularize_daily_grid(spark, data_dir))


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """t-test of each series' mean day-to-day change, flagging drift."""
    return preprocess.detect_drift(regularize_daily_grid(spark, data_dir))


def adjust_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level shifts found per series, earlier history moved to the latest level."""
    return preprocess.adjust_steps(regularize_daily_grid(spark, data_dir))


def decompose_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend, weekly, yearly and remainder parts of each series."""
    return preprocess.decompose(regularize_daily_grid(spark, data_dir))


def holiday_effects(spark: SparkSession, data_dir: str, region: str = "US") -> DataFrame:
    """Per series and regional holiday: mean units against same-weekday days nearby."""
    s = Stages(spark, data_dir)
    return preprocess.holiday_effects(s.fact, s.holidays, region)


def pooled_holiday_lifts(spark: SparkSession, data_dir: str, region: str = "US") -> DataFrame:
    """Each series' holiday lifts, drawn towards its category's the more, the less the series tells by itself."""
    s = Stages(spark, data_dir)
    return preprocess.pooled_holiday_lifts(s.fact, s.holidays, region)


def intermittent_demand_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth, erratic, intermittent or lumpy class of each series from ADI and CV squared."""
    return profiles.demand_classes(fill_missing_days_zero(spark, data_dir))
