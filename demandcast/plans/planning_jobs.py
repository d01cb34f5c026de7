"""Jobs that turn stored forecasts into what planners use, and check a model's input before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import drift, planning, reconcile
from ..operators.evaluate import HOLDOUT_END, HOLDOUT_START
from ..session import checkpoint_root
from ..sources import tables
from .base import Stages, publish, tables_root
from .selection_jobs import covariate_training_frame, prediction_request_frame


def publish_planning_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One planning forecast per store, SKU and day: the newest global run, else the per-series forecast.

    The forecast is staged first, so that the published table, partitioned by day, is filled from finished rows.
    """
    s, root = Stages(spark, data_dir), tables_root(spark)
    forecast = planning.planning_forecast(s.interval_forecast, s.quantile_forecast, HOLDOUT_START, HOLDOUT_END)
    staging = "planning_forecast_staging"
    staged = publish(forecast, staging)
    out = publish(staged, "planning_forecast", ["sale_date"], ["store_id", "sku_id"], "Planning forecast per store, SKU and day")
    tables.drop_table(spark, root, staging)
    return out.select(*planning.KEY, "model_name", "predicted", "p10", "p90")


def hierarchical_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per level of series, store-category, region-category and total forecasts before and after they add up.

    The reconciled forecasts of every level are published by day.
    """
    s = Stages(spark, data_dir)
    leaves = reconcile.sales_leaves(s.interval_forecast, s.fact, s.store_dim, s.sku_dim, HOLDOUT_START, HOLDOUT_END,
                                    ("2024-12-04", "2024-12-31"))
    checkpoint_root(spark)
    nodes = reconcile.reconcile(leaves.checkpoint(), reconcile.SALES_LEVELS)  # every level reads the leaves
    return reconcile.accuracy_by_level(publish(nodes, "reconciled_forecast", ["sale_date"], ["level", "store_id", "sku_id"]))


def full_catalogue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 28-day forecast for every selling series, split down from models of region-category totals."""
    s = Stages(spark, data_dir)
    return planning.catalogue_forecast(s.fact, s.holidays, "2024-12-31")


NUMERIC = ["price", "weather_temp_f", "regular_price"]
CATEGORICAL = ["promo_flag", "is_holiday", "is_weekend", "day_of_week", "sale_month", "store_id", "sku_id", "region",
               "category", "brand", "store_format", "lifecycle"]


def feature_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the covariates of the prediction request's future rows are from those of the training rows."""
    s = Stages(spark, data_dir)
    future = prediction_request_frame(s).where("units_sold is null")
    return drift.feature_drift(covariate_training_frame(s), future, NUMERIC, CATEGORICAL)
