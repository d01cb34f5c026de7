"""Benchmark forecasts of the training series over the holdout, and a rolling-origin backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import series_id
from ..functions.metrics import pct_ratio
from ..operators import backtest, baselines, preprocess
from ..session import checkpoint_root
from .base import Stages
from .selection_jobs import univariate_training_frame


def mean_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive benchmark: each series' mean daily units on every holdout day."""
    return baselines.mean_forecast(univariate_training_frame(Stages(spark, data_dir)))


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly seasonal naive benchmark: the latest training value on the same weekday."""
    return baselines.seasonal_naive_forecast(univariate_training_frame(Stages(spark, data_dir)))


def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-level benchmark: mean of the last 28 training days, held flat."""
    return baselines.moving_average_forecast(univariate_training_frame(Stages(spark, data_dir)))


def ses_baseline_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.2) -> DataFrame:
    """Simple exponential smoothing on the zero-filled grid, held flat over the holdout."""
    grid = preprocess.fill_zero(univariate_training_frame(Stages(spark, data_dir)))
    return baselines.ses_forecast(grid, alpha)


def rolling_origin_backtest(spark: SparkSession, data_dir: str, first_origin: str = "2024-02-01",
                            last_origin: str = "2024-12-01", window: int = 28) -> DataFrame:
    """28-day moving-average forecasts from monthly origins, scored on the next 28 days.

    Each training row belongs to at most one origin's history window (the next
    first of month within `window` days) and at most one scoring window (its own
    month's first day, if within `window` days), so origins are attached with
    column arithmetic and equi-joins instead of a range join.
    """
    s = Stages(spark, data_dir)
    train = univariate_training_frame(s, extra=("category",))
    lo, hi = F.lit(first_origin).cast("date"), F.lit(last_origin).cast("date")
    next_first = F.add_months(F.trunc("sale_date", "month"), 1)
    hist_origin = F.when((F.datediff(next_first, "sale_date") <= window) & next_first.between(lo, hi), next_first)
    own_first = F.trunc("sale_date", "month")
    score_origin = F.when((F.datediff("sale_date", own_first) <= window - 1) & own_first.between(lo, hi), own_first)
    fc = (train.withColumn("origin", hist_origin).where(F.col("origin").isNotNull())
               .groupBy("store_id", "sku_id", "origin").agg(F.avg("units_sold").alias("forecast"))
               .where(F.col("forecast").isNotNull()))
    scored = (train.where(F.col("units_sold") > 0).withColumn("origin", score_origin)
                   .where(F.col("origin").isNotNull())
                   .join(fc, ["store_id", "sku_id", "origin"]))
    g = scored.groupBy("origin", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("units_sold").alias("total_actual"),
        F.sum(F.abs(F.col("forecast") - F.col("units_sold"))).alias("_e"))
    return g.select("origin", "category", "n", F.col("total_actual").cast("long").alias("total_actual"),
                    pct_ratio(F.col("_e"), F.col("total_actual")).alias("weighted_mape_pct"))


COVARIATES = ("category", "promo_flag", "price", "regular_price", "weather_temp_f", "is_holiday")


def backtest_per_series_models(spark: SparkSession, data_dir: str, first_origin: str = "2024-02-01",
                               last_origin: str = "2024-12-01") -> DataFrame:
    """Per-series ARIMA ('ARIMA') and global covariate model ('TFT'), fitted anew at monthly origins and scored on
    the same 28 days as the moving-average backtest."""
    s = Stages(spark, data_dir)
    checkpoint_root(spark)
    train = univariate_training_frame(s, extra=COVARIATES).withColumn(
        "series_id", series_id(F.col("store_id"), F.col("sku_id"))).checkpoint()
    targets = backtest.scored_rows(train, first_origin, last_origin).checkpoint()
    return backtest.backtest(targets, {"ARIMA": backtest.per_series_forecasts(train, targets, s.holidays),
                                       "TFT": backtest.global_forecasts(train, targets)})
