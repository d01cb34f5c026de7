"""Jobs that score stored or benchmark forecasts on the January 2025 holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import normalize_label
from ..operators import baselines, evaluate, reports, selection
from .base import Stages


def evaluate_per_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE of the stored per-series forecast by category plus OVERALL."""
    s = Stages(spark, data_dir)
    return evaluate.evaluate_forecast(s.interval_forecast, s.fact)


def top_sku_mean_forecast_wape(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """How wrong is a per-series mean forecast of the top-n SKUs, by category?"""
    s = Stages(spark, data_dir)
    top = selection.top_by_rank(s.fact, "sku_id", 2024, n)
    train = selection.univariate_training_set(s.fact, top)
    fc = baselines.mean_forecast(train).withColumnRenamed("forecast", "predicted")
    aligned = evaluate.align(fc, evaluate.holdout_actuals(s.fact))
    return evaluate.wape_report(aligned)


def _pair(s: Stages, extra=None) -> DataFrame:
    return evaluate.model_pair_aligned(s.interval_forecast, s.quantile_forecast, s.fact, extra=extra)


def compare_models_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE of the per-series ('ARIMA') and global ('TFT') forecasts on the global run's series."""
    return evaluate.compare_models(_pair(Stages(spark, data_dir)))


def model_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' WAPE side by side per category and OVERALL, with point and relative gains."""
    return reports.model_lift(_pair(Stages(spark, data_dir)))


def wape_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' WAPE on holiday, promotion and weekend days and their complements."""
    pair = _pair(Stages(spark, data_dir), extra=["is_holiday", "promo_flag", "is_weekend"])
    return reports.wape_by_day_type(pair)


def most_improved_series(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k series where the global model's WAPE improves most on the per-series model."""
    return reports.most_improved(_pair(Stages(spark, data_dir)), k)


def worst_series(spark: SparkSession, data_dir: str, model_name: str = "ARIMA", k: int = 5,
                 min_volume: int = 50) -> DataFrame:
    """The k highest-WAPE series of one model among series above a volume floor."""
    return reports.worst_series(_pair(Stages(spark, data_dir)), model_name, k, min_volume)


def series_detail(spark: SparkSession, data_dir: str, store_id: str | None = None,
                  sku_id: str | None = None) -> DataFrame:
    """Holdout view of one series; by default the series with the most holdout volume."""
    s = Stages(spark, data_dir)
    if store_id is None or sku_id is None:
        busiest = (evaluate.holdout_actuals(s.fact, positive_only=False)
                   .groupBy("store_id", "sku_id").agg(F.sum("actual").alias("v"))
                   .orderBy(F.col("v").desc(), "store_id", "sku_id").limit(1).collect())
        if not busiest:
            return reports.series_detail(s.fact, s.interval_forecast, s.quantile_forecast, "", "")
        store_id, sku_id = busiest[0]["store_id"], busiest[0]["sku_id"]
    return reports.series_detail(s.fact, s.interval_forecast, s.quantile_forecast, store_id, sku_id)


def wape_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE of the stored per-series forecast by normalised store region."""
    s = Stages(spark, data_dir)
    aligned = evaluate.interval_forecast_aligned(s.interval_forecast, s.fact) \
        .withColumn("region", normalize_label(F.col("region")))
    return evaluate.wape_report(aligned, "region", overall_label="overall")


def forecast_accuracy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAPE, MAPE, sMAPE, RMSE and bias of the stored per-series forecast by category."""
    s = Stages(spark, data_dir)
    return evaluate.accuracy_metrics(evaluate.interval_forecast_aligned(s.interval_forecast, s.fact))


def rmsse_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout MSE per series scaled by its own mean squared one-day change in history."""
    s = Stages(spark, data_dir)
    return evaluate.rmsse(s.interval_forecast, s.fact)


def zero_demand_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored per-series forecast behaves on zero-sales holdout days, which WAPE ignores."""
    s = Stages(spark, data_dir)
    return evaluate.zero_demand(s.interval_forecast, s.fact)


def interval_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of holdout actuals inside the stored 95% intervals, and their mean width, by category."""
    s = Stages(spark, data_dir)
    return evaluate.interval_coverage(s.interval_forecast, s.fact)


def rolling_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day WAPE of the stored per-series forecast per holdout day and category."""
    s = Stages(spark, data_dir)
    return evaluate.rolling_wape(evaluate.interval_forecast_aligned(s.interval_forecast, s.fact))


def forecast_vs_naive_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill of the stored per-series forecast over the weekly seasonal naive benchmark."""
    s = Stages(spark, data_dir)
    top = selection.top_by_rank(s.fact, "sku_id", 2024, 200)
    naive = baselines.seasonal_naive_forecast(selection.univariate_training_set(s.fact, top))
    return evaluate.skill_vs_benchmark(
        evaluate.interval_forecast_aligned(s.interval_forecast, s.fact), naive)


def pinball_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pinball loss and hit rate per quantile level and category for the newest global run."""
    s = Stages(spark, data_dir)
    return reports.pinball_report(s.quantile_forecast, s.fact)


def prediction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested versus returned predictions of the newest run per series: scored, partial or failed."""
    from .selection_jobs import prediction_request_frame
    s = Stages(spark, data_dir)
    return reports.prediction_status(prediction_request_frame(s), s.quantile_forecast)


def benchmark_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast value added: WAPE of the stored per-series forecast and of four benchmarks
    (mean, weekly seasonal naive, 28-day moving average, exponential smoothing) per category,
    on the holdout rows that every method covers."""
    from ..operators import preprocess
    from .selection_jobs import univariate_training_frame
    s = Stages(spark, data_dir)
    train = univariate_training_frame(s)
    bench = {"mean": baselines.mean_forecast(train), "seasonal_naive": baselines.seasonal_naive_forecast(train),
             "moving_average": baselines.moving_average_forecast(train),
             "ses": baselines.ses_forecast(preprocess.fill_zero(train))}
    return evaluate.method_leaderboard(evaluate.interval_forecast_aligned(s.interval_forecast, s.fact), bench)


def interval_coverage_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the stored 95% intervals per forecast step, to check that uncertainty grows
    with the horizon the way the intervals say."""
    s = Stages(spark, data_dir)
    return evaluate.interval_coverage_by_step(s.interval_forecast, s.fact)


def quantile_band_coverage_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the newest global run's P10-P90 band per forecast step (nominal 80%)."""
    s = Stages(spark, data_dir)
    return evaluate.quantile_band_coverage_by_step(s.quantile_forecast, s.fact)
