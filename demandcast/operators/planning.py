"""Forecasts that planners use: one per store, SKU and day from both models, and one for every selling series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_range_filter
from ..functions.joins import checked_broadcast, null_safe_join
from ..functions.keys import normalize_label
from . import univariate
from .evaluate import latest_run, normalize_interval_forecast, with_quantile_levels

KEY = ["store_id", "sku_id", "sale_date"]
#: Standard errors between the mean and the 10th or 90th percentile of a normal distribution.
Z90 = 1.281552


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def planning_forecast(interval_fc: DataFrame, quantile_fc: DataFrame, start: str, end: str) -> DataFrame:
    """The newest global run where it has a readable value, else the per-series forecast, with P10 and P90.

    Both sides meet in one outer join on the key, so a day that either covers appears once.
    """
    newest = with_quantile_levels(latest_run(quantile_fc), (0.1, 0.9)).where(
        date_range_filter("sale_date", start, end) & _finite(F.col("predicted")))
    per_series = normalize_interval_forecast(
        interval_fc.withColumn("forecast_value", F.struct("forecast_value", "standard_error")), start, end)
    value, error = F.col("s.forecast_value"), F.col("s.standard_error")
    own = F.struct(F.lit("ARIMA").alias("model_name"), value.alias("predicted"), (value - Z90 * error).alias("p10"),
                   (value + Z90 * error).alias("p90"))
    run = F.struct(F.lit("TFT").alias("model_name"), "predicted", "p10", "p90")
    return (newest.select(*KEY, run.alias("run")).join(per_series.select(*KEY, F.col("predicted").alias("s")), KEY, "full")
            .select(*KEY, F.coalesce("run", own).alias("f")).select(*KEY, "f.*"))


def catalogue_forecast(fact: DataFrame, calendar: DataFrame, last_day: str, horizon: int = 28, recent_days: int = 180
                       ) -> DataFrame:
    """A forecast for every series that sold in the last `recent_days` days.

    Sums per region and category are long, regular series, so those are modelled, however many series there
    are; a series takes the share of its group that it had in the recent days.
    """
    group = ["region", "category"]
    last = F.lit(last_day).cast("date")
    past = fact.where(F.col("sale_date") <= last).withColumn("region", normalize_label(F.col("region")))
    sold = past.groupBy(*group, "sale_date").agg(F.sum("units_sold").cast("double").alias("units_sold"))
    # Days on which a whole group sold nothing have no row; the grid counts them as 0 up to the last day.
    grid = sold.groupBy(*group).agg(F.explode(F.sequence(F.min("sale_date"), last)).alias("sale_date"))
    daily = null_safe_join(grid, sold, [*group, "sale_date"], "left").fillna({"units_sold": 0.0})
    # The per-series models know their series by store and SKU; a NULL part gets a name of its own.
    named = {"store_id": "region", "sku_id": "category"}
    train = daily.select(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(k) for k, c in named.items()],
                         "sale_date", "units_sold")
    steps = univariate.forecast(univariate.fit_univariate(train, calendar), horizon)
    mean = daily.where(F.col("sale_date") > F.date_sub(last, recent_days)).groupBy(*group).agg(F.avg("units_sold").alias("mean"))
    days = steps.select(*[F.when(F.col(k) != "", F.substr(k, F.lit(2))).alias(c) for k, c in named.items()],
                        F.to_date("forecast_timestamp").alias("sale_date"), "forecast_value")
    forecasts = null_safe_join(days, mean, group).groupBy(*group).agg(F.collect_list(F.struct(  # one entry per day
        "sale_date", F.when(_finite(F.col("forecast_value")), F.col("forecast_value")).otherwise(F.col("mean"))
        .alias("group_forecast"))).alias("days"))
    series = past.where(F.col("sale_date") > F.date_sub(last, recent_days)).groupBy("store_id", "sku_id", *group) \
        .agg(F.sum("units_sold").alias("units")).where("units > 0")
    whole = series.groupBy(*group).agg(F.sum("units").alias("group_units"))
    groups = checked_broadcast(null_safe_join(whole, forecasts, group))
    return (null_safe_join(series, groups, group)
            .select("store_id", "sku_id", *group, (F.col("units") / F.col("group_units")).alias("share"), F.inline("days"))
            .select(*KEY, *group, "share", "group_forecast", (F.col("group_forecast") * F.col("share")).alias("forecast")))
