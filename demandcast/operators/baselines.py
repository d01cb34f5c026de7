"""Benchmark forecasters expressed as DataFrame operations.

Each produces (store_id, sku_id, sale_date, forecast) for every holdout day,
so they can be scored with the same alignment as the stored forecasts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .evaluate import HOLDOUT_END, HOLDOUT_START

SERIES = ["store_id", "sku_id"]


def _days(start: str, end: str):
    return F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _spread(per_series: DataFrame, start: str, end: str) -> DataFrame:
    """Repeats one value per series over every day of [start, end] (a generator, no join)."""
    return per_series.select("store_id", "sku_id", _days(start, end).alias("sale_date"), "forecast")


def mean_forecast(train: DataFrame, start: str = HOLDOUT_START, end: str = HOLDOUT_END) -> DataFrame:
    """Each series' unrounded mean units over its existing rows, on every holdout day."""
    per = train.groupBy(*SERIES).agg(F.avg("units_sold").alias("forecast")) \
        .where(F.col("forecast").isNotNull())
    return _spread(per, start, end)


def moving_average_forecast(train: DataFrame, last_day: str = "2024-12-31", days: int = 28,
                            start: str = HOLDOUT_START, end: str = HOLDOUT_END) -> DataFrame:
    """Mean over the last `days` calendar days of training, held flat over the holdout."""
    hi = F.lit(last_day).cast("date")
    recent = train.where((F.col("sale_date") > F.date_sub(hi, days)) & (F.col("sale_date") <= hi))
    per = recent.groupBy(*SERIES).agg(F.avg("units_sold").alias("forecast")) \
        .where(F.col("forecast").isNotNull())
    return _spread(per, start, end)


def seasonal_naive_forecast(train: DataFrame, start: str = HOLDOUT_START,
                            end: str = HOLDOUT_END) -> DataFrame:
    """Each holdout day repeats the series' latest training value on the same weekday.

    max_by per (series, weekday) is a partial aggregate: at most seven values per
    series survive the shuffle.  Weekdays with no training row give NULL.
    """
    latest = (train.withColumn("dow", F.dayofweek("sale_date"))
                   .groupBy(*SERIES, "dow")
                   .agg(F.max_by(F.col("units_sold").cast("double"), F.col("sale_date")).alias("forecast")))
    grid = (train.select(*SERIES).distinct()
                 .select(*SERIES, _days(start, end).alias("sale_date"))
                 .withColumn("dow", F.dayofweek("sale_date")))
    return (grid.join(latest, SERIES + ["dow"], "left")
                .select("store_id", "sku_id", "sale_date", "forecast"))


def ses_forecast(grid: DataFrame, alpha: float = 0.2, start: str = HOLDOUT_START,
                 end: str = HOLDOUT_END) -> DataFrame:
    """Simple exponential smoothing on a gap-free daily grid, held flat over the holdout.

    With level_1 = y_1 and level_t = a*y_t + (1-a)*level_(t-1), the final level
    is sum_t w_t * y_t with w_1 = (1-a)^(n-1) and w_t = a*(1-a)^(n-t) for t > 1.
    The weights depend only on each row's distance from the series' last day,
    so the recursion becomes one grouped aggregate, computed in log space to
    stay finite for long series.
    """
    w_last = Window.partitionBy(*SERIES)
    g = (grid.withColumn("last_day", F.max("sale_date").over(w_last))
             .withColumn("first_day", F.min("sale_date").over(w_last))
             .withColumn("k", F.datediff("last_day", "sale_date")))
    log1m = math.log1p(-alpha) if alpha < 1 else None
    if log1m is None:
        weight = F.when(F.col("k") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    else:
        base = F.exp(F.col("k") * F.lit(log1m))
        weight = F.when(F.col("sale_date") == F.col("first_day"), base).otherwise(F.lit(alpha) * base)
    per = g.groupBy(*SERIES).agg(F.sum(weight * F.col("units_sold")).alias("forecast"))
    return _spread(per, start, end)
