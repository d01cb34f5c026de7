"""Per-series and global model properties on small planted panels built here."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import arima, univariate

D = dt.date


def test_ar1_coefficient_is_recovered():
    rng = np.random.default_rng(3)
    y = np.zeros(800)
    y[0] = 30.0
    for t in range(1, 800):
        y[t] = 30 + 0.7 * (y[t - 1] - 30) + rng.normal()
    m = arima.fit_arima(y)
    assert m["d"] == 0 and m["status"] == "ok"
    assert m["p"] >= 1 and abs(m["ar"][0] - 0.7) < 0.1
    point, se = arima.forecast_arima(m, 28)
    assert np.all(np.isfinite(point)) and np.all(np.diff(se) >= -1e-9)
    assert abs(point[-1] - 30) < 2


def test_random_walk_with_drift_is_differenced():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(0.5, 1.0, 600))
    m = arima.fit_arima(y)
    assert m["d"] >= 1
    point, _ = arima.forecast_arima(m, 10)
    assert point[-1] > y[-1]


@pytest.mark.parametrize("y,status", [(np.full(40, 5.0), "constant"), (np.array([3.0, 4.0]), "too_short")])
def test_degenerate_series_fall_back(y, status):
    m = arima.fit_arima(y)
    assert m["status"] == status
    point, se = arima.forecast_arima(m, 5)
    assert np.all(np.isfinite(point)) and np.all(se >= 0)


def planted_panel(spark, days=540):
    """Made-up daily sales: 2 stores x 3 SKUs with a weekly pattern and a promotion lift."""
    rng = np.random.default_rng(11)
    rows = []
    start = D(2023, 8, 1)
    for s in ("S1", "S2"):
        for k, base in (("A", 10.0), ("B", 4.0), ("C", 20.0)):
            for i in range(days):
                d = start + dt.timedelta(days=i)
                promo = 1 if (i // 7) % 5 == 0 else 0
                lam = base * (1.4 if d.weekday() >= 5 else 1.0) * (2.0 if promo else 1.0)
                rows.append((s, k, d, int(rng.poisson(lam)), promo))
    df = spark.createDataFrame(rows, "store_id string, sku_id string, sale_date date, units_sold long, promo_flag long")
    return df


def test_univariate_forecast_shape_and_intervals(spark):
    panel = planted_panel(spark).where(F.col("sale_date") <= D(2024, 12, 31))
    cal = spark.createDataFrame([("US", D(2024, 7, 4), "Independence Day"), ("US", D(2024, 12, 25), "Christmas")],
                                "holiday_region string, holiday_date date, holiday_name string")
    model = univariate.fit_univariate(panel.select("store_id", "sku_id", "sale_date", "units_sold"), cal)
    fc = univariate.forecast(model).toPandas()
    assert len(fc) == 6 * 28
    assert fc["forecast_value"].notna().all() and (fc["standard_error"] > 0).all()
    z = 1.959964
    assert np.allclose(fc["prediction_interval_upper_bound"], fc["forecast_value"] + z * fc["standard_error"], atol=1e-4)
    assert (fc["confidence_interval_lower_bound"] == fc["prediction_interval_lower_bound"]).all()
    first = fc.groupby(["store_id", "sku_id"])["forecast_timestamp"].min()
    assert all(t.date() == D(2025, 1, 1) for t in first)


def covariate_panel(spark):
    p = planted_panel(spark, 560)
    return (p.withColumn("series_id", F.concat_ws("_", "store_id", "sku_id"))
             .withColumn("units_sold", F.col("units_sold").cast("double"))
             .withColumn("price", F.lit(9.99).cast("decimal(18,4)"))
             .withColumn("weather_temp_f", F.lit(60.0))
             .withColumn("is_holiday", F.lit(0).cast("long"))
             .withColumn("day_of_week", F.dayofweek("sale_date").cast("long"))
             .withColumn("is_weekend", F.col("day_of_week").isin(1, 7).cast("long"))
             .withColumn("sale_month", F.month("sale_date").cast("long"))
             .withColumn("region", F.lit("west")).withColumn("category", F.col("sku_id"))
             .withColumn("brand", F.lit(None).cast("string")).withColumn("store_format", F.lit("flagship")).withColumn("lifecycle", F.lit("full_history"))
             .withColumn("regular_price", F.lit(9.99)))
