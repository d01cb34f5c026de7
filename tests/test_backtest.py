"""Quantile regression, and forecasts from earlier origins that know nothing of later days."""

import datetime as dt

import numpy as np
import pytest


def pinball(q, error):
    return np.maximum(q * error, (q - 1) * error).mean()


def test_regression_steps_are_days_even_if_days_are_missing(spark):
    from demandcast.operators import univariate
    first = dt.date(2024, 1, 1)
    rows = [("s", "S", "K", first + dt.timedelta(n), float(n) if n < 200 else None, 0) for n in range(0, 230) if n >= 200 or n % 2 == 0]
    table = spark.createDataFrame(rows, "series_id string, store_id string, sku_id string, sale_date date, units_sold double, promo_flag int")
    out = univariate.fit_forecast_with_regressors(table.where("units_sold is not null"), table.where("units_sold is null"), ("promo_flag",))
    for r in out.collect():
        assert r["forecast"] == pytest.approx((r["sale_date"] - first).days, abs=3)
