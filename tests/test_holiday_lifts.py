"""Pooled holiday lifts on made-up sales whose true lifts are known."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import preprocess

HOLIDAY = dt.date(2024, 7, 4)
CALENDAR = [("US", "July", HOLIDAY), ("US", "Other", dt.date(2024, 7, 11)), ("CA", "July", dt.date(2024, 7, 18))]
SALES = "store_id string, sku_id string, category string, sale_date date, units_sold bigint"


def near(store, sku, category, on_holiday, around):
    days = [d for o in (7, 14, 21, 28) for d in (HOLIDAY + dt.timedelta(o), HOLIDAY - dt.timedelta(o)) if o != 7 or d < HOLIDAY]
    return [(store, sku, category, HOLIDAY, on_holiday)] + [(store, sku, category, d, u) for d, u in zip(days, around)]


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame(CALENDAR, "holiday_region string, holiday_name string, holiday_date date")


def lifts(spark, calendar, rows):
    found = preprocess.pooled_holiday_lifts(spark.createDataFrame(rows, SALES), calendar).where("holiday_name = 'July'")
    return {(r.store_id, r.sku_id): r for r in found.collect()}


def test_pooled_lifts_are_closer_to_the_truth(spark, calendar):
    rng, truth, rows = np.random.default_rng(8), {}, []
    for category, centre in (("a", 2.0), ("b", 0.6)):
        for i in range(150):
            level, truth[category, str(i)] = rng.uniform(3, 60), centre * rng.normal(1, 0.1)
            rows += near(category, str(i), category, int(rng.poisson(level * truth[category, str(i)])), rng.poisson(level, 7).tolist())
    found = lifts(spark, calendar, rows)
    assert found.keys() == truth.keys()
    error = {c: np.sqrt(np.mean([(found[k][c] - truth[k]) ** 2 for k in truth if found[k].lift is not None]))
             for c in ("lift", "pooled_lift")}
    assert error["pooled_lift"] < 0.6 * error["lift"]
    assert found["a", "0"].category_lift == pytest.approx(2.0, rel=0.05) and found["b", "0"].category_lift == pytest.approx(0.6, rel=0.08)


def test_equals_the_formula_by_hand(spark, calendar):
    around = {"x": [10, 12, 8, 10, 11, 9, 10], "y": [40, 60, 50, 45, 55, 52, 48], "z": [5, 5, 5, 5, 5, 5, 5]}
    sold = {"x": 30, "y": 60, "z": 9}
    found = lifts(spark, calendar, [r for k in around for r in near("s", k, "c", sold[k], around[k])])
    base = np.array([np.mean(around[k]) for k in around])
    lift = np.array([sold[k] for k in around]) / base
    noise = np.array([max(np.var(around[k], ddof=1), np.mean(around[k])) for k in around]) / base ** 2 * (1 + 1 / 7)
    noise = noise * (sum(sold.values()) / base.sum()) ** 2
    w = 1 / noise
    q = (w * (lift - (w * lift).sum() / w.sum()) ** 2).sum()
    between = max(0, (q - 2) / (w.sum() - (w ** 2).sum() / w.sum()))
    w = 1 / (noise + between)
    centre = (w * lift).sum() / w.sum()
    assert between > 0
    for i, k in enumerate(around):
        assert found["s", k].pooled_lift == pytest.approx((between * lift[i] + noise[i] * centre) / (between + noise[i]))


def test_series_that_say_nothing_by_themselves(spark, calendar):
    rows = (near("s", "steady", "c", 20, [10] * 7) + near("s", "unsold", "c", 4, [0] * 7) + near("s", "new", "c", 4, [])
            + near("s", "alone", "d", 4, [0] * 7) + near("s", "none", None, 15, [10] * 7)
            + [("s", "null", "c", HOLIDAY, None), ("s", "absent", "c", dt.date(2024, 6, 27), 5)])
    found = lifts(spark, calendar, rows)
    assert {k[1]: (r.lift, r.own_weight, r.pooled_lift) for k, r in found.items()} == {
        "steady": (2.0, 0.0, 2.0), "unsold": (None, 0.0, 2.0), "new": (None, 0.0, 2.0), "alone": (None, 0.0, None), "none": (1.5, 0.0, 1.5)}


def test_no_sales(spark, calendar):
    assert preprocess.pooled_holiday_lifts(spark.createDataFrame([], SALES), calendar).collect() == []


def test_own_lifts_equal_the_plain_ones(spark, sf0001):
    from demandcast.plans import preprocess_jobs
    keys = ["store_id", "sku_id", "holiday_name"]
    plain, pooled = preprocess_jobs.holiday_effects(spark, sf0001), preprocess_jobs.pooled_holiday_lifts(spark, sf0001)
    both = plain.join(pooled.withColumnRenamed("lift", "own"), keys, "full")
    assert both.where(~F.col("lift").eqNullSafe(F.col("own")) & (F.coalesce(F.abs(F.col("lift") - F.col("own")), F.lit(1)) > 1e-9)).count() == 0
    assert pooled.count() == plain.count() > 0
