"""Small hand-checkable inputs for the evaluation and selection rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.calendar import add_calendar
from demandcast.operators import evaluate, preprocess, reports, selection

D = dt.date


def fact_rows(spark):
    # Made-up holdout rows: (store, sku, date, category, promo, actual).
    rows = [("S1", "A", D(2025, 1, 1), "Apparel", 0, 10), ("S1", "A", D(2025, 1, 2), "Apparel", 0, 0),
            ("S1", "A", D(2025, 1, 4), "Apparel", 1, 20), ("S1", "B", D(2025, 1, 1), "Electronics", 0, 5),
            ("S1", "B", D(2025, 1, 2), "Electronics", 1, 15), ("S2", "A", D(2025, 1, 1), "Apparel", 0, 8)]
    df = spark.createDataFrame(rows, "store_id string, sku_id string, sale_date date, category string, "
                                     "promo_flag long, units_sold long")
    return add_calendar(df).withColumn("region", F.lit("west"))


def interval(spark, rows):
    return spark.createDataFrame(
        [(s, k, dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc), v) for s, k, d, v in rows],
        "store_id string, sku_id string, forecast_timestamp timestamp, forecast_value double")


BASELINE = [("S1", "A", D(2025, 1, 1), 12.0), ("S1", "A", D(2025, 1, 2), 3.0), ("S1", "A", D(2025, 1, 4), 14.0),
            ("S1", "B", D(2025, 1, 1), -1.0), ("S1", "B", D(2025, 1, 2), 12.0), ("S2", "A", D(2025, 1, 1), 10.0),
            ("S2", "B", D(2024, 6, 1), 7.0)]
CHALLENGER = [("S1", "A", D(2025, 1, 1), 11.0), ("S1", "A", D(2025, 1, 2), 1.0), ("S1", "A", D(2025, 1, 4), 18.0),
              ("S1", "B", D(2025, 1, 1), 4.0), ("S1", "B", D(2025, 1, 2), 17.0)]


def quantile(spark, rows):
    return spark.createDataFrame(
        [("r1", f"{s}_{k}", s, k, d.isoformat(), (str(v), [v, v, v], [0.1, 0.5, 0.9])) for s, k, d, v in rows],
        "run_id string, series_id string, store_id string, sku_id string, sale_date string, "
        "predicted_units_sold struct<value:string,quantile_predictions:array<double>,quantile_values:array<double>>")


def test_wape_report_hand_case(spark):
    out = evaluate.evaluate_forecast(interval(spark, BASELINE), fact_rows(spark)).collect()
    got = [(r.category, r.n_series, r.n_predictions, r.total_actual, r.weighted_mape_pct) for r in out]
    assert got == [("Apparel", 2, 3, 38, 26.32), ("OVERALL", 3, 5, 58, 32.76), ("Electronics", 1, 2, 20, 45.0)]


def test_compare_and_day_types_hand_case(spark):
    pair = evaluate.model_pair_aligned(interval(spark, BASELINE), quantile(spark, CHALLENGER), fact_rows(spark),
                                       extra=["is_holiday", "promo_flag", "is_weekend"])
    cmp = {(r.model_name, r.category): (r.n, r.total_actual, r.weighted_mape_pct)
           for r in evaluate.compare_models(pair).collect()}
    assert cmp[("ARIMA", "Apparel")] == (2, 30, 26.67) and cmp[("TFT", "Apparel")] == (2, 30, 10.0)
    assert cmp[("ARIMA", "Electronics")] == (2, 20, 45.0) and cmp[("TFT", "Electronics")] == (2, 20, 15.0)
    assert cmp[("ARIMA", "OVERALL")] == (4, 50, 34.0) and cmp[("TFT", "OVERALL")] == (4, 50, 12.0)
    days = {(r.model_name, r.day_type, r.flag): (r.n, r.total_actual, r.weighted_mape_pct)
            for r in reports.wape_by_day_type(pair).collect()}
    assert days[("ARIMA", "holiday", True)] == (2, 15, 53.33) and days[("TFT", "holiday", True)] == (2, 15, 13.33)
    assert days[("ARIMA", "promotion", True)] == (2, 35, 25.71)
    assert days[("ARIMA", "weekend", False)] == (3, 30, 36.67) and days[("TFT", "weekend", True)] == (1, 20, 10.0)


def test_null_prediction_keeps_its_actual(spark):
    fact = fact_rows(spark).where("store_id = 'S1' AND sku_id = 'A' AND units_sold = 10") \
        .unionByName(fact_rows(spark).where("store_id = 'S1' AND sku_id = 'A' AND units_sold = 10")
                     .withColumn("sale_date", F.lit(D(2025, 1, 3))))
    fc = spark.createDataFrame([("S1", "A", D(2025, 1, 1), 12.0), ("S1", "A", D(2025, 1, 3), None)],
                               "store_id string, sku_id string, sale_date date, predicted double")
    r = evaluate.wape_report(evaluate.align(fc, evaluate.holdout_actuals(fact))).where("category = 'OVERALL'").first()
    assert r.weighted_mape_pct == 10.0


def test_empty_holdout(spark):
    empty = interval(spark, [("S9", "Z", D(2024, 1, 1), 1.0)])
    out = evaluate.evaluate_forecast(empty, fact_rows(spark)).collect()
    assert len(out) == 1 and out[0].category == "OVERALL" and out[0].total_actual is None
    pair = evaluate.model_pair_aligned(empty, quantile(spark, [("S9", "Z", D(2024, 1, 1), 1.0)]), fact_rows(spark))
    assert evaluate.compare_models(pair).count() == 0


def test_rank_keeps_ties_limit_does_not(spark):
    # Made-up revenues 100, 90, 90, 80 for four SKUs in 2024.
    rows = [("K1", 100.0), ("K2", 90.0), ("K3", 90.0), ("K4", 80.0)]
    fact = spark.createDataFrame([(k, 2024, v) for k, v in rows], "sku_id string, sale_year long, net_revenue double")
    assert sorted(r.revenue_rank for r in selection.top_by_rank(fact, "sku_id", 2024, 2).collect()) == [1, 2, 2]
    top = selection.top_by_limit(fact, "sku_id", 2024, 2).orderBy("rank_pos").collect()
    assert [(r.sku_id, r.rank_pos) for r in top] == [("K1", 1), ("K2", 2)]


def test_calendar_flags(spark):
    df = spark.createDataFrame([(D(2025, 1, 4),), (D(2025, 1, 5),), (D(2025, 11, 27),), (D(2025, 11, 28),)],
                               "sale_date date")
    r = add_calendar(df).orderBy("sale_date").collect()
    assert [(x.day_of_week, x.is_weekend) for x in r[:2]] == [(7, True), (1, True)]
    assert [x.is_holiday for x in r[2:]] == [False, True]


def test_context_window_is_calendar_days(spark):
    t = spark.createDataFrame([("a", D(2024, 7, 4), 1.0), ("a", D(2024, 7, 5), 2.0)],
                              "series_id string, sale_date date, units_sold double")
    assert [r.sale_date for r in selection.context_window(t).collect()] == [D(2024, 7, 5)]


def test_linear_interpolation(spark):
    t = spark.createDataFrame([("S", "K", D(2024, 1, 1), 10), ("S", "K", D(2024, 1, 4), 16)],
                              "store_id string, sku_id string, sale_date date, units_sold long")
    got = [(r.units_sold, r.filled) for r in preprocess.regularize(t).orderBy("sale_date").collect()]
    assert got == [(10.0, False), (12.0, True), (14.0, True), (16.0, False)]
    zero = preprocess.fill_zero(t).orderBy("sale_date").collect()
    assert [r.units_sold for r in zero] == [10, 0, 0, 16]


def test_spike_is_replaced_by_local_median(spark):
    vals = [10, 11, 9, 10, 12, 10, 11, 90, 10, 9, 11, 10, 10, 12, 9]
    t = spark.createDataFrame([("S", "K", D(2024, 1, 1) + dt.timedelta(days=i), float(v)) for i, v in enumerate(vals)],
                              "store_id string, sku_id string, sale_date date, units_sold double")
    out = preprocess.clean_spikes(t).orderBy("sale_date").collect()
    assert [r.is_outlier for r in out].count(True) == 1 and out[7].is_outlier and out[7].cleaned == 10.0


@pytest.mark.parametrize("values,has_drift", [([float(i) for i in range(60)], False),
                                               ([i * 0.5 + (i % 3) for i in range(90)], True)])
def test_drift_flag(spark, values, has_drift):
    t = spark.createDataFrame([("S", "K", D(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                              "store_id string, sku_id string, sale_date date, units_sold double")
    r = preprocess.detect_drift(t).first()
    assert r.has_drift is has_drift
