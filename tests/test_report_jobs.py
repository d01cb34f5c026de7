"""Report jobs on a small panel whose results are worked out by hand."""

import pytest

from demandcast.plans import evaluation_jobs

from inputs import sale, sku, stamp, store, write_inputs


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    sales = [sale("2024-05-01", "S1", "K1", 4), sale("2024-05-02", "S1", "K1", 6), sale("2024-05-01", "S1", "K2", 2),
             sale("2025-01-02", "S1", "K1", 10), sale("2025-01-03", "S1", "K1", 4), sale("2025-01-02", "S1", "K2", 2)]
    point = [{"store_id": "S1", "sku_id": k, "forecast_timestamp": stamp("2025-01-02"), "forecast_value": v}
             for k, v in (("K1", 8.0), ("K2", 7.0))]
    runs = [{"run_id": run, "series_id": "S1_K1", "store_id": "S1", "sku_id": "K1", "sale_date": "2025-01-02",
             "predicted_units_sold": (value, [1.0, 2.0, 3.0], [0.1, 0.5, 0.9])} for run, value in (("1", "99"), ("2", "9"))]
    return write_inputs(spark, tmp_path_factory.mktemp("panel"), store_sku_daily=sales, store_dim=[store("S1")],
                        sku_dim=[sku("K1"), sku("K2", "Apparel")], interval_forecast=point, quantile_forecast=runs)


def test_mean_forecast_of_top_skus(spark, panel):
    rows = {r[0]: tuple(r)[1:] for r in evaluation_jobs.top_sku_mean_forecast_wape(spark, panel).collect()}
    # K1's mean is 5: it misses 10 and 4 by 5 and 1.  K2's mean is 2, which is right.
    assert rows == {"Snacks": (1, 2, 14, 42.86), "Apparel": (1, 1, 2, 0.0), "OVERALL": (2, 3, 16, 37.5)}


def test_head_to_head_on_the_series_of_the_newest_run(spark, panel):
    found = {(r["model_name"], r["category"]): (r["n"], r["total_actual"], r["weighted_mape_pct"])
             for r in evaluation_jobs.compare_models_head_to_head(spark, panel).collect()}
    # Only K1 is in the newest run: 8 and 9 against 10.
    assert found == {("ARIMA", "Snacks"): (1, 10, 20.0), ("ARIMA", "OVERALL"): (1, 10, 20.0),
                     ("TFT", "Snacks"): (1, 10, 10.0), ("TFT", "OVERALL"): (1, 10, 10.0)}
