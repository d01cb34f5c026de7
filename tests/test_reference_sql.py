"""Every job that has a reference statement returns the same rows as DuckDB on the same tables."""

import pytest

from demandcast.plans import (analytics_jobs, baseline_jobs, evaluation_jobs, planning_jobs, preprocess_jobs,
                              selection_jobs)
from demandcast.plans.reference_sql import available, reference_sql
from demandcast.streaming import sales_stream

import oracle

MODULES = [analytics_jobs, evaluation_jobs, selection_jobs, preprocess_jobs, baseline_jobs, planning_jobs, sales_stream]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sf0001(spark, sf0001, name):
    oracle.assert_same(job(name)(spark, sf0001), oracle.duck(sf0001, reference_sql(name)))


@pytest.mark.parametrize("name", [
    "curate_fact_sales_daily", "raw_sales_quality_report", "restated_sales_log", "dimension_duplicate_check",
    "wape_by_region", "quantile_crossing_check",
    "latest_prediction_run", "region_month_revenue_rollup", "holiday_lift_by_category", "bottom_up_forecast_rollup"])
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The odd copy has NULLs, repeated rows and repeated keys."""
    oracle.assert_same(job(name)(spark, odd_dir), oracle.duck(odd_dir, reference_sql(name)))
