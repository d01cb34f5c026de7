"""Reconciled, published and catalogue forecasts, and the drift of covariates."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.operators import drift, planning, reconcile
from demandcast.plans import planning_jobs
from demandcast.plans.base import tables_root
from demandcast.sources import tables

from inputs import day, frame, sale, sku, stamp, store, write_inputs


def test_least_squares_values_equal_a_dense_solution(spark):
    rng = random.Random(3)
    # Made-up leaves of two days, with a NULL region, a NULL category and nodes with a single child.
    rows = [(d, region, category, shop, f"{shop}-{k}", rng.uniform(0, 9), rng.uniform(0, 9), rng.randint(0, 5))
            for d in (1, 2) for region, category, shop, n in ((None, "a", "s1", 3), (None, None, "s1", 1), ("w", "a", "s2", 2),
                                                              ("w", "a", "s3", d), ("e", "b", "s4", 1)) for k in range(n)]
    levels = {"leaf": ["d", "region", "category", "shop", "k"], "shop": ["d", "region", "category", "shop"],
              "group": ["d", "region", "category"], "total": ["d"]}
    leaves = spark.createDataFrame(rows, "d int, region string, category string, shop string, k string, base double, "
                                         "base_above double, actual int")
    found = {(r["level"], *[r[k] for k in levels["leaf"]]): r for r in reconcile.reconcile(leaves, levels).collect()}
    nodes = {}
    for number, row in enumerate(rows):
        for level, keys in levels.items():
            nodes.setdefault((level, *[row[i] if i < len(keys) else None for i in range(5)]), []).append(number)
    assert set(found) == set(nodes)
    matrix = np.zeros((len(nodes), len(rows)))
    for i, members in enumerate(nodes.values()):
        matrix[i, members] = 1
    base = [rows[m[0]][5] if key[0] == "leaf" else sum(rows[j][6] for j in m) for key, m in nodes.items()]
    exact = matrix @ np.linalg.lstsq(matrix, np.array(base), rcond=None)[0]
    np.testing.assert_allclose([found[k]["ols"] for k in nodes], exact)
    np.testing.assert_allclose([found[k]["base"] for k in nodes], base)
    np.testing.assert_allclose([found[k]["bottom_up"] for k in nodes], matrix @ [r[5] for r in rows])
    assert [found[k]["actual"] for k in nodes] == (matrix @ [r[7] for r in rows]).tolist()


def test_reconciled_forecasts_are_published_by_day(spark, sf0001):
    report = {(r["level"], r["method"]): r for r in planning_jobs.hierarchical_reconciliation(spark, sf0001).collect()}
    assert len(report) == 12
    for level in reconcile.SALES_LEVELS:
        assert len({(report[level, m]["n"], report[level, m]["total_actual"]) for m in reconcile.METHODS}) == 1
    nodes = tables.read_table(spark, tables_root(spark), "reconciled_forecast")
    sums = nodes.groupBy("sale_date").pivot("level", list(reconcile.SALES_LEVELS)).agg(F.sum("ols")).toPandas()
    for level in ("store_category", "region_category", "total"):
        np.testing.assert_allclose(sums[level], sums["series"])


def test_an_empty_planning_forecast_leaves_a_readable_table(spark, tmp_path):
    folder = write_inputs(spark, tmp_path, interval_forecast=[], quantile_forecast=[])
    assert planning_jobs.publish_planning_forecast(spark, folder).count() == 0
    root = tables_root(spark)
    assert tables.read_table(spark, root, "planning_forecast").count() == 0
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, root, "planning_forecast_staging")


@pytest.fixture(scope="module")
def selling(spark):
    """Two regions over 400 days; one series stopped long ago, one store has no region, one sells on few days."""
    first, rng = dt.date(2023, 11, 28), random.Random(5)
    rows = [(first + dt.timedelta(n), s, k, rng.randint(1, 9), region, category)
            for n in range(400) for s, k, region, category in (("S1", "K1", "West", "a"), ("S2", "K1", "west ", "a"),
                                                               ("S3", "K2", None, None), ("S1", "K3", "West", "a"))
            if (k != "K3" or n < 100) and (k != "K2" or n % 50 == 0)]
    return spark.createDataFrame(rows, "sale_date date, store_id string, sku_id string, units_sold bigint, region string, "
                                       "category string")


def test_every_selling_series_gets_its_share_of_the_group(spark, selling):
    holidays = frame(spark, "holiday_calendar", [])
    forecast = planning.catalogue_forecast(selling, holidays, "2024-12-31").toPandas()
    assert set(zip(forecast["store_id"], forecast["sku_id"])) == {("S1", "K1"), ("S2", "K1"), ("S3", "K2")}
    assert len(forecast) == 3 * 28 and forecast["sale_date"].min() == day("2025-01-01")
    assert np.isfinite(forecast["group_forecast"]).all()
    groups = forecast.groupby([forecast["region"].fillna("-"), "sale_date"])
    np.testing.assert_allclose(groups["share"].sum(), 1)
    np.testing.assert_allclose(groups["forecast"].sum(), groups["group_forecast"].first())
    later = selling.unionByName(selling.withColumn("sale_date", F.lit("2025-01-05").cast("date")))
    again = planning.catalogue_forecast(later, holidays, "2024-12-31").toPandas()
    order = ["store_id", "sku_id", "sale_date"]
    np.testing.assert_allclose(again.sort_values(order)["forecast"], forecast.sort_values(order)["forecast"])


def test_drift_equals_brute_force(spark):
    rng = random.Random(7)
    def rows(n, shift, labels):
        return [(rng.choice([None, rng.randint(0, 20) + shift]), rng.gauss(shift, 1), rng.choice(labels)) for _ in range(n)]
    sides = rows(300, 0, ["a", "A", None]), rows(70, 3, ["a", "b", "b", None])
    frames = [spark.createDataFrame(s, "x int, y double, c string").withColumn("none", F.lit(None).cast("int")) for s in sides]
    found = {r["feature"]: r for r in drift.feature_drift(*frames, ["x", "y", "none"], ["c"]).collect()}
    for i, name in enumerate("xyc"):
        a, b = [[r[i] for r in s if r[i] is not None] for s in sides]
        values = set(a) | set(b)
        if name == "c":
            expected = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in values) / 2
            assert found[name]["unseen_share"] == pytest.approx(b.count("b") / len(b))
        else:
            expected = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in values)
        assert found[name]["distance"] == pytest.approx(expected)
        assert found[name]["null_share_train"] == pytest.approx(1 - len(a) / 300)
    assert found["none"]["distance"] is None and found["none"]["null_share_request"] == 1
    empty = drift.feature_drift(frames[0], frames[1].limit(0), ["x"], ["c"]).collect()
    assert all(r["distance"] is None and r["null_share_request"] is None for r in empty)
