"""Jobs over the daily sales read and shuffle them once, however many steps use them."""

import pytest

from demandcast.operators import preprocess, selection
from demandcast.plans import base
from demandcast.sources import fact_table, ingest, tables

from inputs import day, frame, sale, sku, store, write_inputs


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def folder(spark, tmp_path):
    days = [f"2024-12-{d:02d}" for d in (1, 2, 5, 9)]
    return write_inputs(spark, tmp_path, store_sku_daily=[sale(d, "S1", "K1", int(d[-2:])) for d in days],
                        store_dim=[store("S1")], sku_dim=[sku("K1")])


def test_the_daily_grid_reads_its_series_once(spark):
    rows = [("S1", "K1", day("2024-01-01"), None), ("S1", "K1", day("2024-01-03"), 2), ("S1", "K1", day("2024-01-06"), 8),
            ("S2", "K1", day("2024-01-01"), 1)]
    grid = preprocess.regularize(spark.createDataFrame(rows, "store_id string, sku_id string, sale_date date, units_sold long"))
    assert plan_of(grid).count("Scan ExistingRDD") == 1
    found = [(r.store_id, r.sale_date.day, r.units_sold, r.filled) for r in grid.orderBy("store_id", "sale_date").collect()]
    assert found == [("S1", 1, None, True), ("S1", 2, None, True), ("S1", 3, 2.0, False), ("S1", 4, 4.0, True),
                     ("S1", 5, 6.0, True), ("S1", 6, 8.0, False), ("S2", 1, 1.0, False)]


def test_the_drift_test_reads_the_grid_once(spark):
    rows = [("S1", "K1", day("2024-01-01"), 1.0), ("S1", "K1", day("2024-01-02"), 3.0), ("S1", "K1", day("2024-01-04"), 9.0),
            ("S2", "K1", day("2024-01-01"), 1.0)]
    drift = preprocess.detect_drift(spark.createDataFrame(rows, "store_id string, sku_id string, sale_date date, units_sold double"))
    assert plan_of(drift).count("Scan ExistingRDD") == 1
    assert [(r.store_id, r.n_diffs, r.mean_diff, r.t_stat, r.has_drift) for r in drift.orderBy("store_id").collect()] == [
        ("S1", 1, 2.0, None, False), ("S2", 0, None, None, False)]


def test_the_stored_fact_needs_one_shuffle_of_the_sales(spark, folder):
    s = base.Stages(spark, folder)
    order = [*ingest.MONTH, *ingest.KEY]
    stored = s.fact_by_month.sortWithinPartitions(*order)
    plan = plan_of(stored)
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning(store_id" not in plan.replace("store_name", "")
    assert plan.count("Sort [") == 1
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, s.built_fact.collect()))


def test_a_refresh_moves_no_fact_rows_between_tasks(spark, folder, tmp_path, monkeypatch):
    written, write = {}, tables.write_data

    def note(df, root, name, *rest, **more):
        written[name] = plan_of(df)
        path = write(df, root, name, *rest, **more)
        written[f"{name} dealt"] = more.get("dealt")
        return path
    monkeypatch.setattr(tables, "write_data", note)
    dims = frame(spark, "store_dim", [store("S1")]), frame(spark, "sku_dim", [sku("K1")])
    fact_table.refresh_fact(spark, f"{folder}/store_sku_daily.parquet", *dims, str(tmp_path / "tables"))
    assert "rangepartitioning" not in written["fact_sales_daily"] and written["fact_sales_daily dealt"]
    assert fact_table.read_fact(spark, str(tmp_path / "tables")).count() == 4


def test_other_series_are_left_out_of_the_training_rows_before_any_shuffle(spark, folder):
    fact = base.Stages(spark, folder).fact
    top = [selection.top_by_limit(fact, key) for key in ("store_id", "sku_id")]
    train = selection.covariate_training_set(fact, *top)
    lines = plan_of(train).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "units_sold" in line)
    assert "Filter" in lines[scan - 1] and "= S1" in lines[scan - 1] and "= K1" in lines[scan - 1]
    assert train.count() == 4
