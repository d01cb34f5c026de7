"""The published fact follows new sales month by month, and partitioned tables take appended rows."""

import pytest
from pyspark.sql import functions as F

from demandcast.operators.curate import curate
from demandcast.sources import fact_table, ingest, tables

from inputs import day, frame, sale, sku, stamp, store

FIRST = [sale("2024-01-05", "S1", "K1", 5), sale("2024-02-05", "S1", "K1", 6), sale("2024-02-06", "S9", "K1", 1)]
#: A restated day, a new day in an old month, a new month, a rejected row, and a month without any known store.
LATER = [sale("2024-02-05", "s1 ", "K1", 8, ingested_at=stamp("2024-03-01")), sale("2024-02-07", "S1", "K1", 1),
         sale("2024-03-01", "S1", "K1", 2), sale("2024-03-02", "S1", "K1", None), sale("2024-04-01", "S9", "K1", 3)]


@pytest.fixture
def refresh(spark, tmp_path):
    raw, root = str(tmp_path / "raw"), str(tmp_path / "tables")

    def run(rows=(), stores=("S1",)):
        if rows:
            frame(spark, "store_sku_daily", rows).write.mode("append").parquet(raw)
        dims = frame(spark, "store_dim", [store(s) for s in stores]), frame(spark, "sku_dim", [sku("K1")])
        before, after = fact_table.refresh_fact(spark, raw, *dims, root)
        everything = curate(ingest.clean_sales(spark.read.parquet(raw)), *dims)
        assert sorted(map(repr, fact_table.read_fact(spark, root).collect())) == sorted(map(repr, everything.collect()))
        return before, after, [tuple(r) for r in fact_table.monthly_changes(spark, root, before, after)
                               .orderBy("month_start").collect()]
    run.root = root
    return run


def test_only_months_with_new_rows_are_built_again(refresh):
    _, first, changes = refresh(FIRST)
    assert changes == [(day("2024-01-01"), 0, 1, 1, 0, 0, 5), (day("2024-02-01"), 0, 1, 1, 0, 0, 6)]
    _, second, changes = refresh(LATER)
    assert changes == [(day("2024-02-01"), 1, 2, 1, 1, 6, 9), (day("2024-03-01"), 0, 1, 1, 0, 0, 2)]
    january = [p for p in first.paths if p.endswith("sale_month=1")]
    assert january and set(january) < set(second.paths)


def test_a_run_without_new_files_reads_no_sales_and_changes_nothing(refresh, monkeypatch):
    _, first, _ = refresh(FIRST)
    monkeypatch.setattr(ingest, "read_raw_sales", None)
    before, after, changes = refresh()
    assert before == after == first and changes == []


def test_a_stop_before_the_switch_leaves_the_old_fact_and_the_next_run_mends_it(spark, refresh, monkeypatch):
    refresh(FIRST)
    old = fact_table.read_fact(spark, refresh.root).collect()
    with monkeypatch.context() as stopped:
        stopped.setattr(fact_table, "curate", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh(LATER)
    assert fact_table.read_fact(spark, refresh.root).collect() == old
    assert [c[0] for c in refresh()[2]] == [day("2024-02-01"), day("2024-03-01")]


def test_a_new_store_brings_in_its_earlier_sales(refresh):
    refresh(FIRST)
    assert refresh(stores=("S1", "S9"))[2] == [(day("2024-02-01"), 1, 2, 1, 0, 6, 7)]


def test_appended_rows_keep_the_partitioning(spark, tmp_path):
    rows = spark.createDataFrame([(2024, 1.0), (2025, 2.0)], "sale_year int, x double")
    tables.create_like(rows, str(tmp_path), "t", ["sale_year"])
    for _ in range(2):
        tables.append_version(rows, str(tmp_path), "t")
    found = tables.read_table(spark, str(tmp_path), "t").collect()
    assert sorted((r.sale_year, r.x) for r in found) == [(2024, 1.0)] * 2 + [(2025, 2.0)] * 2


def test_one_scoring_run_opens_only_its_own_files(spark, tmp_path):
    for run in ("a", "b"):
        tables.write_predictions(spark.range(3).withColumn("v", F.lit(run)), str(tmp_path), run)
    own = tables.read_predictions(spark, str(tmp_path), "b")
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert {r.v for r in own.collect()} == {"b"} and "PartitionFilters: [isnotnull(run_id" in plan
