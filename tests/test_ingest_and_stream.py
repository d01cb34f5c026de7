"""Ingest rules, incremental reruns and stream restarts."""

import datetime as dt

from pyspark.sql import functions as F

from demandcast.plans import selection_jobs
from demandcast.plans.base import Stages
from demandcast.sources import ingest, tables
from demandcast.sources.schemas import RAW_SALES
from demandcast.streaming import sales_stream

D = dt.date
TS = dt.datetime


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SALES)


def utc(*a):
    return TS(*a, tzinfo=dt.timezone.utc)


# Made-up raw loads of one store-SKU-day: a padded lower-case key copy, a restatement,
# a NULL-units row and a tie broken by units.  Later loads carry later ingested_at.
ROWS = [
    (D(2024, 5, 1), "s1 ", "k1", 5, 50.0, 10.0, 70.0, 0, utc(2024, 5, 2)),
    (D(2024, 5, 1), "S1", "K1", 7, 70.0, 10.0, 70.0, 0, utc(2024, 5, 20)),
    (D(2024, 5, 1), "S1", "K1", None, None, None, None, None, utc(2024, 5, 25)),
    (D(2024, 5, 2), "S1", "K1", 3, 30.0, None, 71.0, 1, utc(2024, 5, 21)),
    (D(2024, 5, 2), "S1", "K1", 4, 40.0, 10.0, 71.0, 1, utc(2024, 5, 21)),
]


def test_latest_row_wins_and_nulls_are_quarantined(spark):
    out = {r.sale_date: r for r in ingest.clean_sales(raw(spark, ROWS)).collect()}
    assert out[D(2024, 5, 1)].units_sold == 7 and out[D(2024, 5, 1)].store_id == "S1"
    assert out[D(2024, 5, 2)].units_sold == 4
    q = ingest.quarantine(raw(spark, ROWS)).collect()
    assert len(q) == 1 and q[0].reason == "null_units"


def test_result_does_not_depend_on_row_order(spark):
    a = sorted(map(tuple, ingest.clean_sales(raw(spark, ROWS)).collect()))
    b = sorted(map(tuple, ingest.clean_sales(raw(spark, ROWS[::-1]).repartition(3)).collect()))
    assert a == b


def test_incremental_load_is_idempotent_and_resumes(spark, tmp_path):
    src = str(tmp_path / "raw")
    root = str(tmp_path / "tables")
    raw(spark, ROWS[:2]).write.parquet(src)
    ingest.ingest_incremental(spark, src, root)
    first = sorted(map(tuple, ingest.read_clean(spark, root).collect()))
    ingest.ingest_incremental(spark, src, root)  # nothing new: same rows
    assert sorted(map(tuple, ingest.read_clean(spark, root).collect())) == first
    raw(spark, ROWS[2:]).write.mode("append").parquet(src)
    ingest.ingest_incremental(spark, src, root)
    got = sorted(map(tuple, ingest.read_clean(spark, root).collect()))
    want = sorted(map(tuple, ingest.clean_sales(raw(spark, ROWS)).collect()))
    assert got == want
    assert ingest.read_quarantine(spark, root).count() == 1


def test_uncommitted_version_is_invisible(spark, tmp_path):
    root = str(tmp_path / "t")
    df = spark.range(3)
    tables.write_table(df, root, "x")
    tables.write_data(spark.range(10), root, "x", tables.new_version())  # written, never committed
    assert tables.read_table(spark, root, "x").count() == 3


def test_stream_restart_gives_the_batch_result(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    root = str(tmp_path / "clean")
    raw(spark, ROWS[:2]).coalesce(1).write.parquet(str(tmp_path / "a"))
    raw(spark, ROWS[2:]).coalesce(1).write.parquet(str(tmp_path / "b"))
    for i, part in enumerate(["a", "b"]):
        f = next((tmp_path / part).glob("*.parquet"))
        (src / f"store_sku_daily_{i}.parquet").write_bytes(f.read_bytes())
        sales_stream.run_ingest_stream(spark, str(src), root)  # one run per arrival, then a restart
    sales_stream.run_ingest_stream(spark, str(src), root)  # nothing new
    got = sorted(map(tuple, ingest.read_clean(spark, root).collect()))
    want = sorted(map(tuple, ingest.clean_sales(raw(spark, ROWS)).collect()))
    assert got == want


def test_scoring_runs_are_kept_side_by_side(spark, tmp_path):
    root = str(tmp_path / "runs")
    rows = spark.createDataFrame([("a", 1.0)], "series_id string, v double")
    tables.write_predictions(rows, root, "20250101T000000")
    tables.write_predictions(rows.withColumn("v", F.lit(2.0)), root, "20250102T000000")
    assert tables.read_predictions(spark, root).count() == 2
    assert tables.read_predictions(spark, root, "20250102T000000").first().v == 2.0


def test_create_like_gives_an_empty_table_with_the_schema(spark, tmp_path):
    root = str(tmp_path / "like")
    src = spark.createDataFrame([(D(2025, 1, 1), "S", 1.0)], "d date, s string, v double")
    tables.create_like(src, root, "empty")
    out = tables.read_table(spark, root, "empty")
    assert out.count() == 0 and [f.name for f in out.schema.fields] == ["d", "s", "v"]


def test_published_fact_is_reused_and_pruned(spark, sf0001, tmp_path):
    from demandcast.operators import evaluate
    from demandcast.sources import tables as tb
    fresh = Stages(spark, sf0001)
    root = str(tmp_path / "pub")
    tb.write_table(fresh.fact, root, "fact_sales_daily", ["sale_year", "sale_month"], ["store_id", "sku_id"])
    reused = Stages(spark, sf0001, published_root=root)
    a = evaluate.evaluate_forecast(fresh.interval_forecast, fresh.fact).collect()
    b = evaluate.evaluate_forecast(reused.interval_forecast, reused.fact).collect()
    assert a == b
    ranged = tb.read_table_range(spark, root, "fact_sales_daily", start="2025-01-01", end="2025-01-28")
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        ranged.explain("formatted")
    assert "PartitionFilters" in buf.getvalue() and "sale_year" in buf.getvalue()


def test_stream_totals_emit_updates_for_restated_days(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    root = str(tmp_path / "totals")
    from demandcast.sources.schemas import SKU_DIM
    # A made-up one-row SKU dimension.
    sku = spark.createDataFrame([("K1", "Tee", "Apparel", None, None, 9.99, 5.0, 7, 0.3, 0.0, "full_history")],
                                SKU_DIM)
    raw(spark, ROWS[:1]).coalesce(1).write.parquet(str(tmp_path / "a"))
    raw(spark, ROWS[1:2]).coalesce(1).write.parquet(str(tmp_path / "b"))
    for i, part in enumerate(["a", "b"]):
        f = next((tmp_path / part).glob("*.parquet"))
        (src / f"store_sku_daily_{i}.parquet").write_bytes(f.read_bytes())
        sales_stream.run_ingest_stream(spark, str(src), root, sku_dim=sku)
    totals = tables.read_table(spark, root, sales_stream.TOTALS_TABLE).collect()
    assert [(r.units, r.n_rows) for r in totals] == [(7, 1)]  # the restated figure, counted once
    updates = tables.read_table(spark, root, sales_stream.UPDATES_TABLE).orderBy("batch_id").collect()
    assert [u.units for u in updates] == [5, 7]


def test_jobs_read_the_published_fact_of_the_same_input(spark, sf0001, tmp_path):
    spark.conf.set("spark.demandcast.tables.dir", str(tmp_path))
    try:
        selection_jobs.curate_fact_sales_daily(spark, sf0001)
        reused = Stages(spark, sf0001).fact
        assert all(str(tmp_path) in file for file in reused.inputFiles())
        assert dict(reused.dtypes)["sale_year"] == "bigint"
        assert sorted(map(repr, reused.collect())) == sorted(map(repr, Stages(spark, sf0001).built_fact.collect()))
        other = Stages(spark, sf0001.replace("sf0.001", "sf0.01")).fact
        assert not any(str(tmp_path) in file for file in other.inputFiles())
    finally:
        spark.conf.unset("spark.demandcast.tables.dir")
