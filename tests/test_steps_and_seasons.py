"""Planted steps, yearly waves, late rows and interrupted streams are handled."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from demandcast.operators import preprocess, reports
from demandcast.sources import ingest, tables
from demandcast.sources.schemas import RAW_SALES
from demandcast.streaming import sales_stream

START = dt.date(2022, 1, 1)


def series(spark, values):
    return spark.createDataFrame([("S", "K", START + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)],
                                 "store_id string, sku_id string, sale_date date, units_sold double")


@pytest.mark.parametrize("noise", [0, 1])
def test_one_clean_step(spark, noise):
    values = [10 + noise * (i % 3) for i in range(90)] + [20 + noise * (i % 3) for i in range(90)]
    out = preprocess.adjust_steps(series(spark, values)).orderBy("sale_date").collect()
    steps = [i for i, r in enumerate(out) if r.is_step]
    assert len(steps) == 1 and abs(steps[0] - 90) <= noise
    assert all(abs(r.adjusted - 20 - noise) <= 1.3 * noise for r in out)


def test_yearly_wave_is_found_and_parts_add_up(spark):
    values = [100 + 30 * math.sin(2 * math.pi * i / 365) + (5 if i % 7 == 0 else 0) for i in range(3 * 365)]
    out = preprocess.decompose(series(spark, values)).orderBy("sale_date").collect()
    assert 25 < max(r.yearly for r in out) < 35 and -35 < min(r.yearly for r in out) < -25
    assert max(r.trend for r in out) - min(r.trend for r in out) < 3
    assert all(abs(r.trend + r.weekly + r.yearly + r.remainder - r.units_sold) < 1e-9 for r in out)


# Made-up loads: a restated day, a row without units, and a day that turns up late with an old stamp.
def load(day, units, stamp):
    return (dt.date(2024, 5, day), "S1", "K1", units, 1.0, 1.0, 70.0, 0, stamp.replace(tzinfo=dt.timezone.utc))


def test_late_rows_with_old_stamps_are_loaded_and_reruns_write_nothing(spark, tmp_path):
    src, root = str(tmp_path / "raw"), str(tmp_path / "tables")
    mark = dt.datetime(2024, 5, 20, 1, 2, 3, 456789)
    rows = [load(1, 5, mark), load(2, None, mark)]
    spark.createDataFrame(rows, RAW_SALES).write.parquet(src)
    first = ingest.ingest_incremental(spark, src, root)["version"]
    assert ingest.ingest_incremental(spark, src, root)["version"] == first
    late = [load(3, 8, mark - dt.timedelta(days=2)), load(4, None, mark - dt.timedelta(days=2))]
    spark.createDataFrame(late, RAW_SALES).write.mode("append").parquet(src)
    second = ingest.ingest_incremental(spark, src, root)["version"]
    assert second != first and ingest.ingest_incremental(spark, src, root)["version"] == second
    assert sorted(r.units_sold for r in ingest.read_clean(spark, root).collect()) == [5, 8]
    assert ingest.read_quarantine(spark, root).count() == 2


def test_late_files_are_loaded_whatever_their_stamps(spark, tmp_path):
    src, root = str(tmp_path / "raw"), str(tmp_path / "tables")
    mark = dt.datetime(2024, 5, 20)
    spark.createDataFrame([load(1, 5, mark)], RAW_SALES).write.parquet(src)
    ingest.ingest_incremental(spark, src, root)
    no_stamp = (*load(4, 9, mark)[:-1], None)
    for late in ([load(2, 8, mark - dt.timedelta(days=400)), load(3, None, mark - dt.timedelta(days=90))], [no_stamp]):
        spark.createDataFrame(late, RAW_SALES).write.mode("append").parquet(src)
        version = ingest.ingest_incremental(spark, src, root)["version"]
        assert ingest.ingest_incremental(spark, src, root)["version"] == version
    assert sorted(r.units_sold for r in ingest.read_clean(spark, root).collect()) == [5, 8]
    assert {r.reason for r in ingest.read_quarantine(spark, root).collect()} == {"null_units", "null_ingested_at"}


def test_totals_catch_up_after_a_stop_between_writes(spark, tmp_path):
    root = str(tmp_path)
    skus = spark.createDataFrame([("K1", "Snacks")], "sku_id string, category string")
    for column in ("sku_name", "subcategory", "brand", "lifecycle"):
        skus = skus.withColumn(column, F.lit("x"))
    for column in ("regular_price", "base_demand", "seasonality_amplitude", "weather_temp_coef"):
        skus = skus.withColumn(column, F.lit(1.0))
    skus = skus.withColumn("peak_month", F.lit(1).cast("long"))
    batch = spark.createDataFrame([load(1, 5, dt.datetime(2024, 5, 2))], RAW_SALES)
    ingest.merge_batch(spark, batch, root, batch_tag="batch-0")  # stopped before the totals were written
    sales_stream.ingest_batch_writer(root, skus)(batch, 0)
    sales_stream.ingest_batch_writer(root, skus)(batch, 0)
    assert [r.units for r in tables.read_table(spark, root, sales_stream.TOTALS_TABLE).collect()] == [5]
    assert tables.read_table(spark, root, sales_stream.UPDATES_TABLE).count() == 1


def test_tables_keep_their_types_and_may_be_empty(spark, tmp_path):
    df = spark.createDataFrame([(2024, 1.0)], "sale_year bigint, x double")
    tables.create_like(df, str(tmp_path), "t", ["sale_year"])
    empty = tables.read_table(spark, str(tmp_path), "t")
    assert empty.count() == 0
    tables.write_table(df, str(tmp_path), "t", ["sale_year"])
    assert dict(tables.read_table(spark, str(tmp_path), "t").dtypes) == {"sale_year": "bigint", "x": "double"}


def test_model_reports_by_hand(spark):
    # Made-up holdout: model A misses by 5 of 10 and 1 of 10, model B by 1 of 10 and 2 of 10.
    rows = [(m, "S", k, dt.date(2025, 1, 2), "Snacks", 10, e) for m, k, e in
            (("ARIMA", "K1", 5.0), ("ARIMA", "K2", 1.0), ("TFT", "K1", 1.0), ("TFT", "K2", 2.0))]
    pair = spark.createDataFrame(rows, "model_name string, store_id string, sku_id string, sale_date date, "
                                       "category string, actual bigint, abs_error double")
    lift = {r["category"]: r for r in map(lambda r: r.asDict(), reports.model_lift(pair).collect())}
    assert set(lift) == {"Snacks", "OVERALL"} and {30.0, 15.0} <= set(lift["Snacks"].values())
    best = reports.most_improved(pair, 1).collect()
    assert len(best) == 1 and best[0].sku_id == "K1"
    worst = reports.worst_series(pair, "TFT", 1, min_volume=5).collect()
    assert [(r.sku_id, r.wape) for r in worst] == [("K2", 20.0)]


def test_dropped_table_is_gone_until_it_is_written_again(spark, tmp_path):
    root = str(tmp_path)
    assert not tables.drop_table(spark, root, "t")
    tables.write_table(spark.range(3), root, "t")
    assert tables.drop_table(spark, root, "t") and not tables.drop_table(spark, root, "t")
    with pytest.raises(FileNotFoundError):
        tables.read_table(spark, root, "t")
    tables.append_version(spark.range(5, 7), root, "t")
    assert sorted(r.id for r in tables.read_table(spark, root, "t").collect()) == [5, 6]
