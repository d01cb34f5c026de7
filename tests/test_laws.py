"""Laws the jobs must keep, checked on the small scale of the given tables."""

from pyspark.sql import functions as F

from demandcast.operators import evaluate, hierarchy, preprocess, reports, selection
from demandcast.plans import analytics_jobs, evaluation_jobs
from demandcast.plans.base import Stages
from demandcast.plans.selection_jobs import prediction_request_frame, univariate_training_frame


def test_category_levels_add_up_to_the_total(spark, sf001):
    out = analytics_jobs.bottom_up_forecast_rollup(spark, sf001)
    cats = out.where("level = 'category'").groupBy("forecast_date").agg(F.sum("forecast_units").alias("c"))
    tot = out.where("level = 'total'").select("forecast_date", F.col("forecast_units").alias("t"))
    bad = cats.join(tot, "forecast_date").where(F.abs(F.col("c") - F.col("t")) > 1e-6)
    assert bad.count() == 0


def test_allocations_add_up_to_category_totals(spark, sf001):
    s = Stages(spark, sf001)
    roll = hierarchy.bottom_up_rollup(s.interval_forecast, s.sku_dim)
    alloc = hierarchy.top_down_allocation(roll, s.fact)
    sums = alloc.groupBy("forecast_date", "category").agg(F.sum("allocated").alias("a"))
    tot = roll.where("level = 'category'").select("forecast_date", "category", "forecast_units")
    bad = sums.join(tot, ["forecast_date", "category"]).where(F.abs(F.col("a") - F.col("forecast_units")) > 1e-6)
    assert bad.count() == 0


def test_zero_fill_keeps_series_sums(spark, sf001):
    train = univariate_training_frame(Stages(spark, sf001))
    a = train.groupBy("store_id", "sku_id").agg(F.sum("units_sold").alias("u"))
    b = preprocess.fill_zero(train).groupBy("store_id", "sku_id").agg(F.sum("units_sold").alias("v"))
    assert a.join(b, ["store_id", "sku_id"]).where(F.col("u") != F.col("v")).count() == 0


def test_day_types_partition_each_models_rows(spark, sf001):
    days = evaluation_jobs.wape_by_day_type(spark, sf001)
    overall = evaluation_jobs.compare_models_head_to_head(spark, sf001).where("category = 'OVERALL'") \
        .select("model_name", F.col("n").alias("total"))
    per = days.groupBy("model_name", "day_type").agg(F.sum("n").alias("n"))
    assert per.join(overall, "model_name").where(F.col("n") != F.col("total")).count() == 0


def test_overall_row_sums_the_groups(spark, sf001):
    rep = evaluation_jobs.evaluate_per_series_forecast(spark, sf001).collect()
    groups = [r for r in rep if r.category != "OVERALL"]
    overall = next(r for r in rep if r.category == "OVERALL")
    assert overall.n_predictions == sum(r.n_predictions for r in groups)
    assert overall.total_actual == sum(r.total_actual for r in groups)


def test_training_sets_stop_at_the_cutoff(spark, sf001):
    s = Stages(spark, sf001)
    assert univariate_training_frame(s).agg(F.max("sale_date")).first()[0].isoformat() <= "2024-12-31"
    req = prediction_request_frame(s)
    assert req.where(F.col("units_sold").isNotNull() & (F.col("sale_date") > "2024-12-31")).count() == 0


def test_request_rows_do_not_depend_on_context_actuals(spark, sf001):
    s = Stages(spark, sf001)
    req = prediction_request_frame(s)
    changed = req.withColumn("units_sold", F.when(F.col("units_sold").isNotNull(), F.lit(0.0)))
    a = req.where(F.col("units_sold").isNull()).select("series_id", "sale_date")
    b = changed.where(F.col("units_sold").isNull() & (F.col("sale_date") > "2024-12-31")).select("series_id", "sale_date")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    s = Stages(spark, sf001)
    a = evaluate.evaluate_forecast(s.interval_forecast, s.fact).collect()
    b = evaluate.evaluate_forecast(s.interval_forecast.repartition(5), s.fact.repartition(7)).collect()
    assert a == b


def test_most_improved_and_worst_have_k_rows(spark, sf001):
    s = Stages(spark, sf001)
    pair = evaluate.model_pair_aligned(s.interval_forecast, s.quantile_forecast, s.fact)
    mi = reports.most_improved(pair, 3).collect()
    assert [r.rank_pos for r in mi] == list(range(1, len(mi) + 1)) and len(mi) <= 3
    ws = reports.worst_series(pair, "ARIMA", 3, 0).collect()
    assert all(ws[i].wape >= ws[i + 1].wape for i in range(len(ws) - 1))


def test_top_by_rank_is_a_superset_of_top_by_limit(spark, sf001):
    f = Stages(spark, sf001).fact
    by_rank = {r.sku_id for r in selection.top_by_rank(f, "sku_id", 2024, 5).collect()}
    by_limit = {r.sku_id for r in selection.top_by_limit(f, "sku_id", 2024, 5).collect()}
    assert by_limit <= by_rank
