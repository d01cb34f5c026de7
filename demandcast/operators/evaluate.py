"""Holdout evaluation: aligning forecasts to actuals and WAPE reports.

WAPE is 100 * sum|predicted - actual| / sum actual.  Totals stay unrounded
until the final division, and OVERALL rows come from summed totals, never
from averaging category percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_range_filter, utc_date
from ..functions.metrics import add_overall, pct_ratio

HOLDOUT_START = "2025-01-01"
HOLDOUT_END = "2025-01-28"
SERIES = ["store_id", "sku_id"]


def normalize_interval_forecast(df: DataFrame, start: str | None = HOLDOUT_START,
                                end: str | None = HOLDOUT_END) -> DataFrame:
    """Keys, the UTC forecast date as sale_date and forecast_value as predicted, inside [start, end]."""
    out = df.select("store_id", "sku_id", utc_date(F.col("forecast_timestamp")).alias("sale_date"),
                    F.col("forecast_value").alias("predicted"))
    return out.where(date_range_filter("sale_date", start, end))


def parse_day(c):
    """A 'yyyy-MM-dd' string as a date; NULL when it is not a valid date in that form."""
    return F.try_to_date(c, "yyyy-MM-dd")


def normalize_quantile_forecast(df: DataFrame) -> DataFrame:
    """Typed point forecasts: the string date parsed as yyyy-MM-dd, the nested value as double."""
    return df.select(
        "run_id", "series_id", "store_id", "sku_id",
        parse_day(F.col("sale_date")).alias("sale_date"),
        F.col("predicted_units_sold.value").try_cast("double").alias("predicted"))


def latest_run(df: DataFrame) -> DataFrame:
    """Rows of the greatest run_id (string order).

    The maximum is a one-row aggregate joined back by key, so Spark broadcasts it
    instead of pulling a value through the driver.
    """
    newest = df.agg(F.max("run_id").alias("run_id"))
    return df.join(F.broadcast(newest), "run_id", "inner")


def choose_run(df: DataFrame, run_id: str | None = None) -> DataFrame:
    return latest_run(df) if run_id is None else df.where(F.col("run_id") == run_id)


def holdout_actuals(fact: DataFrame, start: str = HOLDOUT_START, end: str = HOLDOUT_END,
                    positive_only: bool = True, extra: list | None = None) -> DataFrame:
    """Holdout actuals (extra: further fact column names to carry) with category and region; by default drops units <= 0."""
    cond = date_range_filter("sale_date", start, end) & F.col("units_sold").isNotNull()
    if positive_only:
        cond = cond & (F.col("units_sold") > 0)
    cols = ["store_id", "sku_id", "sale_date", F.col("units_sold").alias("actual"), "category", "region"]
    return fact.where(cond).select(*cols, *(extra or []))


def align(forecast: DataFrame, actuals: DataFrame, model_name: str | None = None) -> DataFrame:
    """Inner join on store, SKU and date (unmatched rows vanish) with the absolute error."""
    out = forecast.join(actuals, ["store_id", "sku_id", "sale_date"], "inner") \
        .withColumn("abs_error", F.abs(F.col("predicted") - F.col("actual")))
    if model_name is not None:
        out = out.withColumn("model_name", F.lit(model_name))
    return out


def restrict_to_series(forecast: DataFrame, other: DataFrame) -> DataFrame:
    """Keeps the series that the other forecast covers (a semi-join on store and SKU)."""
    return forecast.join(other.select(*SERIES).distinct(), SERIES, "left_semi")


def wape_report(aligned: DataFrame, by: str = "category", overall_label: str = "OVERALL") -> DataFrame:
    """Per group: n_series, n_predictions, total_actual, weighted_mape_pct; plus OVERALL.

    OVERALL sums the group counts and unrounded error totals.  Empty input gives
    one OVERALL row of NULL totals.  Rows are ordered by weighted_mape_pct.
    """
    per = aligned.groupBy(by).agg(
        F.count_distinct("store_id", "sku_id").alias("n_series"),
        F.count(F.lit(1)).alias("n_predictions"),
        F.sum("actual").alias("total_actual"),
        F.sum("abs_error").alias("total_abs_error"))
    both = add_overall(per, by, ["n_series", "n_predictions", "total_actual", "total_abs_error"], overall_label)
    out = both.select(
        F.col(by), F.col("n_series").cast("long").alias("n_series"),
        F.col("n_predictions").cast("long").alias("n_predictions"),
        F.col("total_actual").cast("long").alias("total_actual"),
        pct_ratio(F.col("total_abs_error"), F.col("total_actual")).alias("weighted_mape_pct"))
    return out.orderBy("weighted_mape_pct")


def interval_forecast_aligned(interval_fc: DataFrame, fact: DataFrame, start: str = HOLDOUT_START,
                              end: str = HOLDOUT_END, positive_only: bool = True,
                              extra: list | None = None) -> DataFrame:
    """The stored per-series forecast aligned to holdout actuals."""
    return align(normalize_interval_forecast(interval_fc, start, end),
                 holdout_actuals(fact, start, end, positive_only, extra))


def evaluate_forecast(interval_fc: DataFrame, fact: DataFrame, start: str = HOLDOUT_START,
                      end: str = HOLDOUT_END, by: str = "category") -> DataFrame:
    return wape_report(interval_forecast_aligned(interval_fc, fact, start, end), by)


def model_pair_aligned(interval_fc: DataFrame, quantile_fc: DataFrame, fact: DataFrame,
                       run_id: str | None = None, start: str = HOLDOUT_START,
                       end: str = HOLDOUT_END, extra: list | None = None) -> DataFrame:
    """Aligned rows of both models, stacked with a model_name column.

    Global ('TFT'): the chosen run's rows.  Baseline ('ARIMA'): the interval
    forecast inside the holdout, cut to the series of the chosen global run
    (one-way and per series, not by date).
    """
    actuals = holdout_actuals(fact, start, end, True, extra)
    tft = normalize_quantile_forecast(choose_run(quantile_fc, run_id))
    arima = restrict_to_series(normalize_interval_forecast(interval_fc, start, end), tft)
    names = ["model_name", "store_id", "sku_id", "sale_date", "predicted", "actual", "abs_error",
             "category", "region"] + list(extra or [])
    tft_al = align(tft.select("store_id", "sku_id", "sale_date", "predicted"), actuals, "TFT")
    ar_al = align(arima, actuals, "ARIMA")
    return tft_al.select(*names).unionByName(ar_al.select(*names))


def compare_models(pair: DataFrame, by: str = "category") -> DataFrame:
    """WAPE per model and group plus OVERALL per model; no rows on empty input."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("abs_error").alias("total_abs_error"),
            F.sum("actual").alias("total_actual")]
    per = pair.groupBy("model_name", by).agg(*aggs)
    both = add_overall(per, by, ["n", "total_abs_error", "total_actual"], "OVERALL", keys=["model_name"])
    out = both.select(
        "model_name", by, F.col("n").cast("long").alias("n"), "total_abs_error",
        F.col("total_actual").cast("long").alias("total_actual"),
        pct_ratio(F.col("total_abs_error"), F.col("total_actual")).alias("weighted_mape_pct"))
    return out.orderBy(by, "model_name")


def quantile_at(level: float):
    """The quantile prediction stored at `level`, or NULL when the run has no such level."""
    pu = "predicted_units_sold"
    return F.try_element_at(
        F.filter(F.arrays_zip(F.col(f"{pu}.quantile_values").alias("q"),
                              F.col(f"{pu}.quantile_predictions").alias("p")),
                 lambda x: x["q"] == F.lit(level)), F.lit(1))["p"]


def with_quantile_levels(df: DataFrame, levels=(0.1, 0.5, 0.9)) -> DataFrame:
    """Normalised rows plus one column per quantile level (p10, p50, p90)."""
    return df.select(
        "run_id", "series_id", "store_id", "sku_id", parse_day(F.col("sale_date")).alias("sale_date"),
        F.col("predicted_units_sold.value").try_cast("double").alias("predicted"),
        *[quantile_at(q).alias(f"p{int(round(q * 100))}") for q in levels])


def _with_overall(rows: DataFrame, by: str, aggs: list, label: str = "OVERALL") -> DataFrame:
    """Per-group additive aggregates plus the OVERALL row, aggregating the rows once."""
    per = rows.groupBy(by).agg(*aggs)
    return add_overall(per, by, [c for c in per.columns if c != by], label)


def accuracy_metrics(aligned: DataFrame, by: str = "category") -> DataFrame:
    """WAPE, MAPE, sMAPE, RMSE and bias per group plus OVERALL (actuals > 0)."""
    e = F.col("predicted") - F.col("actual")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.abs(e)).alias("_ae"), F.sum("actual").alias("_a"),
            F.sum(F.abs(e) / F.col("actual")).alias("_ape"),
            F.sum(2 * F.abs(e) / (F.abs(F.col("predicted")) + F.col("actual"))).alias("_sape"),
            F.sum(e * e).alias("_se2"), F.sum(e).alias("_se")]
    g = _with_overall(aligned, by, aggs)
    return g.select(by, "n", pct_ratio(F.col("_ae"), F.col("_a")).alias("wape"),
                    F.round(100 * F.col("_ape") / F.col("n"), 2).alias("mape"),
                    F.round(100 * F.col("_sape") / F.col("n"), 2).alias("smape"),
                    F.sqrt(F.col("_se2") / F.col("n")).alias("rmse"),
                    pct_ratio(F.col("_se"), F.col("_a")).alias("bias_pct"))


def rmsse(interval_fc: DataFrame, fact: DataFrame, history_end: str = "2024-12-31",
          start: str = HOLDOUT_START, end: str = HOLDOUT_END) -> DataFrame:
    """Holdout MSE over the mean squared one-step change of the series' own history."""
    fc = normalize_interval_forecast(interval_fc, start, end)
    actual = fact.where(date_range_filter("sale_date", start, end) & F.col("units_sold").isNotNull()) \
        .select("store_id", "sku_id", "sale_date", F.col("units_sold").alias("actual"))
    err = (fc.join(actual, ["store_id", "sku_id", "sale_date"])
             .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"),
                                   F.avg(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("mse")))
    hist = (fact.where((F.col("sale_date") <= F.lit(history_end).cast("date")) & F.col("units_sold").isNotNull())
                .join(err.select(*SERIES), SERIES, "left_semi")
                .select(*SERIES, "sale_date", "units_sold"))
    w = Window.partitionBy(*SERIES).orderBy("sale_date")
    diffs = hist.withColumn("d", F.col("units_sold") - F.lag("units_sold").over(w))
    scale = diffs.groupBy(*SERIES).agg(F.avg(F.pow(F.col("d").cast("double"), 2)).alias("scale"))
    out = err.join(scale, SERIES, "left")
    return out.select(*SERIES, "n", "mse", "scale",
                      F.when(F.col("scale") > 0, F.sqrt(F.col("mse") / F.col("scale"))).alias("rmsse"))


def zero_demand(interval_fc: DataFrame, fact: DataFrame, start: str = HOLDOUT_START,
                end: str = HOLDOUT_END, by: str = "category") -> DataFrame:
    fc = interval_fc.select("store_id", "sku_id", utc_date(F.col("forecast_timestamp")).alias("sale_date"),
                            "forecast_value")
    zeros = fact.where(date_range_filter("sale_date", start, end) & (F.col("units_sold") == 0)) \
        .select("store_id", "sku_id", "sale_date", by)
    j = fc.join(zeros, ["store_id", "sku_id", "sale_date"])
    v = F.col("forecast_value")
    aggs = [F.count(F.lit(1)).alias("n_zero_days"), F.sum(F.abs(v)).alias("_abs"),
            F.count_if(v < 0.5).alias("_below"), F.count_if(v < 0).alias("n_negative")]
    return _with_overall(j, by, aggs).select(
        by, "n_zero_days", (F.col("_abs") / F.col("n_zero_days")).alias("mean_abs_forecast"),
        (F.col("_below") / F.col("n_zero_days")).alias("share_below_half"), "n_negative")


def interval_coverage(interval_fc: DataFrame, fact: DataFrame, start: str = HOLDOUT_START,
                      end: str = HOLDOUT_END, by: str = "category") -> DataFrame:
    fc = interval_fc.select("store_id", "sku_id", utc_date(F.col("forecast_timestamp")).alias("sale_date"),
                            F.col("prediction_interval_lower_bound").alias("lo"),
                            F.col("prediction_interval_upper_bound").alias("hi"))
    act = fact.where(date_range_filter("sale_date", start, end) & F.col("units_sold").isNotNull()) \
        .select("store_id", "sku_id", "sale_date", F.col("units_sold").alias("actual"), by)
    j = fc.join(act, ["store_id", "sku_id", "sale_date"])
    inside = (F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("hi"))
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(inside).alias("n_inside"),
            F.sum(F.col("hi") - F.col("lo")).alias("_width")]
    g = _with_overall(j, by, aggs)
    return g.select(by, "n", "n_inside", pct_ratio(F.col("n_inside"), F.col("n")).alias("coverage_pct"),
                    (F.col("_width") / F.col("n")).alias("mean_width"))


def rolling_wape(aligned: DataFrame, days: int = 7, start: str = HOLDOUT_START, end: str = HOLDOUT_END,
                 by: str = "category") -> DataFrame:
    """Trailing `days`-day WAPE for each holdout day and group that has rows in its window."""
    daily = aligned.groupBy(by, "sale_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("actual").alias("_a"), F.sum("abs_error").alias("_e"))
    groups = daily.select(by).distinct()
    grid = groups.select(by, F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
                         .alias("sale_date"))
    full = grid.join(daily, [grid[by].eqNullSafe(daily[by]), grid.sale_date == daily.sale_date], "left") \
        .select(grid[by].alias(by), grid.sale_date.alias("sale_date"), "_n", "_a", "_e")
    w = Window.partitionBy(by).orderBy(F.unix_date("sale_date")).rangeBetween(-(days - 1), 0)
    out = full.select(by, "sale_date", F.sum("_n").over(w).alias("n"), F.sum("_a").over(w).alias("total_actual"),
                      F.sum("_e").over(w).alias("_err"))
    return out.where(F.col("n") > 0).select(
        by, "sale_date", F.col("n").cast("long").alias("n"), F.col("total_actual").cast("long").alias("total_actual"),
        pct_ratio(F.col("_err"), F.col("total_actual")).alias("wape_7d"))


def skill_vs_benchmark(aligned: DataFrame, benchmark: DataFrame, by: str = "category") -> DataFrame:
    """WAPE of the model and of a benchmark on the rows both cover; skill = 1 - ratio."""
    bench = benchmark.where(F.col("forecast").isNotNull()).select(
        "store_id", "sku_id", "sale_date", F.col("forecast").alias("bench"))
    j = aligned.join(bench, ["store_id", "sku_id", "sale_date"])
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("abs_error").alias("_em"),
            F.sum(F.abs(F.col("bench") - F.col("actual"))).alias("_eb"), F.sum("actual").alias("_a")]
    g = _with_overall(j, by, aggs)
    wm = F.try_divide(100.0 * F.col("_em"), F.col("_a").cast("double"))
    wn = F.try_divide(100.0 * F.col("_eb"), F.col("_a").cast("double"))
    return g.select(by, "n", F.round(wm, 2).alias("wape_model"), F.round(wn, 2).alias("wape_naive"),
                    F.when(wn != 0, 1 - wm / wn).alias("skill"))


def method_leaderboard(aligned: DataFrame, benchmarks: dict, model_label: str = "stored_forecast",
                       by: str = "category") -> DataFrame:
    """WAPE per method and group plus OVERALL, on the rows where all methods have a value."""
    keys = ["store_id", "sku_id", "sale_date"]
    rows = aligned.select(*keys, by, "actual", F.col("predicted").alias(model_label))
    for name, fc in benchmarks.items():
        rows = rows.join(fc.where(F.col("forecast").isNotNull()).select(*keys, F.col("forecast").alias(name)), keys)
    methods = [model_label] + list(benchmarks)
    stack = ", ".join(f"'{m}', `{m}`" for m in methods)
    long = rows.selectExpr(by, "actual", f"stack({len(methods)}, {stack}) AS (method, predicted)") \
        .withColumn("abs_error", F.abs(F.col("predicted") - F.col("actual")))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("actual").alias("total_actual"), F.sum("abs_error").alias("_e")]
    per = long.groupBy("method", by).agg(*aggs)
    return add_overall(per, by, ["n", "total_actual", "_e"], "OVERALL", keys=["method"]).select(
        "method", by, "n", F.col("total_actual").cast("long").alias("total_actual"),
        pct_ratio(F.col("_e"), F.col("total_actual")).alias("weighted_mape_pct"))


def interval_coverage_by_step(interval_fc: DataFrame, fact: DataFrame, start: str = HOLDOUT_START,
                              end: str = HOLDOUT_END) -> DataFrame:
    """Coverage and width of the stored 95% intervals per forecast step (1 = each series' first
    forecast day), on holdout days with a recorded actual (zeros included)."""
    fc = interval_fc.select("store_id", "sku_id", utc_date(F.col("forecast_timestamp")).alias("sale_date"),
                            F.col("prediction_interval_lower_bound").alias("lo"),
                            F.col("prediction_interval_upper_bound").alias("hi"))
    first = fc.groupBy(*SERIES).agg(F.min("sale_date").alias("_first"))
    stepped = fc.join(first, SERIES).withColumn("step", (F.datediff("sale_date", "_first") + 1).cast("long"))
    act = fact.where(date_range_filter("sale_date", start, end) & F.col("units_sold").isNotNull()) \
        .select("store_id", "sku_id", "sale_date", F.col("units_sold").alias("actual"))
    j = stepped.join(act, ["store_id", "sku_id", "sale_date"])
    inside = (F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("hi"))
    g = j.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.count_if(inside).alias("n_inside"),
                              F.avg(F.col("hi") - F.col("lo")).alias("mean_width"))
    return g.select("step", "n", "n_inside", pct_ratio(F.col("n_inside"), F.col("n")).alias("coverage_pct"),
                    "mean_width")


def quantile_band_coverage_by_step(quantile_fc: DataFrame, fact: DataFrame, lo: float = 0.1, hi: float = 0.9,
                                   start: str = HOLDOUT_START, end: str = HOLDOUT_END) -> DataFrame:
    """Share of holdout actuals inside the newest run's [lo, hi] quantile band per forecast step
    (1 = the run's first day for that series), with the band's mean width."""
    run = latest_run(quantile_fc).select(
        "store_id", "sku_id", parse_day(F.col("sale_date")).alias("sale_date"),
        quantile_at(lo).alias("lo"), quantile_at(hi).alias("hi")).where(
        F.col("lo").isNotNull() & F.col("hi").isNotNull())
    first = run.groupBy(*SERIES).agg(F.min("sale_date").alias("_first"))
    stepped = run.join(first, SERIES).withColumn("step", (F.datediff("sale_date", "_first") + 1).cast("long"))
    act = fact.where(date_range_filter("sale_date", start, end) & F.col("units_sold").isNotNull()) \
        .select("store_id", "sku_id", "sale_date", F.col("units_sold").alias("actual"))
    j = stepped.join(act, ["store_id", "sku_id", "sale_date"])
    inside = (F.col("lo") <= F.col("actual")) & (F.col("actual") <= F.col("hi"))
    g = j.groupBy("step").agg(F.count(F.lit(1)).alias("n"), F.count_if(inside).alias("n_inside"),
                              F.avg(F.col("hi") - F.col("lo")).alias("mean_width"))
    return g.select("step", "n", "n_inside", pct_ratio(F.col("n_inside"), F.col("n")).alias("coverage_pct"),
                    "mean_width")
