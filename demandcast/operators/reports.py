"""Reports over aligned forecast rows: lifts, day types, best and worst series, detail views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_range_filter, utc_date
from ..functions.keys import normalize_key
from ..functions.metrics import add_overall, pct_ratio
from .evaluate import (HOLDOUT_END, HOLDOUT_START, latest_run, normalize_interval_forecast,
                       normalize_quantile_forecast)

SERIES = ["store_id", "sku_id"]


def _wape(err, act, digits=2):
    return pct_ratio(err, act, digits)


def model_lift(pair: DataFrame, baseline: str = "ARIMA", challenger: str = "TFT",
               by: str = "category") -> DataFrame:
    """Both models' WAPE side by side per group and OVERALL, with point and relative gains."""
    def sums(df):
        return [F.sum(F.when(F.col("model_name") == m, F.col(c))).alias(f"{c}_{m}")
                for m in (baseline, challenger) for c in ("abs_error", "actual")] + [
            F.count_distinct(F.when(F.col("model_name") == challenger, F.struct(*SERIES))).alias("n_series")]
    per = pair.groupBy(by).agg(*sums(pair))
    both = add_overall(per, by, [c for c in per.columns if c != by])
    wb = F.try_divide(100.0 * F.col(f"abs_error_{baseline}"), F.col(f"actual_{baseline}").cast("double"))
    wc = F.try_divide(100.0 * F.col(f"abs_error_{challenger}"), F.col(f"actual_{challenger}").cast("double"))
    return both.select(
        by, F.col("n_series").cast("long").alias("n_series"),
        F.round(wb, 2).alias(f"wape_{baseline.lower()}"), F.round(wc, 2).alias(f"wape_{challenger.lower()}"),
        F.round(wb - wc, 2).alias("point_diff"),
        F.round(F.when(wb != 0, 100.0 * (wb - wc) / wb), 2).alias("rel_reduction_pct"))


def wape_by_day_type(pair: DataFrame) -> DataFrame:
    """WAPE per model on holiday, promotion and weekend days and their complements."""
    typed = pair.select(
        "model_name", "actual", "abs_error",
        F.expr("stack(3, 'holiday', is_holiday, 'promotion', "
               "CASE WHEN promo_flag IS NULL THEN NULL ELSE promo_flag = 1 END, "
               "'weekend', is_weekend) AS (day_type, flag)"))
    g = typed.groupBy("model_name", "day_type", "flag").agg(
        F.count(F.lit(1)).alias("n"), F.sum("actual").alias("total_actual"), F.sum("abs_error").alias("_e"))
    return g.select("model_name", "day_type", "flag", "n", F.col("total_actual").cast("long").alias("total_actual"),
                    _wape(F.col("_e"), F.col("total_actual")).alias("weighted_mape_pct"))


def series_wape(pair: DataFrame) -> DataFrame:
    """Per model and series: rows, volume and unrounded WAPE."""
    return (pair.groupBy("model_name", *SERIES)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("actual").alias("volume"),
                     F.sum("abs_error").alias("_e"), F.max("category").alias("category"))
                .withColumn("wape", F.try_divide(100.0 * F.col("_e"), F.col("volume").cast("double"))))


def most_improved(pair: DataFrame, k: int = 5, baseline: str = "ARIMA", challenger: str = "TFT"
                  ) -> DataFrame:
    """The k series whose WAPE improves most from baseline to challenger (a top-k, k rows)."""
    sw = series_wape(pair)
    b = sw.where(F.col("model_name") == baseline).select(*SERIES, F.col("wape").alias("wb"))
    c = sw.where(F.col("model_name") == challenger).select(
        *SERIES, "category", F.col("volume").cast("long").alias("volume"), F.col("wape").alias("wc"))
    j = c.join(b, SERIES).withColumn("gain", F.col("wb") - F.col("wc"))
    order = [F.col("gain").desc_nulls_last(), F.col("store_id").asc(), F.col("sku_id").asc()]
    top = j.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank_pos"),
                      *SERIES, "category", "volume", F.round("wb", 2).alias("wape_arima"),
                      F.round("wc", 2).alias("wape_tft"), F.round("gain", 2).alias("gain"))


def worst_series(pair: DataFrame, model_name: str = "ARIMA", k: int = 5, min_volume: int = 50
                 ) -> DataFrame:
    """The k highest-WAPE series of one model among series with volume above min_volume."""
    sw = series_wape(pair.where(F.col("model_name") == model_name)).where(F.col("volume") > min_volume)
    order = [F.col("wape").desc_nulls_last(), F.col("store_id").asc(), F.col("sku_id").asc()]
    top = sw.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank_pos"),
                      "model_name", *SERIES, "category", F.col("n").cast("long").alias("n"),
                      F.col("volume").cast("long").alias("volume"), F.round("wape", 2).alias("wape"))


def series_detail(fact: DataFrame, interval_fc: DataFrame, quantile_fc: DataFrame, store_id: str,
                  sku_id: str, start: str = HOLDOUT_START, end: str = HOLDOUT_END) -> DataFrame:
    """Day-by-day holdout view of one series with both forecasts."""
    st, sk = normalize_key(F.lit(store_id)), normalize_key(F.lit(sku_id))
    one = (F.col("store_id") == st) & (F.col("sku_id") == sk)
    actual = fact.where(one & date_range_filter("sale_date", start, end)).select(
        "sale_date", F.date_format("sale_date", "EEE").alias("weekday"),
        F.col("units_sold").alias("actual"), "promo_flag", "is_holiday")
    arima = (normalize_interval_forecast(interval_fc.where(one), None, None)
             .groupBy("sale_date").agg(F.first("predicted").alias("arima_forecast")))
    tft = (normalize_quantile_forecast(latest_run(quantile_fc).where(one))
           .groupBy("sale_date").agg(F.first("predicted").alias("tft_forecast")))
    return (actual.join(arima, "sale_date", "left").join(tft, "sale_date", "left")
                  .select("sale_date", "weekday", "actual", "arima_forecast", "tft_forecast",
                          "promo_flag", "is_holiday"))


def panel_stats(df: DataFrame, name: str, date_col=None, store: str = "store_id", sku: str = "sku_id"
                ) -> DataFrame:
    """Rows, series, stores, SKUs and date range of any panel, as one row named `name`."""
    d = F.col("sale_date") if date_col is None else date_col
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
                  F.count_distinct(store, sku).alias("n_series"), F.count_distinct(store).alias("n_stores"),
                  F.count_distinct(sku).alias("n_skus"), F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def panel_summary(fact: DataFrame, interval_fc: DataFrame, quantile_fc: DataFrame) -> DataFrame:
    f = panel_stats(fact, "fact")
    i = panel_stats(interval_fc, "interval_forecast", utc_date(F.col("forecast_timestamp")))
    q = panel_stats(quantile_fc, "quantile_forecast", F.try_to_date(F.col("sale_date"), "yyyy-MM-dd"))
    return f.unionByName(i).unionByName(q)


def pinball_report(quantile_fc: DataFrame, fact: DataFrame) -> DataFrame:
    """Pinball loss and hit rate per quantile level and category for the newest run."""
    raw = latest_run(quantile_fc).select(
        "store_id", "sku_id", F.try_to_date(F.col("sale_date"), "yyyy-MM-dd").alias("sale_date"),
        F.col("predicted_units_sold.quantile_values").alias("qv"),
        F.col("predicted_units_sold.quantile_predictions").alias("qp"))
    actuals = fact.where(F.col("units_sold").isNotNull()).select(
        "store_id", "sku_id", "sale_date", F.col("units_sold").alias("actual"), "category")
    j = raw.join(actuals, ["store_id", "sku_id", "sale_date"])
    entries = (j.select("category", "actual", F.posexplode(F.arrays_zip(F.col("qv").alias("q"),
                                                                       F.col("qp").alias("p"))))
                .select("category", "actual", F.col("col.q").alias("q"), F.col("col.p").alias("p"))
                .where(F.col("p").isNotNull()))
    loss = F.greatest(F.col("q") * (F.col("actual") - F.col("p")), (F.col("q") - 1) * (F.col("actual") - F.col("p")))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(loss).alias("_loss"),
            F.count_if(F.col("actual") <= F.col("p")).alias("_below")]
    per = entries.groupBy("category", F.col("q").alias("quantile_level")).agg(*aggs)
    both = add_overall(per, "category", ["n", "_loss", "_below"], keys=["quantile_level"])
    return both.select("category", "quantile_level", "n", (F.col("_loss") / F.col("n")).alias("pinball"),
                       (F.col("_below") / F.col("n")).alias("share_at_or_below"))


def prediction_status(request: DataFrame, quantile_fc: DataFrame) -> DataFrame:
    """Requested versus returned predictions of the newest run, per requested series."""
    requested = request.where(F.col("units_sold").isNull()).select("series_id", "sale_date")
    returned = (latest_run(quantile_fc).where(F.col("predicted_units_sold.value").isNotNull())
                .select("series_id", F.try_to_date(F.col("sale_date"), "yyyy-MM-dd").alias("sale_date"))
                .distinct().withColumn("_hit", F.lit(1)))
    g = (requested.join(returned, ["series_id", "sale_date"], "left")
                  .groupBy("series_id").agg(F.count(F.lit(1)).alias("n_requested"),
                                            F.count("_hit").alias("n_returned")))
    status = (F.when(F.col("n_returned") == F.col("n_requested"), "scored")
               .when(F.col("n_returned") == 0, "failed").otherwise("partial"))
    return g.select("series_id", "n_requested", "n_returned", status.alias("status"))
