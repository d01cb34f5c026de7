"""Per-series forecasting: preprocessing in Spark, one ARIMA per series, 28-day interval forecasts.

fit_univariate composes the steps in the order that keeps each estimate clean:
daily grid -> holiday effects -> spikes and dips -> step changes -> weekly and
yearly seasonality -> ARIMA on what is left.  Every step except the ARIMA
search is a Spark window or aggregate partitioned by series; the search runs in
applyInPandas with one series per group.  Forecasts add the seasonal and
holiday terms back.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import MICROS_PER_DAY
from ..functions.joins import checked_broadcast
from ..session import checkpoint_root, ship_by_value
from ..sources import tables
from . import arima, preprocess

SERIES = ["store_id", "sku_id"]

MODEL_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("sku_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("ar", T.ArrayType(T.DoubleType())), T.StructField("ma", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()), T.StructField("aic", T.DoubleType()),
    T.StructField("n_obs", T.IntegerType()), T.StructField("last_date", T.DateType()),
    T.StructField("tail", T.ArrayType(T.DoubleType())), T.StructField("tail_resid", T.ArrayType(T.DoubleType())),
])

STEP_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("sku_id", T.StringType()),
    T.StructField("step", T.IntegerType()), T.StructField("sale_date", T.DateType()),
    T.StructField("base", T.DoubleType()), T.StructField("standard_error", T.DoubleType()),
])


@dataclass
class UnivariateModel:
    """A fitted per-series model: the ARIMA table plus its seasonal and holiday terms."""
    models: DataFrame
    weekly: DataFrame
    yearly: DataFrame
    holiday_effects: DataFrame
    calendar: DataFrame

    PARTS = ("models", "weekly", "yearly", "holiday_effects", "calendar")

    def save(self, path: str) -> None:
        def write(folder: str) -> None:
            for part in self.PARTS:
                getattr(self, part).write.mode("errorifexists").parquet(f"{folder}/{part}")
        tables.save_parts(self.models.sparkSession, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UnivariateModel":
        """Reads the model last saved at `path`; a missing model is an error."""
        folder = tables.saved_parts(spark, path)
        return cls(**{part: spark.read.parquet(f"{folder}/{part}") for part in cls.PARTS})


def _fit_group(max_order: int, max_d: int):
    ship_by_value(arima)
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sale_date")
        m = arima.fit_arima(pdf["z"].to_numpy(dtype=float), max_order, max_d)
        return pd.DataFrame([{
            "store_id": pdf["store_id"].iat[0], "sku_id": pdf["sku_id"].iat[0], "status": m["status"],
            "p": int(m["p"]), "d": int(m["d"]), "q": int(m["q"]), "intercept": float(m["intercept"]),
            "ar": [float(x) for x in m["ar"]], "ma": [float(x) for x in m["ma"]],
            "sigma2": float(m["sigma2"]), "aic": float(m["aic"]), "n_obs": int(m["n_obs"]),
            "last_date": pdf["sale_date"].iat[-1], "tail": [float(x) for x in m["tail"]],
            "tail_resid": [float(x) for x in m["tail_resid"]]}])
    return fit


def holiday_effect_table(grid: DataFrame, calendar: DataFrame, region: str) -> DataFrame:
    """Additive lift per series and holiday name (holiday mean minus nearby same-weekday mean)."""
    eff = preprocess.holiday_effects(grid, calendar, region)
    return eff.where(F.col("baseline_mean").isNotNull()).select(
        *SERIES, "holiday_name", (F.col("holiday_mean") - F.col("baseline_mean")).alias("effect"))


def region_calendar(calendar: DataFrame, region: str) -> DataFrame:
    return calendar.where(F.col("holiday_region") == region).select(
        F.col("holiday_date").alias("sale_date"), "holiday_name").distinct()


def fit_univariate(train: DataFrame, calendar: DataFrame, holiday_region: str = "US",
                   clean_spikes: bool = True, adjust_steps: bool = True, decompose: bool = True,
                   max_order: int = 5, max_d: int = 2, num_partitions: int | None = None
                   ) -> UnivariateModel:
    spark = train.sparkSession
    checkpoint_root(spark)
    # The grid feeds the holiday estimates and the adjusted series: materialise it once.
    grid = preprocess.regularize(train).select(*SERIES, "sale_date", "units_sold").checkpoint()
    cal = region_calendar(calendar, holiday_region)
    effects = holiday_effect_table(grid, calendar, holiday_region).checkpoint()
    cal = checked_broadcast(cal)
    y = (grid.join(cal, "sale_date", "left")
             .join(effects, SERIES + ["holiday_name"], "left")
             .select(*SERIES, "sale_date",
                     (F.col("units_sold") - F.coalesce(F.col("effect"), F.lit(0.0))).alias("units_sold")))
    if clean_spikes:
        y = preprocess.clean_spikes(y).select(*SERIES, "sale_date", F.col("cleaned").alias("units_sold"))
    if adjust_steps:
        y = preprocess.adjust_steps(y).select(*SERIES, "sale_date", F.col("adjusted").alias("units_sold"))
    if decompose:
        # One reliable checkpoint cuts the preprocessing lineage; the ARIMA input and
        # both seasonal tables are then read from it instead of recomputed.
        parts = preprocess.decompose(y).checkpoint()
        z = parts.select(*SERIES, "sale_date", (F.col("units_sold") - F.col("weekly") - F.col("yearly")).alias("z"))
        weekly = parts.select(*SERIES, F.dayofweek("sale_date").alias("dow"), "weekly").distinct()
        yearly = parts.select(*SERIES, F.dayofyear("sale_date").alias("doy"), "yearly").distinct()
    else:
        z = y.select(*SERIES, "sale_date", F.col("units_sold").alias("z")).checkpoint()
        weekly = spark.createDataFrame([], "store_id string, sku_id string, dow int, weekly double")
        yearly = spark.createDataFrame([], "store_id string, sku_id string, doy int, yearly double")
    # An explicit partition count keeps adaptive execution from merging the CPU-heavy fits.
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              spark.sparkContext.defaultParallelism)
    models = (z.repartition(n, *SERIES).groupBy(*SERIES)
               .applyInPandas(_fit_group(max_order, max_d), MODEL_SCHEMA))
    yearly = yearly.groupBy(*SERIES, "doy").agg(F.avg("yearly").alias("yearly"))
    weekly = weekly.groupBy(*SERIES, "dow").agg(F.avg("weekly").alias("weekly"))
    return UnivariateModel(models, weekly, yearly, effects, cal)


def _forecast_partition(horizon: int):
    ship_by_value(arima)
    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                m = {"d": rec.d, "ar": list(rec.ar), "ma": list(rec.ma), "intercept": rec.intercept,
                     "tail": list(rec.tail), "tail_resid": list(rec.tail_resid), "sigma2": rec.sigma2}
                point, se = arima.forecast_arima(m, horizon)
                base_day = pd.Timestamp(rec.last_date)
                for h in range(horizon):
                    rows.append((rec.store_id, rec.sku_id, h + 1, (base_day + pd.Timedelta(days=h + 1)).date(),
                                 float(point[h]), float(se[h])))
            yield pd.DataFrame(rows, columns=[f.name for f in STEP_SCHEMA.fields])
    return run


def forecast(model: UnivariateModel, horizon: int = 28, confidence_level: float = 0.95) -> DataFrame:
    """Per series and step 1..horizon after the series' last date: point, standard error and bounds.

    Both bound pairs carry the same symmetric normal interval
    value -/+ z * standard_error, with z the two-sided quantile of the level.
    Values are not clipped at zero.
    """
    z = NormalDist().inv_cdf(0.5 + confidence_level / 2)
    steps = model.models.select("store_id", "sku_id", "d", "ar", "ma", "intercept", "tail", "tail_resid",
                                "sigma2", "last_date").mapInPandas(_forecast_partition(horizon), STEP_SCHEMA)
    with_terms = (steps
                  .withColumn("dow", F.dayofweek("sale_date")).withColumn("doy", F.dayofyear("sale_date"))
                  .join(model.weekly, SERIES + ["dow"], "left")
                  .join(model.yearly, SERIES + ["doy"], "left")
                  .join(checked_broadcast(model.calendar), "sale_date", "left")
                  .join(model.holiday_effects, SERIES + ["holiday_name"], "left"))
    value = (F.col("base") + F.coalesce(F.col("weekly"), F.lit(0.0)) + F.coalesce(F.col("yearly"), F.lit(0.0))
             + F.coalesce(F.col("effect"), F.lit(0.0)))
    se = F.greatest(F.col("standard_error"), F.lit(1e-9))
    ts = F.timestamp_micros(F.unix_date("sale_date").cast("long") * F.lit(MICROS_PER_DAY))
    out = with_terms.select(*SERIES, ts.alias("forecast_timestamp"), value.alias("forecast_value"),
                            se.alias("standard_error"))
    lo, hi = F.col("forecast_value") - z * F.col("standard_error"), F.col("forecast_value") + z * F.col("standard_error")
    return out.select(*SERIES, "forecast_timestamp", "forecast_value", "standard_error",
                      F.lit(confidence_level).alias("confidence_level"),
                      lo.alias("prediction_interval_lower_bound"), hi.alias("prediction_interval_upper_bound"),
                      lo.alias("confidence_interval_lower_bound"), hi.alias("confidence_interval_upper_bound"))


def diagnostics(model: UnivariateModel, drift: DataFrame) -> DataFrame:
    """Per-series AIC and drift flag, plus one 'overall' row with mean AIC and drift share."""
    per = model.models.select(*SERIES, "status", "p", "d", "q", "aic").join(
        drift.select(*SERIES, "has_drift"), SERIES, "left")
    per = per.withColumn("has_drift", F.coalesce(F.col("has_drift"), F.lit(False)))
    series_rows = per.select(F.lit("series").alias("level"), *SERIES, "status", "p", "d", "q", "aic", "has_drift",
                             F.lit(None).cast("long").alias("n_series"), F.lit(None).cast("double").alias("mean_aic"),
                             F.lit(None).cast("double").alias("drift_share"))
    finite = F.when(~F.isnan("aic"), F.col("aic"))
    overall = per.agg(F.count(F.lit(1)).alias("n_series"), F.avg(finite).alias("mean_aic"),
                      F.avg(F.col("has_drift").cast("double")).alias("drift_share"))
    overall_rows = overall.select(F.lit("overall").alias("level"), F.lit(None).cast("string").alias("store_id"),
                                  F.lit(None).cast("string").alias("sku_id"), F.lit(None).cast("string").alias("status"),
                                  *[F.lit(None).cast("int").alias(c) for c in ("p", "d", "q")],
                                  F.lit(None).cast("double").alias("aic"), F.lit(None).cast("boolean").alias("has_drift"),
                                  "n_series", "mean_aic", "drift_share")
    return series_rows.unionByName(overall_rows)


REGRESSORS = ("promo_flag", "price", "weather_temp_f", "is_holiday", "is_weekend")

REG_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("store_id", T.StringType()),
    T.StructField("sku_id", T.StringType()), T.StructField("sale_date", T.DateType()),
    T.StructField("forecast", T.DoubleType()), T.StructField("standard_error", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def _regression_group(regressors: tuple, max_order: int):
    import numpy as np
    ship_by_value(arima)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("sale_date")
        # A missing value takes the series' mean, which leaves the regression unmoved.
        known = [pdf[c].astype(float) for c in regressors]
        x = np.column_stack([np.ones(len(pdf))] + [v.fillna(v.mean()).fillna(0.0).to_numpy() for v in known])
        hist = pdf["units_sold"].notna().to_numpy()
        fut = ~hist
        if not fut.any():
            return pd.DataFrame(columns=[f.name for f in REG_SCHEMA.fields])
        y = pdf.loc[hist, "units_sold"].astype(float).to_numpy()
        if hist.sum() > x.shape[1] + 2:
            beta, *_ = np.linalg.lstsq(x[hist], y, rcond=None)
        else:
            beta = np.r_[y.mean() if len(y) else 0.0, np.zeros(x.shape[1] - 1)]
        resid = y - x[hist] @ beta
        if len(resid):  # steps are days, so days without a row get values between their neighbours'
            days = np.array([d.toordinal() for d in pdf.loc[hist, "sale_date"]])
            resid = np.interp(np.arange(days[0], days[-1] + 1), days, resid)
        m = arima.fit_arima(resid, max_order, 1) if len(resid) else \
            {"d": 0, "ar": [], "ma": [], "intercept": 0.0, "tail": [0.0], "tail_resid": [], "sigma2": 1.0,
             "status": "no_history"}
        last = pdf.loc[hist, "sale_date"].max() if hist.any() else pdf["sale_date"].min()
        steps = np.array([(d - last).days for d in pdf.loc[fut, "sale_date"]])
        steps = np.maximum(steps, 1)
        path, se = arima.forecast_arima(m, int(steps.max()))
        value = x[fut] @ beta + path[steps - 1]
        out = pdf.loc[fut, ["series_id", "store_id", "sku_id", "sale_date"]].copy()
        out["forecast"] = value
        out["standard_error"] = se[steps - 1]
        out["status"] = m["status"]
        return out
    return fit


def fit_forecast_with_regressors(history: DataFrame, future: DataFrame, regressors: tuple = REGRESSORS,
                                 max_order: int = 3, num_partitions: int | None = None) -> DataFrame:
    """Per series: least-squares effects of known-future covariates plus an ARIMA on the residual.

    History rows carry the target; future rows carry the realised covariates
    and a NULL target.  Both meet in one group per series (bounded by days).
    """
    spark = history.sparkSession
    cols = ["series_id", "store_id", "sku_id", "sale_date", "units_sold", *regressors]
    rows = history.select(*cols).unionByName(future.select(*cols))
    for c in regressors:
        rows = rows.withColumn(c, F.col(c).cast("double"))
    n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              spark.sparkContext.defaultParallelism)
    return (rows.repartition(n, "series_id").groupBy("series_id")
                .applyInPandas(_regression_group(regressors, max_order), REG_SCHEMA))
