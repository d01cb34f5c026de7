"""Per-series preprocessing on a daily grid, as window expressions partitioned by series.

A series is bounded by the number of days in its span, so partitioning by
(store_id, sku_id) never puts more than one series' days into a window
partition, however many rows a store holds.  Frames that would run to
unboundedFollowing are written as a second, descending window instead, which
Spark evaluates in one pass rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import checked_broadcast, null_safe_join
from ..functions.ordering import sorted_median

SERIES = ["store_id", "sku_id"]


def daily_grid(train: DataFrame) -> DataFrame:
    """Every calendar day from each series' first to last date, with the sum `_y` of its rows and their number `_rows`.

    `_prev` and `_next` are the nearest days with a known sum, from the day itself backwards and after it.
    Each day with rows is followed by the days up to the next such day, so the input is read once.
    """
    # Dealt by series, a series' rows meet once for the sums and for the windows.
    days = (train.where(F.col("sale_date").isNotNull()).repartition(*SERIES)
            .groupBy(*SERIES, "sale_date").agg(F.sum("units_sold").alias("_y"), F.count(F.lit(1)).alias("_rows")))
    known = F.when(F.col("_y").isNotNull(),
                   F.struct(F.unix_date("sale_date").alias("d"), F.col("_y").cast("double").alias("y")))
    w = Window.partitionBy(*SERIES).orderBy("sale_date")
    days = days.withColumn("_known", known).select(
        "*", F.last("_known", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_prev"),
        F.expr("lead(_known) IGNORE NULLS OVER (PARTITION BY store_id, sku_id ORDER BY sale_date)").alias("_next"),
        F.coalesce(F.date_sub(F.lead("sale_date").over(w), 1), "sale_date").alias("_until"))
    own = F.col("_day") == F.col("sale_date")
    return days.withColumn("_day", F.explode(F.sequence("sale_date", "_until"))).select(
        *SERIES, F.col("_day").alias("sale_date"), F.when(own, F.col("_y")).alias("_y"),
        F.when(own, F.col("_rows")).alias("_rows"), "_prev", "_next")


def fill_zero(train: DataFrame) -> DataFrame:
    """Absent days are zero sales; the per-series sum is unchanged."""
    g = daily_grid(train)
    return g.select(*SERIES, "sale_date", F.coalesce(F.col("_y"), F.lit(0)).cast("long").alias("units_sold"),
                    F.col("_rows").isNull().alias("filled"))


def regularize(train: DataFrame) -> DataFrame:
    """Missing days get the straight-line value between the nearest existing days."""
    g = daily_grid(train).withColumn("_d", F.unix_date("sale_date"))
    p, n = F.col("_prev"), F.col("_next")
    interp = p["y"] + (n["y"] - p["y"]) * (F.col("_d") - p["d"]) / F.greatest(n["d"] - p["d"], F.lit(1))
    value = F.when(F.col("_y").isNotNull(), F.col("_y").cast("double")).otherwise(interp)
    return g.select(*SERIES, "sale_date", value.alias("units_sold"), F.col("_y").isNull().alias("filled"))


def clean_spikes(grid: DataFrame, h: int = 7, k: float = 5.0) -> DataFrame:
    """Isolated outliers against a centred rolling median and MAD become the median."""
    w = Window.partitionBy(*SERIES).orderBy(F.unix_date("sale_date")).rangeBetween(-h, h)
    y = F.col("units_sold").cast("double")
    g = grid.withColumn("_win", F.collect_list(y).over(w)).withColumn("_win", F.array_sort("_win"))
    g = g.withColumn("_med", sorted_median(F.col("_win")))
    g = g.withColumn("_dev", F.array_sort(F.transform("_win", lambda x: F.abs(x - F.col("_med")))))
    g = g.withColumn("_mad", sorted_median(F.col("_dev")))
    outlier = (F.col("_mad") > 0) & (F.abs(y - F.col("_med")) > F.lit(k * 1.4826) * F.col("_mad"))
    outlier = F.coalesce(outlier, F.lit(False))
    return g.select(*SERIES, "sale_date", y.alias("units_sold"),
                    F.when(outlier, F.col("_med")).otherwise(y).alias("cleaned"), outlier.alias("is_outlier"))


def detect_drift(grid: DataFrame, z: float = 1.96) -> DataFrame:
    """t-test of the mean day-to-day change of each series against zero."""
    w = Window.partitionBy(*SERIES).orderBy("sale_date")
    d = grid.withColumn("_prev_day", F.lag("sale_date").over(w)) \
            .withColumn("_diff", F.col("units_sold") - F.lag("units_sold").over(w))
    diff = F.when(F.datediff("sale_date", "_prev_day") == 1, F.col("_diff"))
    g = d.groupBy(*SERIES).agg(F.count(diff).alias("n_diffs"), F.avg(diff).alias("mean_diff"),
                               F.stddev_samp(diff).alias("sd_diff"))
    n = F.col("n_diffs")
    t = F.when((n >= 2) & (F.col("sd_diff") > 0), F.col("mean_diff") / (F.col("sd_diff") / F.sqrt(n)))
    return g.select(*SERIES, n.alias("n_diffs"), "mean_diff", "sd_diff", t.alias("t_stat"),
                    F.coalesce(F.abs(t) > z, F.lit(False)).alias("has_drift"))


def adjust_steps(grid: DataFrame, window: int = 28, threshold: float = 3.0) -> DataFrame:
    """Finds level shifts and moves earlier history to the latest level.

    At each day the mean of the next `window` days minus the mean of the previous
    `window` days is the candidate shift.  A day is a step when that shift is
    larger than `threshold` pooled standard errors and is the largest within
    +-window days (of equal ones the latest), so a window holds one step at most.  History before each step is moved by the step size, so the
    adjusted series sits at the level after the last step.
    """
    d = F.unix_date("sale_date")
    base = Window.partitionBy(*SERIES).orderBy(d)
    y = F.col("units_sold").cast("double")
    before, after = base.rangeBetween(-window, -1), base.rangeBetween(0, window - 1)
    g = grid.withColumn("_y", y).select(
        "*",
        F.avg("_y").over(before).alias("_mb"), F.avg("_y").over(after).alias("_ma"),
        F.stddev_samp("_y").over(before).alias("_sb"), F.stddev_samp("_y").over(after).alias("_sa"),
        F.count("_y").over(before).alias("_nb"), F.count("_y").over(after).alias("_na"))
    shift = F.col("_ma") - F.col("_mb")
    se = F.sqrt(F.pow(F.col("_sb"), 2) / F.col("_nb") + F.pow(F.col("_sa"), 2) / F.col("_na"))
    g = g.withColumn("_shift", shift).withColumn(
        "_cand", (F.col("_nb") >= window) & (F.col("_na") >= window) & (F.abs(shift) > threshold * se))
    size = F.struct(F.abs(F.col("_shift")), d)
    peak = F.max(F.when(F.col("_cand"), size)).over(base.rangeBetween(-window, window))
    g = g.withColumn("is_step", F.coalesce(F.col("_cand") & (size == peak), F.lit(False)))
    # Each step's size is applied to the days strictly before it; a later step applies too.
    g = g.withColumn("_step_size", F.when(F.col("is_step"), F.col("_shift")).otherwise(F.lit(0.0)))
    g = g.withColumn("_adj", F.coalesce(F.sum("_step_size").over(
        Window.partitionBy(*SERIES).orderBy(d.desc()).rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0))
        - F.col("_step_size"))
    return g.select(*SERIES, "sale_date", F.col("_y").alias("units_sold"),
                    (F.col("_y") + F.col("_adj")).alias("adjusted"), "is_step",
                    F.when(F.col("is_step"), F.col("_shift")).alias("step_size"))


def decompose(grid: DataFrame, weekly: int = 7, yearly_min_days: int = 730, yearly_smooth: int = 7
              ) -> DataFrame:
    """Additive split into trend, weekly, yearly and remainder parts that sum to the series.

    trend: centred moving average over a year for series of at least two years, with
    its first and last full value held at the ends, and over `weekly` days for shorter
    series, so that the season of a year never ends up in it;
    weekly: the series' mean detrended value per weekday, centred to sum to zero;
    yearly: for series of at least two years, the smoothed mean of what is left
    per day of year; remainder: the rest.
    """
    d = F.unix_date("sale_date")
    s = Window.partitionBy(*SERIES)
    h = weekly // 2
    y = F.col("units_sold").cast("double")
    year = s.orderBy(d).rangeBetween(-182, 182)
    g = grid.withColumn("_y", y).withColumn(
        "_span", F.datediff(F.max("sale_date").over(s), F.min("sale_date").over(s)) + 1)
    g = g.withColumn("_week", F.avg("_y").over(s.orderBy(d).rangeBetween(-h, h)))
    g = g.withColumn("_year", F.when((F.col("_span") >= yearly_min_days) & (F.count("_y").over(year) == 365),
                                     F.avg("_y").over(year)))
    held = [F.last("_year", ignorenulls=True).over(s.orderBy(o).rowsBetween(Window.unboundedPreceding, 0))
            for o in (d, d.desc())]
    g = g.withColumn("trend", F.coalesce(*held, "_week"))
    g = g.withColumn("_dow", F.dayofweek("sale_date")).withColumn("_detr", F.col("_y") - F.col("trend"))
    g = g.withColumn("_wk", F.avg("_detr").over(Window.partitionBy(*SERIES, "_dow")))
    g = g.withColumn("weekly", F.col("_wk") - F.avg("_wk").over(s))
    g = g.withColumn("_doy", F.dayofyear("sale_date")).withColumn("_rest", F.col("_detr") - F.col("weekly"))
    g = g.withColumn("_yr", F.avg("_rest").over(Window.partitionBy(*SERIES, "_doy")))
    yh = yearly_smooth // 2
    g = g.withColumn("_yr_s", F.avg("_yr").over(s.orderBy(d).rangeBetween(-yh, yh)))
    g = g.withColumn("yearly", F.when(F.col("_span") >= yearly_min_days,
                                      F.col("_yr_s") - F.avg("_yr_s").over(s)).otherwise(F.lit(0.0)))
    return g.select(*SERIES, "sale_date", F.col("_y").alias("units_sold"), "trend", "weekly", "yearly",
                    (F.col("_y") - F.col("trend") - F.col("weekly") - F.col("yearly")).alias("remainder"))


def _holiday_and_nearby_rows(fact: DataFrame, calendar: DataFrame, region: str, offsets: tuple, keep: tuple = ()) -> DataFrame:
    """The fact's rows on each holiday name's dates (`_is_hol`) and on its comparison days.

    Comparison days lie exactly 7, 14, 21 or 28 days before or after a date of
    that holiday and are not themselves a date of the region's calendar.  The
    derived date table is calendar-sized and broadcast after a size check.
    """
    cal = calendar.where(F.col("holiday_region") == region).select("holiday_name", "holiday_date").distinct()
    all_dates = cal.select(F.col("holiday_date").alias("_d")).distinct()
    shifts = F.array(*[F.lit(o) for o in offsets] + [F.lit(-o) for o in offsets])
    comp = (cal.select("holiday_name", F.explode(shifts).alias("_o"), "holiday_date")
               .select("holiday_name", F.date_add("holiday_date", F.col("_o")).alias("sale_date"))
               .join(all_dates, F.col("sale_date") == F.col("_d"), "left_anti").distinct())
    # Holiday and comparison dates in one small role table: a single join and a single
    # aggregate over the fact.  A row counts once per name and role.
    roles = checked_broadcast(
        cal.select("holiday_name", F.col("holiday_date").alias("sale_date"), F.lit(True).alias("_is_hol"))
           .unionByName(comp.select("holiday_name", "sale_date", F.lit(False).alias("_is_hol"))))
    return fact.where(F.col("units_sold").isNotNull()).select(*SERIES, *keep, "sale_date", "units_sold").join(roles, "sale_date")


def holiday_effects(fact: DataFrame, calendar: DataFrame, region: str = "US",
                    offsets=(7, 14, 21, 28)) -> DataFrame:
    """Per series and holiday name: mean units on the holiday against same-weekday days nearby."""
    units = F.col("units_sold")
    out = (_holiday_and_nearby_rows(fact, calendar, region, offsets)
               .groupBy(*SERIES, "holiday_name")
               .agg(F.count_if(F.col("_is_hol")).alias("n_holiday_days"),
                    F.avg(F.when(F.col("_is_hol"), units)).alias("holiday_mean"),
                    F.avg(F.when(~F.col("_is_hol"), units)).alias("baseline_mean"))
               .where(F.col("n_holiday_days") >= 1))
    return out.select(*SERIES, "holiday_name", "n_holiday_days", "holiday_mean", "baseline_mean",
                      F.when(F.col("baseline_mean") != 0, F.col("holiday_mean") / F.col("baseline_mean"))
                      .alias("lift"))


def pooled_holiday_lifts(fact: DataFrame, calendar: DataFrame, region: str = "US", offsets=(7, 14, 21, 28)) -> DataFrame:
    """Per series and holiday name, the series' own lift drawn towards that of its category.

    A series that saw a holiday once or twice has a noisy lift.  How far it is drawn depends on its noise,
    judged by the comparison days, against how much the lifts of the category's series truly differ
    (the random-effects estimate of DerSimonian and Laird, 1986).  `own_weight` is the share of the own lift.

    A series without sales on its comparison days has no own lift and gets the category's.  Without any
    such lift in the category, all lifts are null.  Rows without a category form a category of their own.
    """
    units, holiday = F.col("units_sold").cast("double"), F.col("_is_hol")
    series = (_holiday_and_nearby_rows(fact, calendar, region, offsets, ("category",))
              .groupBy(*SERIES, "holiday_name")
              .agg(F.max("category").alias("category"), F.count_if(holiday).alias("n_holiday_days"),
                   F.count_if(~holiday).alias("_days"), F.avg(F.when(holiday, units)).alias("_mean"),
                   F.avg(F.when(~holiday, units)).alias("_base"), F.var_samp(F.when(~holiday, units)).alias("_var"))
              .where(F.col("n_holiday_days") >= 1))
    usable = F.col("_base") > 0
    # Days vary at least as much as counts do by chance, also where a few days happen to agree.
    spread = F.greatest(F.coalesce("_var", F.lit(0.0)), F.col("_base")) / F.col("_base") ** 2
    series = series.withColumns({
        "lift": F.when(usable, F.col("_mean") / F.col("_base")),
        "_noise": F.when(usable, spread * (1 / F.col("n_holiday_days") + 1 / F.col("_days")))})
    group = ["category", "holiday_name"]
    # Noise grows with the lift's size.  The group's ratio of totals scales it for all of its series alike.
    w, lift = 1 / F.col("_noise"), F.col("lift")
    expected = F.col("_base") * F.col("n_holiday_days")
    sums = series.where(usable).groupBy(*group).agg(
        F.count(F.lit(1)).alias("_k"), F.sum(w).alias("_w"), F.sum(w * w).alias("_ww"), F.sum(w * lift).alias("_wl"),
        F.sum(w * lift * lift).alias("_wll"), (F.sum(F.col("_mean") * F.col("n_holiday_days")) / F.sum(expected)).alias("_ratio"))
    scale = F.greatest(F.col("_ratio"), F.lit(0.01)) ** 2
    excess = F.col("_wll") - F.col("_wl") ** 2 / F.col("_w") - scale * (F.col("_k") - 1)
    room = F.col("_w") - F.col("_ww") / F.col("_w")
    groups = sums.select(*group, scale.alias("_scale"),
                         F.when(F.col("_k") > 1, F.greatest(excess / F.nullif(room, F.lit(0.0)), F.lit(0.0)))
                         .otherwise(F.lit(0.0)).alias("_between"))
    rows = null_safe_join(series, groups, group, "left").withColumn("_noise", F.col("_noise") * F.col("_scale"))
    weight = 1 / (F.col("_noise") + F.col("_between"))
    centres = rows.where(usable).groupBy(*group).agg((F.sum(weight * lift) / F.sum(weight)).alias("category_lift"))
    own = F.when(usable, F.col("_between") / (F.col("_noise") + F.col("_between"))).otherwise(F.lit(0.0))
    return null_safe_join(rows, centres, group, "left").select(
        *SERIES, "category", "holiday_name", "n_holiday_days", "lift", "category_lift", own.alias("own_weight"),
        (own * F.coalesce(lift, F.lit(0.0)) + (1 - own) * F.col("category_lift")).alias("pooled_lift"))
