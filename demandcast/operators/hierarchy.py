"""Hierarchical roll-up and top-down allocation of the per-series forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import utc_date
from ..functions.joins import checked_broadcast
from ..session import checkpoint_root
from .curate import sku_dimension


def bottom_up_rollup(interval_fc: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Forecast units per day at category and total level; category rows sum to the total."""
    cats = checked_broadcast(sku_dimension(sku_dim).select("sku_id", "category").distinct())
    rows = (interval_fc.select("store_id", "sku_id", utc_date(F.col("forecast_timestamp")).alias("forecast_date"),
                               "forecast_value")
                       .join(cats, "sku_id", "left"))
    aggs = [F.sum("forecast_value").alias("forecast_units"),
            F.count_distinct("store_id", "sku_id").alias("n_series")]
    per_cat = rows.groupBy("forecast_date", "category").agg(*aggs)
    total = rows.groupBy("forecast_date").agg(*aggs)
    day_total = F.sum("forecast_units").over(Window.partitionBy("forecast_date"))
    cat_rows = per_cat.select(F.lit("category").alias("level"), "forecast_date", "category",
                              "forecast_units", "n_series",
                              F.when(day_total != 0, F.col("forecast_units") / day_total).alias("share"))
    tot_rows = total.select(F.lit("total").alias("level"), "forecast_date",
                            F.lit(None).cast("string").alias("category"), "forecast_units", "n_series",
                            F.lit(1.0).alias("share"))
    return cat_rows.unionByName(tot_rows)


def top_down_allocation(rollup: DataFrame, fact: DataFrame, year: int = 2024) -> DataFrame:
    """Splits each category-day total over the category's series by their share of `year` units.

    The category totals (days x categories) are broadcast after a size check, so
    the series side is never shuffled by category, which would put a whole
    category into one task.
    """
    # Series totals feed both the category totals and the shares: checkpoint them once.
    checkpoint_root(fact.sparkSession)
    series = (fact.where(F.col("sale_year") == year)
                  .groupBy("category", "store_id", "sku_id").agg(F.sum("units_sold").alias("u"))
                  .where(F.col("u") > 0)
                  .checkpoint())
    cat_units = checked_broadcast(series.groupBy("category").agg(F.sum("u").alias("cu")))
    shares = series.join(cat_units, "category").withColumn("share", F.col("u") / F.col("cu"))
    totals = checked_broadcast(rollup.where(F.col("level") == "category")
                               .select("forecast_date", "category", "forecast_units"))
    return (shares.join(totals, "category", "inner")
                  .select("forecast_date", "category", "store_id", "sku_id", "share",
                          (F.col("forecast_units") * F.col("share")).alias("allocated")))
