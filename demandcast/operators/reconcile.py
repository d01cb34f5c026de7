"""Forecasts that add up: least-squares reconciliation of a hierarchy by sums up and corrections down.

Every node of the tree has a forecast of its own, its base.  Wanted are values that add up through
all levels with the least sum of squared differences from the bases.  For a node with a given total t the
best sum of squares below it is a parabola in t, weight * (t - centre)² plus a constant.  So one grouped
sum per level carries weight and centre upwards, and one join per level hands the difference between a
node's value and its children's centres down again.  No matrix is built, and a node's children are never in one task
unless Spark has summed them before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import date_range_filter, utc_date
from ..functions.joins import null_safe_join
from ..functions.keys import normalize_label
from ..functions.metrics import pct_ratio

METHODS = ["base", "bottom_up", "ols"]


def reconcile(leaves: DataFrame, levels: dict[str, list]) -> DataFrame:
    """Base, bottom-up and least-squares values of every node.

    `leaves` has a `base`, a `base_above` whose sum is the base of each node above, and an `actual`.  `levels`
    names the key columns of each level from the leaves to the root; the keys of a level include those of the next.
    One row per node with `level`, its keys (NULL where they don't apply), the methods' values and `actual`.
    """
    names = list(levels)
    node = leaves.select(*levels[names[0]], "base", "base_above", "actual", F.col("base").alias("bottom_up"),
                         F.lit(1.0).alias("weight"), F.col("base").alias("centre"))
    nodes = [node]
    for name in names[1:]:
        sums = node.groupBy(*levels[name]).agg(
            *[F.sum(c).alias(c) for c in ("base_above", "actual", "bottom_up")],
            F.sum("centre").alias("below"), F.sum(1 / F.col("weight")).alias("give"))
        node = sums.withColumn("base", F.col("base_above")).withColumn("weight", 1 + 1 / F.col("give")) \
            .withColumn("centre", (F.col("base") + F.col("below") / F.col("give")) / F.col("weight"))
        nodes.append(node)
    done = [nodes[-1].withColumn("ols", F.col("centre"))]
    for name, children in zip(names[:0:-1], nodes[-2::-1]):
        # Each child takes its part of what its parent's value differs from the children's centres.
        parents = done[-1].select(*levels[name], ((F.col("ols") - F.col("below")) / F.col("give")).alias("excess"))
        done.append(null_safe_join(children, parents, levels[name])
                    .withColumn("ols", F.col("centre") + F.col("excess") / F.col("weight")))
    keys = levels[names[0]]
    types = {f.name: f.dataType for f in leaves.schema}
    out = None
    for name, rows in zip(names, done[::-1]):
        own = rows.select(F.lit(name).alias("level"), *[F.col(k) if k in levels[name] else F.lit(None).cast(types[k]).alias(k)
                                                        for k in keys], *METHODS, "actual")
        out = own if out is None else out.unionByName(own)
    return out


SALES_LEVELS = {"series": ["sale_date", "region", "category", "store_id", "sku_id"],
                "store_category": ["sale_date", "region", "category", "store_id"],
                "region_category": ["sale_date", "region", "category"], "total": ["sale_date"]}


def sales_leaves(interval_fc: DataFrame, fact: DataFrame, stores: DataFrame, skus: DataFrame, start: str, end: str,
                 recent: tuple[str, str], weeks: int = 4) -> DataFrame:
    """Leaves of the sales hierarchy: the stored forecast per series and day, its units that day and, for the
    nodes above, its mean units on the same weekday of the `recent` weeks (days without a row count as 0)."""
    series = ["store_id", "sku_id"]
    regions = stores.select("store_id", normalize_label(F.col("region")).alias("region")).distinct()
    forecast = (interval_fc.select(*series, utc_date(F.col("forecast_timestamp")).alias("sale_date"),
                                   F.col("forecast_value").alias("base"))
                .where(date_range_filter("sale_date", start, end))
                .join(regions, "store_id").join(skus.select("sku_id", "category").distinct(), "sku_id"))
    units = fact.select(*series, "sale_date", F.col("units_sold").alias("actual"))
    weekday = units.where(date_range_filter("sale_date", *recent)).groupBy(*series, F.dayofweek("sale_date").alias("weekday")) \
        .agg((F.sum("actual") / weeks).alias("base_above"))
    return (forecast.withColumn("weekday", F.dayofweek("sale_date"))
            .join(units.where(date_range_filter("sale_date", start, end)), [*series, "sale_date"], "left")
            .join(weekday, [*series, "weekday"], "left").drop("weekday")
            .fillna({"actual": 0, "base_above": 0.0}))


def accuracy_by_level(nodes: DataFrame) -> DataFrame:
    """WAPE of each method at each level over the node-days with sales."""
    long = nodes.where("actual > 0").select("level", "actual", F.explode(F.array(
        *[F.struct(F.lit(m).alias("method"), F.col(m).alias("forecast")) for m in METHODS])).alias("m"))
    sums = long.groupBy("level", "m.method").agg(
        F.count(F.lit(1)).alias("n"), F.sum("actual").cast("long").alias("total_actual"),
        F.sum(F.abs(F.col("m.forecast") - F.col("actual"))).alias("error"))
    return sums.select("level", "method", "n", "total_actual",
                       pct_ratio(F.col("error"), F.col("total_actual")).alias("weighted_mape_pct"))
