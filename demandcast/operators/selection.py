"""Series selection and the model input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import date_range_filter
from ..functions.joins import checked_broadcast
from ..functions.keys import series_id


def revenue_by_key(fact: DataFrame, key: str, year: int, measure: str = "net_revenue",
                   extra_keys: list | None = None) -> DataFrame:
    """Sum of one year's measure per key (NULLs skipped); a partial + final hash aggregate."""
    keys = list(extra_keys or []) + [key]
    return (fact.where(F.col("sale_year") == year)
                .groupBy(*keys).agg(F.sum(measure).alias(f"rev_{year}")))


def top_by_rank(fact: DataFrame, key: str = "sku_id", year: int = 2024, n: int = 200,
                measure: str = "net_revenue") -> DataFrame:
    """Keys ranked by one year's revenue with gaps on ties, keeping rank <= n (ties kept).

    The unpartitioned rank sees one pre-aggregated row per key (dimension-sized),
    and Spark's window group limit prunes rows before the single-partition sort.
    """
    rev = revenue_by_key(fact, key, year, measure)
    w = Window.orderBy(F.col(f"rev_{year}").desc())
    return (rev.withColumn("revenue_rank", F.rank().over(w).cast("long"))
               .where(F.col("revenue_rank") <= n))


def top_by_rank_within(fact: DataFrame, group: str, key: str = "sku_id", year: int = 2024,
                       n: int = 20, measure: str = "net_revenue") -> DataFrame:
    """Rank keys within each group (NULL group its own) and keep rank <= n, ties kept."""
    rev = revenue_by_key(fact, key, year, measure, extra_keys=[group])
    w = Window.partitionBy(group).orderBy(F.col(f"rev_{year}").desc())
    return (rev.withColumn("category_rank", F.rank().over(w).cast("long"))
               .where(F.col("category_rank") <= n))


def top_by_limit(fact: DataFrame, key: str, year: int = 2024, n: int = 30,
                 measure: str = "net_revenue") -> DataFrame:
    """At most n keys by revenue, ties broken by the smaller key; rank_pos 1..n.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps its own top
    n and only those reach the final merge.
    """
    rev = revenue_by_key(fact, key, year, measure)
    top = rev.orderBy(F.col(f"rev_{year}").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(f"rev_{year}").desc(), F.col(key).asc())
    return top.withColumn("rank_pos", F.row_number().over(w).cast("long"))


def univariate_training_set(fact: DataFrame, top_skus: DataFrame, start: str = "2020-01-01",
                            end: str = "2024-12-31", extra: tuple = ()) -> DataFrame:
    """Date, keys and units for the selected SKUs in every store; both dates inclusive.

    `extra` names further fact columns to carry (for example the category).  The list of SKUs is
    broadcast after a row check, so that other SKUs' sales are left out before any shuffle.
    """
    keys = checked_broadcast(top_skus.select("sku_id"))
    return (fact.where(date_range_filter("sale_date", start, end))
                .join(keys, "sku_id", "left_semi")
                .select("sale_date", "store_id", "sku_id", "units_sold", *extra))


COVARIATE_COLUMNS = ["series_id", "store_id", "sku_id", "sale_date", "units_sold", "promo_flag",
                     "price", "weather_temp_f", "is_holiday", "is_weekend", "day_of_week",
                     "sale_month", "region", "category", "brand", "store_format", "regular_price",
                     "lifecycle"]


def covariate_rows(fact: DataFrame, target_null: bool = False) -> DataFrame:
    """Projects fact rows into the 18-column covariate layout (flags as 0/1, target as double)."""
    target = F.lit(None).cast("double") if target_null else F.col("units_sold").cast("double")
    return fact.select(
        series_id(F.col("store_id"), F.col("sku_id")).alias("series_id"),
        "store_id", "sku_id", "sale_date",
        target.alias("units_sold"),
        F.col("promo_flag").cast("long").alias("promo_flag"),
        "price", "weather_temp_f",
        F.col("is_holiday").cast("long").alias("is_holiday"),
        F.col("is_weekend").cast("long").alias("is_weekend"),
        "day_of_week", "sale_month", "region", "category", "brand", "store_format",
        "regular_price", "lifecycle")


def covariate_training_set(fact: DataFrame, top_stores: DataFrame, top_skus: DataFrame,
                           start: str = "2020-01-01", end: str = "2024-12-31") -> DataFrame:
    """Top stores x top SKUs over the training range, 18 columns.

    Both key lists come from a top-n limit, so their size is bounded by n.  As literal values they are
    compared where the sales are read, so that other series are left out before any shuffle.
    """
    stores, skus = ([r[0] for r in top.select(key).collect()] for top, key in ((top_stores, "store_id"), (top_skus, "sku_id")))
    rows = fact.where(date_range_filter("sale_date", start, end) & F.col("store_id").isin(stores) & F.col("sku_id").isin(skus))
    return covariate_rows(rows)


def trained_series(train: DataFrame) -> DataFrame:
    return train.select("series_id", "store_id", "sku_id").distinct()


def context_window(train: DataFrame, cutoff: str = "2024-12-31", days: int = 180) -> DataFrame:
    """The last `days` calendar days up to the cutoff (not the last `days` rows)."""
    c = F.lit(cutoff).cast("date")
    return train.where((F.col("sale_date") >= F.date_sub(c, days - 1)) & (F.col("sale_date") <= c))


def future_horizon(fact: DataFrame, series: DataFrame, cutoff: str = "2024-12-31",
                   horizon: int = 28) -> DataFrame:
    """Fact rows after the cutoff for trained series, covariates kept, target NULL."""
    c = F.lit(cutoff).cast("date")
    rows = (fact.where((F.col("sale_date") > c) & (F.col("sale_date") <= F.date_add(c, horizon)))
                .join(series.select("store_id", "sku_id").distinct(), ["store_id", "sku_id"], "left_semi"))
    return covariate_rows(rows, target_null=True)


def prediction_request(train: DataFrame, fact: DataFrame, cutoff: str = "2024-12-31",
                       context: int = 180, horizon: int = 28) -> DataFrame:
    """Context rows plus future rows with a NULL target; repeats kept, not a full grid."""
    return (context_window(train, cutoff, context)
            .unionByName(future_horizon(fact, trained_series(train), cutoff, horizon)))
