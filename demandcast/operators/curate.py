"""Curation of the clean raw sales into the 32-column daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import add_calendar
from ..functions.joins import checked_broadcast

STORE_ATTRS = ["store_name", "city", "state", "region", "store_format", "square_feet",
               "opened_year", "traffic_factor"]
SKU_ATTRS = ["sku_name", "category", "subcategory", "brand", "regular_price", "base_demand",
             "peak_month", "seasonality_amplitude", "weather_temp_coef", "lifecycle"]
MEASURES = ["units_sold", "net_revenue", "price", "weather_temp_f", "promo_flag"]
CALENDAR = ["sale_year", "sale_month", "day_of_week", "day_of_year", "is_weekend", "is_holiday"]
FACT_COLUMNS = ["sale_date", "store_id", "sku_id"] + MEASURES + CALENDAR + STORE_ATTRS + SKU_ATTRS


def cast_measures(df: DataFrame, money_type: str = "decimal(18,4)") -> DataFrame:
    """Units as bigint, revenue and price as decimal, temperature as double; promo_flag untouched."""
    return (df.withColumn("units_sold", F.col("units_sold").cast("long"))
              .withColumn("net_revenue", F.col("net_revenue").cast(money_type))
              .withColumn("price", F.col("price").cast(money_type))
              .withColumn("weather_temp_f", F.col("weather_temp_f").cast("double")))


def dedupe_dimension(dim: DataFrame, columns: list) -> DataFrame:
    """Exactly repeated dimension rows count once."""
    return dim.select(*columns).distinct()


def store_dimension(store_dim: DataFrame) -> DataFrame:
    return dedupe_dimension(store_dim, ["store_id"] + STORE_ATTRS)


def sku_dimension(sku_dim: DataFrame) -> DataFrame:
    return dedupe_dimension(sku_dim, ["sku_id"] + SKU_ATTRS)


def denormalize(sales: DataFrame, store_dim: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Inner-joins the store and SKU attributes; facts without a match are dropped.

    Both dimensions are broadcast after a row-count check, so the fact is never
    shuffled for the joins.
    """
    stores = checked_broadcast(store_dimension(store_dim))
    skus = checked_broadcast(sku_dimension(sku_dim))
    return sales.join(stores, "store_id", "inner").join(skus, "sku_id", "inner")


def curate(clean_sales: DataFrame, store_dim: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """The curated fact F: typed measures, calendar and holiday flags, store and SKU attributes."""
    typed = add_calendar(cast_measures(clean_sales))
    return denormalize(typed, store_dim, sku_dim).select(*FACT_COLUMNS)
