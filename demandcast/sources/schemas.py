"""Declared schemas of the raw inputs and the published tables."""

from pyspark.sql import types as T

RAW_SALES = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("net_revenue", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("weather_temp_f", T.DoubleType()),
    T.StructField("promo_flag", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STORE_DIM = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_format", T.StringType()),
    T.StructField("square_feet", T.LongType()),
    T.StructField("opened_year", T.LongType()),
    T.StructField("traffic_factor", T.DoubleType()),
])

SKU_DIM = T.StructType([
    T.StructField("sku_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("regular_price", T.DoubleType()),
    T.StructField("base_demand", T.DoubleType()),
    T.StructField("peak_month", T.LongType()),
    T.StructField("seasonality_amplitude", T.DoubleType()),
    T.StructField("weather_temp_coef", T.DoubleType()),
    T.StructField("lifecycle", T.StringType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("holiday_region", T.StringType()),
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
])

INTERVAL_FORECAST = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("forecast_timestamp", T.TimestampType()),
    T.StructField("forecast_value", T.DoubleType()),
    T.StructField("standard_error", T.DoubleType()),
    T.StructField("confidence_level", T.DoubleType()),
    T.StructField("prediction_interval_lower_bound", T.DoubleType()),
    T.StructField("prediction_interval_upper_bound", T.DoubleType()),
    T.StructField("confidence_interval_lower_bound", T.DoubleType()),
    T.StructField("confidence_interval_upper_bound", T.DoubleType()),
])

QUANTILE_FORECAST = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("predicted_units_sold", T.StructType([
        T.StructField("value", T.StringType()),
        T.StructField("quantile_predictions", T.ArrayType(T.DoubleType())),
        T.StructField("quantile_values", T.ArrayType(T.DoubleType())),
    ])),
])

TABLE_SCHEMAS = {
    "store_sku_daily": RAW_SALES,
    "store_dim": STORE_DIM,
    "sku_dim": SKU_DIM,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "interval_forecast": INTERVAL_FORECAST,
    "quantile_forecast": QUANTILE_FORECAST,
}
