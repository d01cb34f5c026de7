"""Named jobs: each takes (spark, data_dir), reads the folder's tables and returns a DataFrame.

`data_dir` holds one Parquet file per input table (store_sku_daily, store_dim,
sku_dim, holiday_calendar, interval_forecast, quantile_forecast).  Jobs that
publish tables write them under a fresh folder of the session's checkpoint
root and return what they wrote, read back.
"""
