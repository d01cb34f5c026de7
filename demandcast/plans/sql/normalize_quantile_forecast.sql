SELECT run_id, series_id, store_id, sku_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date,
  TRY_CAST(predicted_units_sold.value AS DOUBLE) AS predicted FROM quantile_forecast
