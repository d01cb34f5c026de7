-- uses: curated_fact
SELECT 'fact' AS table_name, COUNT(*) AS n_rows, COUNT(DISTINCT store_id || '|' || sku_id) AS n_series,
  COUNT(DISTINCT store_id) AS n_stores, COUNT(DISTINCT sku_id) AS n_skus, MIN(sale_date) AS min_date, MAX(sale_date) AS max_date FROM fact
UNION ALL
SELECT 'interval_forecast', COUNT(*), COUNT(DISTINCT store_id || '|' || sku_id), COUNT(DISTINCT store_id), COUNT(DISTINCT sku_id),
  MIN(CAST(timezone('UTC', forecast_timestamp) AS DATE)), MAX(CAST(timezone('UTC', forecast_timestamp) AS DATE)) FROM interval_forecast
UNION ALL
SELECT 'quantile_forecast', COUNT(*), COUNT(DISTINCT store_id || '|' || sku_id), COUNT(DISTINCT store_id), COUNT(DISTINCT sku_id),
  MIN(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)), MAX(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE)) FROM quantile_forecast
