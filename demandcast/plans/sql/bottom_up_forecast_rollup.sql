WITH k AS (SELECT DISTINCT sku_id, category FROM (SELECT DISTINCT * FROM sku_dim) d),
r AS (SELECT f.store_id, f.sku_id, CAST(timezone('UTC', f.forecast_timestamp) AS DATE) AS forecast_date, f.forecast_value, k.category
      FROM interval_forecast f LEFT JOIN k ON f.sku_id = k.sku_id),
c AS (SELECT forecast_date, category, SUM(forecast_value) AS forecast_units, COUNT(DISTINCT store_id || '|' || sku_id) AS n_series
      FROM r GROUP BY 1, 2),
t AS (SELECT forecast_date, SUM(forecast_value) AS forecast_units, COUNT(DISTINCT store_id || '|' || sku_id) AS n_series
      FROM r GROUP BY 1)
SELECT 'category' AS level, c.forecast_date, c.category, c.forecast_units, c.n_series,
       c.forecast_units / NULLIF(SUM(c.forecast_units) OVER (PARTITION BY c.forecast_date), 0) AS share FROM c
UNION ALL
SELECT 'total', forecast_date, NULL, forecast_units, n_series, 1.0 FROM t
