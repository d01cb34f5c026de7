-- uses: curated_fact
WITH k AS (SELECT DISTINCT sku_id, category FROM (SELECT DISTINCT * FROM sku_dim) d),
r AS (SELECT CAST(timezone('UTC', f.forecast_timestamp) AS DATE) AS forecast_date, f.forecast_value, k.category
      FROM interval_forecast f LEFT JOIN k ON f.sku_id = k.sku_id),
tot AS (SELECT forecast_date, category, SUM(forecast_value) AS forecast_units FROM r GROUP BY 1, 2),
s AS (SELECT category, store_id, sku_id, SUM(units_sold) AS u FROM fact WHERE sale_year = 2024 GROUP BY 1, 2, 3 HAVING SUM(units_sold) > 0),
sh AS (SELECT category, store_id, sku_id, u / SUM(u) OVER (PARTITION BY category) AS share FROM s)
SELECT tot.forecast_date, tot.category, sh.store_id, sh.sku_id, CAST(sh.share AS DOUBLE) AS share, tot.forecast_units * sh.share AS allocated
FROM tot JOIN sh ON tot.category = sh.category
