-- uses: curated_fact
WITH e AS (
  SELECT f.store_id, f.sku_id, COUNT(*) AS n, AVG((f.forecast_value - a.units_sold) * (f.forecast_value - a.units_sold)) AS mse
  FROM interval_forecast f JOIN fact a ON f.store_id = a.store_id AND f.sku_id = a.sku_id
       AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
  WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold IS NOT NULL GROUP BY 1, 2),
h AS (SELECT store_id, sku_id, units_sold - lag(units_sold) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date) AS d
      FROM fact WHERE sale_date <= DATE '2024-12-31' AND units_sold IS NOT NULL),
s AS (SELECT store_id, sku_id, AVG(CAST(d AS DOUBLE) * d) AS scale FROM h GROUP BY 1, 2)
SELECT e.store_id, e.sku_id, CAST(e.n AS BIGINT) AS n, e.mse, s.scale, CASE WHEN s.scale > 0 THEN sqrt(e.mse / s.scale) END AS rmsse
FROM e LEFT JOIN s ON e.store_id = s.store_id AND e.sku_id = s.sku_id
