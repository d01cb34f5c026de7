-- uses: curated_fact
WITH j AS (SELECT f.forecast_value, a.category FROM interval_forecast f JOIN fact a
   ON f.store_id = a.store_id AND f.sku_id = a.sku_id AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
   WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold = 0)
SELECT category, COUNT(*) AS n_zero_days, AVG(abs(forecast_value)) AS mean_abs_forecast,
  AVG(CASE WHEN forecast_value < 0.5 THEN 1.0 ELSE 0.0 END) AS share_below_half, COUNT(*) FILTER (WHERE forecast_value < 0) AS n_negative FROM j GROUP BY category UNION ALL SELECT 'OVERALL', COUNT(*) AS n_zero_days, AVG(abs(forecast_value)) AS mean_abs_forecast,
  AVG(CASE WHEN forecast_value < 0.5 THEN 1.0 ELSE 0.0 END) AS share_below_half, COUNT(*) FILTER (WHERE forecast_value < 0) AS n_negative FROM j
