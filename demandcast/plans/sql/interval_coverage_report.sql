-- uses: curated_fact
WITH j AS (SELECT f.prediction_interval_lower_bound AS lo, f.prediction_interval_upper_bound AS hi,
   a.units_sold AS actual, a.category FROM interval_forecast f JOIN fact a
   ON f.store_id = a.store_id AND f.sku_id = a.sku_id AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
   WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold IS NOT NULL)
SELECT category, COUNT(*) AS n, COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) AS n_inside,
  ROUND(100.0 * COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) / COUNT(*), 2) AS coverage_pct, AVG(hi - lo) AS mean_width FROM j GROUP BY category UNION ALL SELECT 'OVERALL', COUNT(*) AS n, COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) AS n_inside,
  ROUND(100.0 * COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) / COUNT(*), 2) AS coverage_pct, AVG(hi - lo) AS mean_width FROM j
