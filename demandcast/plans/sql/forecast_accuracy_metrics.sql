-- uses: curated_fact
WITH joined AS (
  SELECT f.store_id, f.sku_id, a.sale_date, a.category, lower(trim(a.region)) AS region, f.forecast_value AS predicted, a.units_sold AS actual
  FROM interval_forecast f
  JOIN fact a ON f.store_id = a.store_id AND f.sku_id = a.sku_id AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
  WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold > 0)
SELECT category, COUNT(*) AS n, ROUND(100 * SUM(abs(predicted - actual)) / SUM(actual), 2) AS wape,
  ROUND(100 * AVG(abs(predicted - actual) / actual), 2) AS mape,
  ROUND(100 * AVG(2 * abs(predicted - actual) / (abs(predicted) + actual)), 2) AS smape,
  sqrt(AVG((predicted - actual) * (predicted - actual))) AS rmse,
  ROUND(100 * SUM(predicted - actual) / SUM(actual), 2) AS bias_pct FROM joined GROUP BY category UNION ALL SELECT 'OVERALL', COUNT(*) AS n, ROUND(100 * SUM(abs(predicted - actual)) / SUM(actual), 2) AS wape,
  ROUND(100 * AVG(abs(predicted - actual) / actual), 2) AS mape,
  ROUND(100 * AVG(2 * abs(predicted - actual) / (abs(predicted) + actual)), 2) AS smape,
  sqrt(AVG((predicted - actual) * (predicted - actual))) AS rmse,
  ROUND(100 * SUM(predicted - actual) / SUM(actual), 2) AS bias_pct FROM joined
