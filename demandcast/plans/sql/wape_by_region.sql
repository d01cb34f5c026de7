-- uses: curated_fact
WITH joined AS (
  SELECT f.store_id, f.sku_id, a.sale_date, a.category, lower(trim(a.region)) AS region, f.forecast_value AS predicted, a.units_sold AS actual
  FROM interval_forecast f
  JOIN fact a ON f.store_id = a.store_id AND f.sku_id = a.sku_id AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
  WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold > 0),
per AS (SELECT region, SUM(abs(predicted - actual)) AS err, CAST(SUM(actual) AS BIGINT) AS total_actual, COUNT(*) AS n_predictions,
               COUNT(DISTINCT store_id || '|' || sku_id) AS n_series FROM joined GROUP BY region)
SELECT region, CAST(n_series AS BIGINT) AS n_series, CAST(n_predictions AS BIGINT) AS n_predictions, total_actual,
       ROUND(100 * err / NULLIF(total_actual, 0), 2) AS weighted_mape_pct FROM per
UNION ALL
SELECT 'overall', CAST(SUM(n_series) AS BIGINT), CAST(SUM(n_predictions) AS BIGINT), CAST(SUM(total_actual) AS BIGINT),
       ROUND(100 * SUM(err) / NULLIF(SUM(total_actual), 0), 2) FROM per
