-- uses: curated_fact
WITH joined AS (
  SELECT f.store_id, f.sku_id, a.sale_date, a.category, lower(trim(a.region)) AS region, f.forecast_value AS predicted, a.units_sold AS actual
  FROM interval_forecast f
  JOIN fact a ON f.store_id = a.store_id AND f.sku_id = a.sku_id AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
  WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold > 0),
days AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2025-01-01', DATE '2025-01-29', INTERVAL 1 DAY))
SELECT j.category, days.d AS sale_date, COUNT(*) AS n, CAST(SUM(j.actual) AS BIGINT) AS total_actual,
       ROUND(100 * SUM(abs(j.predicted - j.actual)) / NULLIF(SUM(j.actual), 0), 2) AS wape_7d
FROM joined j JOIN days ON j.sale_date BETWEEN days.d - INTERVAL 6 DAY AND days.d
GROUP BY 1, 2
