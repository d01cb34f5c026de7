-- uses: curated_fact
WITH joined AS (
  SELECT f.store_id, f.sku_id, a.sale_date, a.category, lower(trim(a.region)) AS region, f.forecast_value AS predicted, a.units_sold AS actual
  FROM interval_forecast f
  JOIN fact a ON f.store_id = a.store_id AND f.sku_id = a.sku_id AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
  WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold > 0), rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
top AS (SELECT sku_id FROM (SELECT sku_id, rank() OVER (ORDER BY rev_2024 DESC) AS rk FROM rev) r WHERE rk <= 200),
train AS (SELECT sale_date, store_id, sku_id, units_sold FROM fact
          WHERE sku_id IN (SELECT sku_id FROM top) AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'), series AS (SELECT DISTINCT store_id, sku_id FROM train),
lastdow AS (SELECT store_id, sku_id, dayofweek(sale_date) AS dow, arg_max(CAST(units_sold AS DOUBLE), sale_date) AS forecast
            FROM train GROUP BY 1, 2, 3),
naive AS (SELECT s.store_id, s.sku_id, h.sale_date, l.forecast FROM (SELECT store_id, sku_id, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-28', INTERVAL 1 DAY)) AS DATE) AS sale_date FROM series) h JOIN series s ON s.store_id = h.store_id AND s.sku_id = h.sku_id
          LEFT JOIN lastdow l ON l.store_id = s.store_id AND l.sku_id = s.sku_id AND l.dow = dayofweek(h.sale_date)),
j AS (SELECT joined.*, naive.forecast AS bench FROM joined JOIN naive ON joined.store_id = naive.store_id
      AND joined.sku_id = naive.sku_id AND joined.sale_date = naive.sale_date WHERE naive.forecast IS NOT NULL),
g AS (SELECT category, COUNT(*) AS n, 100 * SUM(abs(predicted - actual)) / SUM(actual) AS wm, 100 * SUM(abs(bench - actual)) / SUM(actual) AS wn FROM j GROUP BY category UNION ALL SELECT 'OVERALL', COUNT(*) AS n, 100 * SUM(abs(predicted - actual)) / SUM(actual) AS wm, 100 * SUM(abs(bench - actual)) / SUM(actual) AS wn FROM j)
SELECT category, n, ROUND(wm, 2) AS wape_model, ROUND(wn, 2) AS wape_naive, CASE WHEN wn <> 0 THEN 1 - wm / wn END AS skill FROM g
