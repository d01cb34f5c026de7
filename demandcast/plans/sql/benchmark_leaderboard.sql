-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
top AS (SELECT sku_id FROM (SELECT sku_id, rank() OVER (ORDER BY rev_2024 DESC) AS rk FROM rev) r WHERE rk <= 200),
train AS (SELECT sale_date, store_id, sku_id, units_sold FROM fact
          WHERE sku_id IN (SELECT sku_id FROM top) AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'), series AS (SELECT DISTINCT store_id, sku_id FROM train),
lastdow AS (SELECT store_id, sku_id, dayofweek(sale_date) AS dow, arg_max(CAST(units_sold AS DOUBLE), sale_date) AS forecast
            FROM train GROUP BY 1, 2, 3),
naive AS (SELECT s.store_id, s.sku_id, h.sale_date, l.forecast FROM (SELECT store_id, sku_id, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-28', INTERVAL 1 DAY)) AS DATE) AS sale_date FROM series) h JOIN series s ON s.store_id = h.store_id AND s.sku_id = h.sku_id
          LEFT JOIN lastdow l ON l.store_id = s.store_id AND l.sku_id = s.sku_id AND l.dow = dayofweek(h.sale_date)),
span AS (SELECT store_id, sku_id, MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM train GROUP BY 1, 2),
days AS (SELECT store_id, sku_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span),
zgrid AS (SELECT d.store_id, d.sku_id, d.sale_date, CAST(COALESCE(t.units_sold, 0) AS DOUBLE) AS u,
                 datediff('day', d.sale_date, MAX(d.sale_date) OVER (PARTITION BY d.store_id, d.sku_id)) AS k,
                 d.sale_date = MIN(d.sale_date) OVER (PARTITION BY d.store_id, d.sku_id) AS is_first
          FROM days d LEFT JOIN train t ON d.store_id = t.store_id AND d.sku_id = t.sku_id AND d.sale_date = t.sale_date),
ses AS (SELECT store_id, sku_id, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-28', INTERVAL 1 DAY)) AS DATE) AS sale_date, f AS forecast FROM (
          SELECT store_id, sku_id, SUM(CASE WHEN is_first THEN pow(0.8, k) ELSE 0.2 * pow(0.8, k) END * u) AS f FROM zgrid GROUP BY 1, 2) x),
mean_fc AS (SELECT store_id, sku_id, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-28', INTERVAL 1 DAY)) AS DATE) AS sale_date, f AS forecast FROM (
          SELECT store_id, sku_id, AVG(units_sold) AS f FROM train GROUP BY 1, 2 HAVING AVG(units_sold) IS NOT NULL) x),
ma_fc AS (SELECT store_id, sku_id, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-28', INTERVAL 1 DAY)) AS DATE) AS sale_date, f AS forecast FROM (
          SELECT store_id, sku_id, AVG(units_sold) AS f FROM train WHERE sale_date BETWEEN DATE '2024-12-04' AND DATE '2024-12-31'
          GROUP BY 1, 2 HAVING AVG(units_sold) IS NOT NULL) x),
joined AS (
  SELECT f.store_id, f.sku_id, a.sale_date, a.category, f.forecast_value AS predicted, a.units_sold AS actual
  FROM interval_forecast f
  JOIN fact a ON f.store_id = a.store_id AND f.sku_id = a.sku_id AND CAST(timezone('UTC', f.forecast_timestamp) AS DATE) = a.sale_date
  WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold > 0),
common AS (
  SELECT j.category, j.actual, j.predicted AS m0, m.forecast AS m1, n.forecast AS m2, ma.forecast AS m3, s.forecast AS m4
  FROM joined j
  JOIN mean_fc m ON j.store_id = m.store_id AND j.sku_id = m.sku_id AND j.sale_date = m.sale_date
  JOIN naive n ON j.store_id = n.store_id AND j.sku_id = n.sku_id AND j.sale_date = n.sale_date AND n.forecast IS NOT NULL
  JOIN ma_fc ma ON j.store_id = ma.store_id AND j.sku_id = ma.sku_id AND j.sale_date = ma.sale_date
  JOIN ses s ON j.store_id = s.store_id AND j.sku_id = s.sku_id AND j.sale_date = s.sale_date),
long AS (
  SELECT 'stored_forecast' AS method, category, actual, m0 AS p FROM common
  UNION ALL SELECT 'mean', category, actual, m1 FROM common
  UNION ALL SELECT 'seasonal_naive', category, actual, m2 FROM common
  UNION ALL SELECT 'moving_average', category, actual, m3 FROM common
  UNION ALL SELECT 'ses', category, actual, m4 FROM common)
SELECT method, category, COUNT(*) AS n, CAST(SUM(actual) AS BIGINT) AS total_actual,
       ROUND(100 * SUM(abs(p - actual)) / NULLIF(SUM(actual), 0), 2) AS weighted_mape_pct FROM long GROUP BY 1, 2
UNION ALL
SELECT method, 'OVERALL', COUNT(*), CAST(SUM(actual) AS BIGINT), ROUND(100 * SUM(abs(p - actual)) / NULLIF(SUM(actual), 0), 2)
FROM long GROUP BY 1
