-- uses: curated_fact
WITH ts AS (SELECT store_id FROM fact WHERE sale_year = 2024 GROUP BY store_id ORDER BY SUM(net_revenue) DESC, store_id LIMIT 30),
tk AS (SELECT sku_id FROM fact WHERE sale_year = 2024 GROUP BY sku_id ORDER BY SUM(net_revenue) DESC, sku_id LIMIT 100),
t AS (SELECT store_id || '_' || sku_id AS series_id, store_id, sku_id, sale_date, CAST(units_sold AS DOUBLE) AS units_sold,
             promo_flag, price, weather_temp_f, CAST(is_holiday AS BIGINT) AS is_holiday, CAST(is_weekend AS BIGINT) AS is_weekend,
             day_of_week, sale_month, region, category, brand, store_format, regular_price, lifecycle
      FROM fact WHERE store_id IN (SELECT store_id FROM ts) AND sku_id IN (SELECT sku_id FROM tk)
        AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'),
req AS (
  SELECT * FROM t WHERE sale_date BETWEEN DATE '2024-07-05' AND DATE '2024-12-31'
  UNION ALL
  SELECT store_id || '_' || sku_id, store_id, sku_id, sale_date, CAST(NULL AS DOUBLE), promo_flag, price, weather_temp_f,
         CAST(is_holiday AS BIGINT), CAST(is_weekend AS BIGINT), day_of_week, sale_month, region, category, brand, store_format,
         regular_price, lifecycle
  FROM fact f WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28'
    AND EXISTS (SELECT 1 FROM t WHERE t.store_id = f.store_id AND t.sku_id = f.sku_id)),
rq AS (SELECT series_id, sale_date FROM req WHERE units_sold IS NULL),
rt AS (SELECT series_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date FROM quantile_forecast
       WHERE run_id = (SELECT MAX(run_id) FROM quantile_forecast) AND predicted_units_sold.value IS NOT NULL),
m AS (SELECT rq.series_id, COUNT(*) AS n_requested,
             COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM rt WHERE rt.series_id = rq.series_id AND rt.sale_date = rq.sale_date)) AS n_returned
      FROM rq GROUP BY rq.series_id)
SELECT series_id, CAST(n_requested AS BIGINT) AS n_requested, CAST(n_returned AS BIGINT) AS n_returned,
       CASE WHEN n_returned = n_requested THEN 'scored' WHEN n_returned = 0 THEN 'failed' ELSE 'partial' END AS status FROM m
