-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
top AS (SELECT sku_id FROM (SELECT sku_id, rank() OVER (ORDER BY rev_2024 DESC) AS rk FROM rev) r WHERE rk <= 200),
train AS (SELECT sale_date, store_id, sku_id, units_sold FROM fact
          WHERE sku_id IN (SELECT sku_id FROM top) AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'), span AS (SELECT store_id, sku_id, MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM train GROUP BY 1, 2),
days AS (SELECT store_id, sku_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span),
grid AS (SELECT d.store_id, d.sku_id, d.sale_date, t.units_sold AS y FROM days d LEFT JOIN train t
         ON d.store_id = t.store_id AND d.sku_id = t.sku_id AND d.sale_date = t.sale_date)
SELECT store_id, sku_id, sale_date, CAST(COALESCE(y, 0) AS BIGINT) AS units_sold, y IS NULL AS filled FROM grid
