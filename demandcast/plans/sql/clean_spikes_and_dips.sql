-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
top AS (SELECT sku_id FROM (SELECT sku_id, rank() OVER (ORDER BY rev_2024 DESC) AS rk FROM rev) r WHERE rk <= 200),
train AS (SELECT sale_date, store_id, sku_id, units_sold FROM fact
          WHERE sku_id IN (SELECT sku_id FROM top) AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'), span AS (SELECT store_id, sku_id, MIN(sale_date) AS lo, MAX(sale_date) AS hi FROM train GROUP BY 1, 2),
days AS (SELECT store_id, sku_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span),
grid AS (SELECT d.store_id, d.sku_id, d.sale_date, t.units_sold AS y FROM days d LEFT JOIN train t
         ON d.store_id = t.store_id AND d.sku_id = t.sku_id AND d.sale_date = t.sale_date),
nb AS (SELECT *,
  last_value(CASE WHEN y IS NOT NULL THEN sale_date END IGNORE NULLS) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
  last_value(y IGNORE NULLS) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS py,
  first_value(CASE WHEN y IS NOT NULL THEN sale_date END IGNORE NULLS) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
  first_value(y IGNORE NULLS) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ny
  FROM grid),
reg AS (SELECT store_id, sku_id, sale_date,
  CASE WHEN y IS NOT NULL THEN CAST(y AS DOUBLE)
       ELSE py + (ny - py) * CAST(datediff('day', pd, sale_date) AS DOUBLE) / greatest(datediff('day', pd, nd), 1) END AS units_sold,
  y IS NULL AS filled FROM nb),
w AS (SELECT *, list(units_sold) OVER (PARTITION BY store_id, sku_id ORDER BY sale_date
                  RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING) AS win FROM reg),
m AS (SELECT *, list_aggregate(win, 'median') AS med FROM w),
d AS (SELECT *, list_aggregate(list_transform(win, lambda x: abs(x - med)), 'median') AS mad FROM m)
SELECT store_id, sku_id, sale_date, units_sold,
  CASE WHEN mad > 0 AND abs(units_sold - med) > 5 * 1.4826 * mad THEN med ELSE units_sold END AS cleaned,
  COALESCE(mad > 0 AND abs(units_sold - med) > 5 * 1.4826 * mad, false) AS is_outlier FROM d
