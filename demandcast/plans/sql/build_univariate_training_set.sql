-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
top AS (SELECT sku_id FROM (SELECT sku_id, rank() OVER (ORDER BY rev_2024 DESC) AS rk FROM rev) r WHERE rk <= 200),
train AS (SELECT sale_date, store_id, sku_id, units_sold FROM fact
          WHERE sku_id IN (SELECT sku_id FROM top) AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31')
SELECT sale_date, store_id, sku_id, units_sold FROM train
