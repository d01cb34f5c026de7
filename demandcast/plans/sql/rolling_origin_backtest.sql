-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
top AS (SELECT sku_id FROM (SELECT sku_id, rank() OVER (ORDER BY rev_2024 DESC) AS rk FROM rev) r WHERE rk <= 200),
train AS (SELECT sale_date, store_id, sku_id, units_sold FROM fact
          WHERE sku_id IN (SELECT sku_id FROM top) AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'),
cat AS (SELECT DISTINCT store_id, sku_id, category FROM fact),
o AS (SELECT CAST(unnest(generate_series(DATE '2024-02-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS origin),
fc AS (SELECT o.origin, t.store_id, t.sku_id, AVG(t.units_sold) AS forecast FROM o JOIN train t
       ON t.sale_date BETWEEN o.origin - INTERVAL 28 DAY AND o.origin - INTERVAL 1 DAY GROUP BY 1, 2, 3
       HAVING AVG(t.units_sold) IS NOT NULL),
sc AS (SELECT o.origin, t.store_id, t.sku_id, t.units_sold FROM o JOIN train t
       ON t.sale_date BETWEEN o.origin AND o.origin + INTERVAL 27 DAY WHERE t.units_sold > 0)
SELECT sc.origin, cat.category, COUNT(*) AS n, CAST(SUM(sc.units_sold) AS BIGINT) AS total_actual,
       ROUND(100 * SUM(abs(fc.forecast - sc.units_sold)) / NULLIF(SUM(sc.units_sold), 0), 2) AS weighted_mape_pct
FROM sc JOIN fc ON sc.origin = fc.origin AND sc.store_id = fc.store_id AND sc.sku_id = fc.sku_id
JOIN cat ON sc.store_id = cat.store_id AND sc.sku_id = cat.sku_id GROUP BY 1, 2
