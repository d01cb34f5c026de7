-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
top AS (SELECT sku_id FROM (SELECT sku_id, rank() OVER (ORDER BY rev_2024 DESC) AS rk FROM rev) r WHERE rk <= 200),
train AS (SELECT sale_date, store_id, sku_id, units_sold FROM fact
          WHERE sku_id IN (SELECT sku_id FROM top) AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'), series AS (SELECT DISTINCT store_id, sku_id FROM train),
lastdow AS (SELECT store_id, sku_id, dayofweek(sale_date) AS dow, arg_max(CAST(units_sold AS DOUBLE), sale_date) AS forecast
            FROM train GROUP BY 1, 2, 3),
naive AS (SELECT s.store_id, s.sku_id, h.sale_date, l.forecast FROM (SELECT store_id, sku_id, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-01-28', INTERVAL 1 DAY)) AS DATE) AS sale_date FROM series) h JOIN series s ON s.store_id = h.store_id AND s.sku_id = h.sku_id
          LEFT JOIN lastdow l ON l.store_id = s.store_id AND l.sku_id = s.sku_id AND l.dow = dayofweek(h.sale_date))
SELECT store_id, sku_id, sale_date, forecast FROM naive
