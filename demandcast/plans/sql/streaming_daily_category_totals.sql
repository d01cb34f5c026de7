-- uses: curated_fact
SELECT r.sale_date, k.category, CAST(SUM(r.units_sold) AS BIGINT) AS units, SUM(r.net_revenue) AS revenue, COUNT(*) AS n_rows
FROM raw_clean r JOIN (SELECT DISTINCT sku_id, category FROM (SELECT DISTINCT * FROM sku_dim) d) k ON r.sku_id = k.sku_id
GROUP BY 1, 2
