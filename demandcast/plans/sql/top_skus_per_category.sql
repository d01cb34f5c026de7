-- uses: curated_fact
WITH rev AS (SELECT category, sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY 1, 2)
SELECT category, sku_id, rev_2024, CAST(category_rank AS BIGINT) AS category_rank FROM (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY rev_2024 DESC) AS category_rank FROM rev) r WHERE category_rank <= 20
