-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id)
SELECT sku_id, rev_2024, CAST(revenue_rank AS BIGINT) AS revenue_rank FROM (
  SELECT sku_id, rev_2024, rank() OVER (ORDER BY rev_2024 DESC) AS revenue_rank FROM rev) r WHERE revenue_rank <= 200
