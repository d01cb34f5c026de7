-- uses: curated_fact
WITH rev AS (SELECT sku_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY sku_id),
o AS (SELECT sku_id, rev_2024, row_number() OVER (ORDER BY rev_2024 DESC, sku_id) AS rank_pos,
             COALESCE(SUM(rev_2024) OVER (ORDER BY rev_2024 DESC, sku_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             SUM(rev_2024) OVER () AS total FROM rev)
SELECT sku_id, rev_2024, CAST(rank_pos AS BIGINT) AS rank_pos, CAST(before AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS share_before,
  CASE WHEN CAST(before AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) < 0.80 THEN 'A'
       WHEN CAST(before AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM o
