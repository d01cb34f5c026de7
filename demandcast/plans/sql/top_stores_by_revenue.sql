-- uses: curated_fact
WITH rev AS (SELECT store_id, SUM(net_revenue) AS rev_2024 FROM fact WHERE sale_year = 2024 GROUP BY store_id)
SELECT store_id, rev_2024, CAST(row_number() OVER (ORDER BY rev_2024 DESC, store_id) AS BIGINT) AS rank_pos
FROM rev ORDER BY rev_2024 DESC, store_id LIMIT 30
