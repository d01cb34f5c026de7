-- uses: curated_fact
SELECT store_id, sku_id, MIN(sale_date) AS first_date, MAX(sale_date) AS last_date, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE units_sold = 0) AS n_zero_days,
  CAST(datediff('day', MIN(sale_date), MAX(sale_date)) + 1 - COUNT(DISTINCT sale_date) AS BIGINT) AS n_missing_days,
  CAST(SUM(units_sold) AS BIGINT) AS total_units, MAX(lifecycle) AS lifecycle
FROM fact GROUP BY store_id, sku_id
