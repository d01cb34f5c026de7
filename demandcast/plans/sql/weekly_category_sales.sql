-- uses: curated_fact
SELECT category, CAST(date_trunc('week', sale_date) AS DATE) AS week_start,
  CAST(SUM(units_sold) AS BIGINT) AS units, SUM(net_revenue) AS revenue,
  COUNT(DISTINCT store_id || '|' || sku_id) AS n_series, COUNT(*) FILTER (WHERE promo_flag = 1) AS n_promo_rows
FROM fact GROUP BY 1, 2
