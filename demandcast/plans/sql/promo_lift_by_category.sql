-- uses: curated_fact
SELECT category,
  COUNT(*) FILTER (WHERE promo_flag = 1) AS n_promo, COUNT(*) FILTER (WHERE promo_flag = 0) AS n_base,
  AVG(units_sold) FILTER (WHERE promo_flag = 1) AS promo_mean, AVG(units_sold) FILTER (WHERE promo_flag = 0) AS base_mean,
  AVG(units_sold) FILTER (WHERE promo_flag = 1) / NULLIF(AVG(units_sold) FILTER (WHERE promo_flag = 0), 0) AS lift
FROM fact WHERE units_sold IS NOT NULL AND promo_flag IS NOT NULL GROUP BY category
