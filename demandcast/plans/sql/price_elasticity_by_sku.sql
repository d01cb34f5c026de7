-- uses: curated_fact
WITH r AS (SELECT sku_id, ln(units_sold) AS ly, ln(CAST(price AS DOUBLE)) AS lx, CAST(price AS DOUBLE) AS p
           FROM fact WHERE units_sold > 0 AND price > 0)
SELECT sku_id, COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 3 AND var_samp(lx) > 0 THEN covar_samp(lx, ly) / var_samp(lx) END AS elasticity,
  AVG(p) AS mean_price
FROM r GROUP BY sku_id
