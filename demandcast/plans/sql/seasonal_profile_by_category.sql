-- uses: curated_fact
WITH r AS (SELECT * FROM fact WHERE units_sold IS NOT NULL),
g AS (SELECT category, AVG(units_sold) AS m FROM r GROUP BY category)
SELECT r.category, r.sale_month, COUNT(*) AS n, AVG(r.units_sold) AS mean_units, AVG(r.units_sold) / NULLIF(ANY_VALUE(g.m), 0) AS "index"
FROM r JOIN g ON r.category IS NOT DISTINCT FROM g.category GROUP BY r.category, r.sale_month
