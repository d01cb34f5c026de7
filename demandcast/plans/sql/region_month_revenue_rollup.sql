-- uses: curated_fact
WITH r AS (SELECT lower(trim(region)) AS region, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
                  net_revenue, units_sold FROM fact)
SELECT 'region_month' AS level, region, month_start, SUM(net_revenue) AS revenue, CAST(SUM(units_sold) AS BIGINT) AS units FROM r GROUP BY region, month_start
UNION ALL
SELECT 'region', region, NULL, SUM(net_revenue), CAST(SUM(units_sold) AS BIGINT) FROM r GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, SUM(net_revenue), CAST(SUM(units_sold) AS BIGINT) FROM r
