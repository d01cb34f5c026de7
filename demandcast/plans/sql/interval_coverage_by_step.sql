-- uses: curated_fact
WITH fc AS (SELECT store_id, sku_id, CAST(timezone('UTC', forecast_timestamp) AS DATE) AS d,
                   prediction_interval_lower_bound AS lo, prediction_interval_upper_bound AS hi FROM interval_forecast),
s AS (SELECT *, datediff('day', MIN(d) OVER (PARTITION BY store_id, sku_id), d) + 1 AS step FROM fc),
j AS (SELECT s.step, s.lo, s.hi, a.units_sold AS actual FROM s JOIN fact a
      ON s.store_id = a.store_id AND s.sku_id = a.sku_id AND s.d = a.sale_date
      WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold IS NOT NULL)
SELECT CAST(step AS BIGINT) AS step, COUNT(*) AS n, COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) AS n_inside,
       ROUND(100.0 * COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) / COUNT(*), 2) AS coverage_pct,
       AVG(hi - lo) AS mean_width
FROM j GROUP BY step
