-- uses: curated_fact
WITH r AS (
  SELECT store_id, sku_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS d,
         list_filter(list_transform(range(1, len(predicted_units_sold.quantile_values) + 1), lambda i: {'q': predicted_units_sold.quantile_values[i], 'p': predicted_units_sold.quantile_predictions[i]}), lambda x: x.q = 0.1)[1].p AS lo,
         list_filter(list_transform(range(1, len(predicted_units_sold.quantile_values) + 1), lambda i: {'q': predicted_units_sold.quantile_values[i], 'p': predicted_units_sold.quantile_predictions[i]}), lambda x: x.q = 0.9)[1].p AS hi
  FROM quantile_forecast WHERE run_id = (SELECT MAX(run_id) FROM quantile_forecast)),
v AS (SELECT * FROM r WHERE lo IS NOT NULL AND hi IS NOT NULL),
s AS (SELECT *, datediff('day', MIN(d) OVER (PARTITION BY store_id, sku_id), d) + 1 AS step FROM v),
j AS (SELECT s.step, s.lo, s.hi, a.units_sold AS actual FROM s JOIN fact a
      ON s.store_id = a.store_id AND s.sku_id = a.sku_id AND s.d = a.sale_date
      WHERE a.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND a.units_sold IS NOT NULL)
SELECT CAST(step AS BIGINT) AS step, COUNT(*) AS n, COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) AS n_inside,
       ROUND(100.0 * COUNT(*) FILTER (WHERE lo <= actual AND actual <= hi) / COUNT(*), 2) AS coverage_pct,
       AVG(hi - lo) AS mean_width
FROM j GROUP BY step
