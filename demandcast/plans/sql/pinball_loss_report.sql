-- uses: curated_fact
WITH r AS (SELECT store_id, sku_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date,
                  predicted_units_sold.quantile_values AS qv, predicted_units_sold.quantile_predictions AS qp
           FROM quantile_forecast WHERE run_id = (SELECT MAX(run_id) FROM quantile_forecast)),
j AS (SELECT r.*, a.units_sold AS actual, a.category FROM r JOIN fact a
      ON r.store_id = a.store_id AND r.sku_id = a.sku_id AND r.sale_date = a.sale_date WHERE a.units_sold IS NOT NULL),
e AS (SELECT category, actual, qv[i] AS q, qp[i] AS p FROM (SELECT *, unnest(range(1, greatest(len(qv), len(qp)) + 1)) AS i FROM j) x),
f AS (SELECT * FROM e WHERE p IS NOT NULL)
SELECT category, q AS quantile_level, COUNT(*) AS n, AVG(greatest(q * (actual - p), (q - 1) * (actual - p))) AS pinball,
       AVG(CASE WHEN actual <= p THEN 1.0 ELSE 0.0 END) AS share_at_or_below FROM f GROUP BY 1, 2
UNION ALL
SELECT 'OVERALL', q, COUNT(*), AVG(greatest(q * (actual - p), (q - 1) * (actual - p))), AVG(CASE WHEN actual <= p THEN 1.0 ELSE 0.0 END)
FROM f GROUP BY q
