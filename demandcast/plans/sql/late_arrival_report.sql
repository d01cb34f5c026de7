WITH r AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
   CAST(floor((epoch_us(ingested_at) - CAST(epoch(CAST(sale_date AS TIMESTAMP)) AS BIGINT) * 1000000) / 86400000000.0) AS BIGINT) AS lag
   FROM store_sku_daily)
SELECT month_start, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag > 2) AS n_late, MAX(lag) AS max_lag_days,
       COUNT(*) FILTER (WHERE lag > 30) AS n_over_30
FROM r GROUP BY month_start
