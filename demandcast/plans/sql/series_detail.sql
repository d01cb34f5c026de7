-- uses: curated_fact
WITH pick AS (SELECT store_id, sku_id FROM fact
              WHERE sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28' AND units_sold IS NOT NULL
              GROUP BY 1, 2 ORDER BY SUM(units_sold) DESC, store_id, sku_id LIMIT 1),
a AS (SELECT f.* FROM fact f JOIN pick p ON f.store_id = p.store_id AND f.sku_id = p.sku_id
      WHERE f.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-28'),
ar AS (SELECT CAST(timezone('UTC', forecast_timestamp) AS DATE) AS d, ANY_VALUE(forecast_value) AS v FROM interval_forecast i
       JOIN pick p ON i.store_id = p.store_id AND i.sku_id = p.sku_id GROUP BY 1),
tf AS (SELECT CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS d, ANY_VALUE(TRY_CAST(predicted_units_sold.value AS DOUBLE)) AS v
       FROM quantile_forecast q JOIN pick p ON q.store_id = p.store_id AND q.sku_id = p.sku_id
       WHERE run_id = (SELECT MAX(run_id) FROM quantile_forecast) GROUP BY 1)
SELECT a.sale_date, strftime(a.sale_date, '%a') AS weekday, a.units_sold AS actual, ar.v AS arima_forecast, tf.v AS tft_forecast,
       a.promo_flag, a.is_holiday
FROM a LEFT JOIN ar ON a.sale_date = ar.d LEFT JOIN tf ON a.sale_date = tf.d
