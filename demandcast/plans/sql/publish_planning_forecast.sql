WITH run AS (
  SELECT store_id, sku_id, TRY_CAST(sale_date AS DATE) AS sale_date, TRY_CAST(predicted_units_sold.value AS DOUBLE) AS predicted,
         predicted_units_sold.quantile_predictions[list_position(predicted_units_sold.quantile_values, 0.1)] AS p10,
         predicted_units_sold.quantile_predictions[list_position(predicted_units_sold.quantile_values, 0.9)] AS p90
  FROM quantile_forecast WHERE run_id = (SELECT max(run_id) FROM quantile_forecast)),
global_rows AS (SELECT * FROM run WHERE sale_date BETWEEN '2025-01-01' AND '2025-01-28' AND isfinite(predicted)),
per_series AS (
  SELECT store_id, sku_id, CAST(forecast_timestamp AS DATE) AS sale_date, forecast_value, standard_error
  FROM interval_forecast WHERE CAST(forecast_timestamp AS DATE) BETWEEN '2025-01-01' AND '2025-01-28')
SELECT store_id, sku_id, sale_date, 'TFT' AS model_name, predicted, p10, p90 FROM global_rows
UNION ALL
SELECT store_id, sku_id, sale_date, 'ARIMA', forecast_value, forecast_value - 1.281552 * standard_error,
       forecast_value + 1.281552 * standard_error
FROM per_series ANTI JOIN global_rows USING (store_id, sku_id, sale_date)
