SELECT run_id, series_id, store_id, sku_id, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS sale_date,
  TRY_CAST(predicted_units_sold.value AS DOUBLE) AS predicted, list_filter(list_transform(range(1, len(predicted_units_sold.quantile_values) + 1), lambda i: {'q': predicted_units_sold.quantile_values[i], 'p': predicted_units_sold.quantile_predictions[i]}), lambda x: x.q = 0.1)[1].p AS p10, list_filter(list_transform(range(1, len(predicted_units_sold.quantile_values) + 1), lambda i: {'q': predicted_units_sold.quantile_values[i], 'p': predicted_units_sold.quantile_predictions[i]}), lambda x: x.q = 0.5)[1].p AS p50, list_filter(list_transform(range(1, len(predicted_units_sold.quantile_values) + 1), lambda i: {'q': predicted_units_sold.quantile_values[i], 'p': predicted_units_sold.quantile_predictions[i]}), lambda x: x.q = 0.9)[1].p AS p90
FROM quantile_forecast WHERE run_id = (SELECT MAX(run_id) FROM quantile_forecast)
