WITH r AS (
  SELECT run_id, predicted_units_sold.value AS v, TRY_CAST(predicted_units_sold.value AS DOUBLE) AS pv,
         predicted_units_sold.quantile_values AS qv, predicted_units_sold.quantile_predictions AS qp, sale_date
  FROM quantile_forecast),
c AS (
  SELECT *,
    list_transform(list_sort(list_transform(range(1, len(qv) + 1), lambda i: {'q': qv[i], 'p': qp[i]})), lambda x: x.p) AS ps,
    list_filter(list_transform(range(1, len(qv) + 1), lambda i: {'q': qv[i], 'p': qp[i]}), lambda x: x.q = 0.5) AS at50
  FROM r)
SELECT run_id, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null_value,
  COUNT(*) FILTER (WHERE v IS NOT NULL AND pv IS NULL) AS n_unparsable,
  COUNT(*) FILTER (WHERE COALESCE(list_bool_or(list_transform(range(2, len(ps) + 1), lambda i: ps[i] < ps[i - 1])), false)) AS n_crossing,
  COUNT(*) FILTER (WHERE abs(pv - at50[1].p) > 1e-6) AS n_value_not_median,
  COUNT(*) FILTER (WHERE NOT COALESCE(qv = [0.1, 0.5, 0.9], false)) AS n_bad_levels,
  COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(sale_date, '%Y-%m-%d') IS NOT NULL, false)) AS n_bad_date
FROM c GROUP BY run_id
