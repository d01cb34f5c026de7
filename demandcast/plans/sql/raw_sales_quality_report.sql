WITH r AS (SELECT *, upper(trim(store_id)) AS ns, upper(trim(sku_id)) AS nk FROM store_sku_daily),
tot AS (SELECT COUNT(*) AS n FROM r),
dups AS (SELECT COALESCE(SUM(c - 1), 0) AS n FROM (SELECT COUNT(*) AS c FROM store_sku_daily GROUP BY sale_date, store_id, sku_id, units_sold, net_revenue, price, weather_temp_f, promo_flag, ingested_at) x),
vers AS (SELECT COALESCE(SUM(n) FILTER (WHERE nd > 1), 0) AS n FROM (
          SELECT ns, nk, sale_date, COUNT(*) AS nd, SUM(c) AS n FROM (
            SELECT ns, nk, sale_date, units_sold, net_revenue, price, weather_temp_f, promo_flag, ingested_at, COUNT(*) AS c
            FROM r GROUP BY ns, nk, sale_date, units_sold, net_revenue, price, weather_temp_f, promo_flag, ingested_at) d
          GROUP BY ns, nk, sale_date) v),
rules AS (
  SELECT 'null_units' AS rule, COUNT(*) FILTER (WHERE units_sold IS NULL) AS n_rows FROM r
  UNION ALL SELECT 'negative_units', COUNT(*) FILTER (WHERE units_sold < 0) FROM r
  UNION ALL SELECT 'null_price', COUNT(*) FILTER (WHERE price IS NULL) FROM r
  UNION ALL SELECT 'null_weather', COUNT(*) FILTER (WHERE weather_temp_f IS NULL) FROM r
  UNION ALL SELECT 'null_promo', COUNT(*) FILTER (WHERE promo_flag IS NULL) FROM r
  UNION ALL SELECT 'malformed_key', COUNT(*) FILTER (WHERE store_id IS DISTINCT FROM ns OR sku_id IS DISTINCT FROM nk) FROM r
  UNION ALL SELECT 'unknown_store', COUNT(*) FILTER (WHERE ns NOT IN (SELECT store_id FROM store_dim WHERE store_id IS NOT NULL) OR ns IS NULL) FROM r
  UNION ALL SELECT 'unknown_sku', COUNT(*) FILTER (WHERE nk NOT IN (SELECT sku_id FROM sku_dim WHERE sku_id IS NOT NULL) OR nk IS NULL) FROM r
  UNION ALL SELECT 'exact_duplicate', n FROM dups
  UNION ALL SELECT 'restated', n FROM vers
  UNION ALL SELECT 'late', COUNT(*) FILTER (WHERE epoch_us(ingested_at) - CAST(epoch(CAST(sale_date AS TIMESTAMP)) AS BIGINT) * 1000000 > 2 * 86400000000) FROM r)
SELECT rule, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows AS DOUBLE) / NULLIF((SELECT n FROM tot), 0) AS share FROM rules
