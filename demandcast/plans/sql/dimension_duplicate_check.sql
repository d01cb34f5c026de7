WITH s2 AS (SELECT 'store_dim' AS table_name, store_id AS key_value, SUM(c) AS n_rows, COUNT(*) AS n_distinct_rows
       FROM (SELECT store_id, store_name, city, state, region, store_format, square_feet, opened_year, traffic_factor, COUNT(*) AS c
             FROM store_dim GROUP BY ALL) x GROUP BY store_id),
k2 AS (SELECT 'sku_dim' AS table_name, sku_id AS key_value, SUM(c) AS n_rows, COUNT(*) AS n_distinct_rows
       FROM (SELECT sku_id, sku_name, category, subcategory, brand, regular_price, base_demand, peak_month,
                    seasonality_amplitude, weather_temp_coef, lifecycle, COUNT(*) AS c
             FROM sku_dim GROUP BY ALL) x GROUP BY sku_id)
SELECT table_name, key_value, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct_rows AS BIGINT) AS n_distinct_rows,
       n_distinct_rows > 1 AS conflicting
FROM (SELECT * FROM s2 UNION ALL SELECT * FROM k2) u WHERE n_rows > 1
