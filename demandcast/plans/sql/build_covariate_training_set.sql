-- uses: curated_fact
WITH ts AS (SELECT store_id FROM fact WHERE sale_year = 2024 GROUP BY store_id ORDER BY SUM(net_revenue) DESC, store_id LIMIT 30),
tk AS (SELECT sku_id FROM fact WHERE sale_year = 2024 GROUP BY sku_id ORDER BY SUM(net_revenue) DESC, sku_id LIMIT 100),
t AS (SELECT store_id || '_' || sku_id AS series_id, store_id, sku_id, sale_date, CAST(units_sold AS DOUBLE) AS units_sold,
             promo_flag, price, weather_temp_f, CAST(is_holiday AS BIGINT) AS is_holiday, CAST(is_weekend AS BIGINT) AS is_weekend,
             day_of_week, sale_month, region, category, brand, store_format, regular_price, lifecycle
      FROM fact WHERE store_id IN (SELECT store_id FROM ts) AND sku_id IN (SELECT sku_id FROM tk)
        AND sale_date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31')
SELECT * FROM t
