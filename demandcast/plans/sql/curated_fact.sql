-- Shared definitions of the clean raw table and the curated fact, for DuckDB.
raw_clean AS (
  SELECT sale_date, store_id, sku_id, units_sold, net_revenue, price, weather_temp_f, promo_flag, ingested_at
  FROM (
    SELECT *, row_number() OVER (
             PARTITION BY store_id, sku_id, sale_date
             ORDER BY ingested_at DESC, units_sold DESC, net_revenue DESC NULLS LAST,
                      (CAST(price IS NOT NULL AS INT) + CAST(weather_temp_f IS NOT NULL AS INT)
                       + CAST(promo_flag IS NOT NULL AS INT)) DESC,
                      price DESC NULLS LAST, weather_temp_f DESC NULLS LAST, promo_flag DESC NULLS LAST) AS rn
    FROM (SELECT sale_date, upper(trim(store_id)) AS store_id, upper(trim(sku_id)) AS sku_id,
                 units_sold, net_revenue, price, weather_temp_f, promo_flag, ingested_at
          FROM store_sku_daily WHERE units_sold IS NOT NULL) s
  ) ranked
  WHERE rn = 1
),
fact AS (
  SELECT r.sale_date, r.store_id, r.sku_id, r.units_sold,
         CAST(r.net_revenue AS DECIMAL(18,4)) AS net_revenue, CAST(r.price AS DECIMAL(18,4)) AS price,
         r.weather_temp_f, r.promo_flag,
         CAST(year(r.sale_date) AS BIGINT) AS sale_year, CAST(month(r.sale_date) AS BIGINT) AS sale_month,
         CAST(dayofweek(r.sale_date) + 1 AS BIGINT) AS day_of_week,
         CAST(dayofyear(r.sale_date) AS BIGINT) AS day_of_year,
         dayofweek(r.sale_date) IN (0, 6) AS is_weekend,
         (month(r.sale_date) * 100 + day(r.sale_date)) IN (101, 214, 704, 1031, 1128, 1224, 1225, 1231) AS is_holiday,
         st.store_name, st.city, st.state, st.region, st.store_format, st.square_feet, st.opened_year,
         st.traffic_factor,
         sk.sku_name, sk.category, sk.subcategory, sk.brand, sk.regular_price, sk.base_demand,
         sk.peak_month, sk.seasonality_amplitude, sk.weather_temp_coef, sk.lifecycle
  FROM raw_clean r
  JOIN (SELECT DISTINCT * FROM store_dim) st ON r.store_id = st.store_id
  JOIN (SELECT DISTINCT * FROM sku_dim) sk ON r.sku_id = sk.sku_id
)
