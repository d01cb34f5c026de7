-- uses: curated_fact
WITH d AS (SELECT DISTINCT sale_date, upper(trim(store_id)) AS store_id, upper(trim(sku_id)) AS sku_id, units_sold,
                  net_revenue, price, weather_temp_f, promo_flag, ingested_at FROM store_sku_daily),
o AS (SELECT *, row_number() OVER (PARTITION BY store_id, sku_id, sale_date
                                   ORDER BY ingested_at, units_sold ASC NULLS LAST) AS rn,
             COUNT(*) OVER (PARTITION BY store_id, sku_id, sale_date) AS n_versions,
             MIN(ingested_at) OVER (PARTITION BY store_id, sku_id, sale_date) AS first_ingested_at,
             MAX(ingested_at) OVER (PARTITION BY store_id, sku_id, sale_date) AS last_ingested_at
      FROM d)
SELECT o.store_id, o.sku_id, o.sale_date, CAST(o.n_versions AS BIGINT) AS n_versions, o.first_ingested_at, o.last_ingested_at,
       o.units_sold AS first_units, r.units_sold AS final_units
FROM o LEFT JOIN raw_clean r ON o.store_id = r.store_id AND o.sku_id = r.sku_id AND o.sale_date = r.sale_date
WHERE o.rn = 1 AND o.n_versions > 1
