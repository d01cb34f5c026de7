-- uses: curated_fact
WITH cal AS (SELECT DISTINCT holiday_name, holiday_date FROM holiday_calendar WHERE holiday_region = 'US'),
alld AS (SELECT DISTINCT holiday_date FROM cal),
comp AS (SELECT DISTINCT holiday_name, CAST(holiday_date + INTERVAL (o) DAY AS DATE) AS d
         FROM cal, (SELECT unnest([7, 14, 21, 28, -7, -14, -21, -28]) AS o) off
         WHERE CAST(holiday_date + INTERVAL (o) DAY AS DATE) NOT IN (SELECT holiday_date FROM alld)),
r AS (SELECT store_id, sku_id, sale_date, units_sold FROM fact WHERE units_sold IS NOT NULL),
h AS (SELECT r.store_id, r.sku_id, cal.holiday_name, COUNT(*) AS n_holiday_days, AVG(r.units_sold) AS holiday_mean
      FROM r JOIN cal ON r.sale_date = cal.holiday_date GROUP BY 1, 2, 3),
b AS (SELECT r.store_id, r.sku_id, comp.holiday_name, AVG(r.units_sold) AS baseline_mean
      FROM r JOIN comp ON r.sale_date = comp.d GROUP BY 1, 2, 3)
SELECT h.store_id, h.sku_id, h.holiday_name, CAST(h.n_holiday_days AS BIGINT) AS n_holiday_days, h.holiday_mean, b.baseline_mean,
       h.holiday_mean / NULLIF(b.baseline_mean, 0) AS lift
FROM h LEFT JOIN b ON h.store_id = b.store_id AND h.sku_id = b.sku_id AND h.holiday_name = b.holiday_name
