-- uses: curated_fact
WITH r AS (SELECT * FROM fact WHERE units_sold IS NOT NULL),
h AS (SELECT category, strftime(sale_date, '%m-%d') AS holiday, sale_year, sale_month, units_sold FROM r WHERE is_holiday),
hs AS (SELECT category, holiday, COUNT(*) AS n_days, AVG(units_sold) AS holiday_mean FROM h GROUP BY 1, 2),
ym AS (SELECT DISTINCT category, holiday, sale_year, sale_month FROM h),
b AS (SELECT ym.category, ym.holiday, AVG(r.units_sold) AS base_mean
      FROM ym JOIN r ON r.category IS NOT DISTINCT FROM ym.category AND r.sale_year = ym.sale_year
                     AND r.sale_month = ym.sale_month AND NOT r.is_holiday
      GROUP BY 1, 2)
SELECT hs.category, hs.holiday, hs.n_days, hs.holiday_mean, b.base_mean, hs.holiday_mean / NULLIF(b.base_mean, 0) AS lift
FROM hs LEFT JOIN b ON hs.category IS NOT DISTINCT FROM b.category AND hs.holiday = b.holiday
