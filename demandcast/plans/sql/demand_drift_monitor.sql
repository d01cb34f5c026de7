-- uses: curated_fact
WITH r AS (
  SELECT category, CASE WHEN units_sold <= 0 THEN 0 WHEN units_sold <= 1 THEN 1 WHEN units_sold <= 2 THEN 2 WHEN units_sold <= 4 THEN 3 WHEN units_sold <= 8 THEN 4 WHEN units_sold <= 16 THEN 5 WHEN units_sold <= 32 THEN 6 ELSE 7 END AS bin,
         sale_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' AS in_ref,
         sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-02-28' AS in_cur
  FROM fact WHERE units_sold IS NOT NULL),
n AS (SELECT category, COUNT(*) FILTER (WHERE in_ref) AS n_reference, COUNT(*) FILTER (WHERE in_cur) AS n_current FROM r GROUP BY category),
b AS (SELECT n.category, bins.bin, n.n_reference, n.n_current,
        (SELECT COUNT(*) FROM r WHERE r.category IS NOT DISTINCT FROM n.category AND r.bin = bins.bin AND in_ref) AS cr,
        (SELECT COUNT(*) FROM r WHERE r.category IS NOT DISTINCT FROM n.category AND r.bin = bins.bin AND in_cur) AS cc
      FROM n, (SELECT range AS bin FROM range(8)) bins
      WHERE n.n_reference > 0 AND n.n_current > 0),
s AS (SELECT category, n_reference, n_current, greatest(cr / n_reference, 0.0001) AS pr, greatest(cc / n_current, 0.0001) AS pc FROM b)
SELECT category, CAST(ANY_VALUE(n_reference) AS BIGINT) AS n_reference, CAST(ANY_VALUE(n_current) AS BIGINT) AS n_current,
       SUM((pc - pr) * ln(pc / pr)) AS psi, SUM((pc - pr) * ln(pc / pr)) > 0.2 AS drifted
FROM s GROUP BY category
